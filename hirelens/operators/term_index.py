"""Match text against a vocabulary of any size by joining to an n-gram index.

Each term is indexed by its rarest *gram*, the byte n-gram shared with the fewest other terms. Each
text offset is joined to the terms indexed by the gram at that offset, and the surrounding bytes are
used to verify the full match. Each offset therefore has few candidates regardless of vocabulary
size. A Bloom filter on the grams drops nearly all non-matching offsets before the shuffle.

Terms are grouped into *tiers* by length. Each offset carries only the context bytes its tier
needs, so a few very long terms do not increase the cost of matching the rest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.keys import fingerprint
from hirelens.functions.literals import nested_literal
from hirelens.functions.skill_lists import or_empty
from hirelens.operators.bloom import BloomFilter
from hirelens.operators.joins import join_lookup
from hirelens.scratch import checkpointed

# Short terms use the largest of these gram sizes that fits. Each size is a separate tier.
GRAM_BYTES = (8, 4, 2, 1, 0)
SHORT_TERM_BYTES = 64
# Term length grows by this factor with each further tier. Text is split into grams once per tier.
TIER_GROWTH = 16
LONG_GRAM_BYTES = 32
# Long terms are indexed by the rarest of this many evenly spaced grams.
GRAMS_PER_TERM = 64

_TERM_COLUMNS = ["family", "ord", "label", "needle"]
_INDEX_KEYS = ["tier", "gram"]
_TEXT_KEY, _FOUND = "_text_key", "_found_terms"


class Tier(NamedTuple):
    """A group of terms indexed by grams of ``width`` bytes.

    A term has at most ``lead`` bytes before its gram and ``reach`` bytes from the gram's start onward.
    """

    tier: int
    width: int
    lead: int
    reach: int


def with_search_strings(terms: DataFrame) -> DataFrame:
    """Add the lowercased term as the search string ``needle``, unless that column already exists."""
    return (
        terms
        if "needle" in terms.columns
        else terms.withColumn("needle", F.lower("term"))
    )


@dataclass(frozen=True)
class TermIndex:
    """An n-gram index whose ``entries`` hold each term, its ``gram`` and the gram's ``offset``.

    With ``longest``, matches nested inside a longer match from the same family produce no label.
    """

    entries: DataFrame
    n_terms: int
    tiers: Sequence[Tier]
    longest: bool = False

    @classmethod
    def of(cls, terms: DataFrame, longest: bool = False) -> Self:
        """Index (``family``, ``ord``, ``term``) rows. Duplicate terms keep their lowest ``ord``."""
        terms = checkpointed(
            with_search_strings(terms)
            .groupBy("family", F.col("term").alias("label"), "needle")
            .agg(F.min("ord").alias("ord"))
            .withColumn("needle", F.col("needle").cast("binary"))
        )
        grams = _explode_candidate_grams(terms)
        entries = checkpointed(
            join_lookup(grams, grams.groupBy(_INDEX_KEYS).count(), _INDEX_KEYS)
            .groupBy(*_TERM_COLUMNS, "tier")
            .agg(F.min(F.struct("count", "offset", "gram")).alias("rarest"))
            .select(*_TERM_COLUMNS, "tier", "rarest.offset", "rarest.gram")
        )
        extents = (
            F.length("gram"),
            F.col("offset"),
            F.length("needle") - F.col("offset"),
        )
        tiers = sorted(
            entries.groupBy("tier").agg(*map(F.max, extents), F.count("*")).collect()
        )
        return cls(
            entries,
            sum(n for *_, n in tiers),
            [Tier(*row[:-1]) for row in tiers],
            longest,
        )

    def candidates(
        self, df: DataFrame, text_col: str, keys: Sequence[str]
    ) -> DataFrame:
        """Join each text offset to the terms indexed by its gram, keeping the row's ``keys``."""
        fields = ", ".join(f"{name} int" for name in Tier._fields)
        tiers = nested_literal(
            [tier._asdict() for tier in self.tiers], f"array<struct<{fields}>>"
        )
        width = F.col("width")
        text_offset = F.col("place")
        max_offset = F.when(width > 0, F.length("bytes") - width).otherwise(0)
        text_grams = (
            df.filter(F.isnotnull(text_col))
            .select(*keys, F.lower(text_col).cast("binary").alias("bytes"))
            .select("*", F.inline(tiers))
            .withColumn(
                "place",
                F.explode(F.when(max_offset >= 0, F.sequence(F.lit(0), max_offset))),
            )
            .withColumn("gram", F.substring("bytes", text_offset + 1, width))
        )
        prefix_length = F.least(text_offset, "lead")
        context = F.substring(
            "bytes", text_offset - prefix_length + 1, prefix_length + F.col("reach")
        )
        bloom_filter = BloomFilter.of(self.entries.select(_INDEX_KEYS), self.n_terms)
        filtered_grams = bloom_filter.passing(text_grams, *_INDEX_KEYS).select(
            *keys,
            *_INDEX_KEYS,
            text_offset,
            prefix_length.alias("before"),
            context.alias("context"),
        )
        return join_lookup(filtered_grams, self.entries, _INDEX_KEYS)

    def occurrences(
        self, df: DataFrame, text_col: str, keys: Sequence[str]
    ) -> DataFrame:
        """Return :meth:`mentions` with their byte span [``start``, ``stop``) in the lowercased text."""
        term_offset = F.col("before") - F.col("offset")
        size = F.length("needle")
        is_full_match = (term_offset >= 0) & (
            F.substring("context", term_offset + 1, size) == F.col("needle")
        )
        start = (F.col("place") - F.col("offset")).cast("long")
        matches = self.candidates(df, text_col, keys).filter(is_full_match)
        return matches.select(
            *keys,
            *_TERM_COLUMNS[:-1],
            start.alias("start"),
            (start + size).alias("stop"),
        )

    def mentions(self, df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
        """Return the row's ``keys`` and the term's ``family``, ``ord`` and ``label`` per match."""
        return self.occurrences(df, text_col, keys).drop("start", "stop")

    def with_labels(
        self, df: DataFrame, text_col: str, families: Mapping[str, Column]
    ) -> DataFrame:
        """Set each column in ``families`` to the labels from its family that match the text.

        The input is read twice and joined back to its labels, so streaming input is not supported.
        """
        if df.isStreaming:
            raise ValueError(
                "A vocabulary of this size can tag micro-batches, but not a stream"
            )
        keyed = df.withColumn(_TEXT_KEY, fingerprint(text_col))
        matches = self.occurrences(keyed, text_col, [_TEXT_KEY])
        sorted_terms = F.sort_array(
            F.collect_set(F.struct("ord", "label", "family"))
        ).alias(_FOUND)
        matches = (
            (_drop_nested_matches(matches) if self.longest else matches)
            .groupBy(_TEXT_KEY)
            .agg(sorted_terms)
        )

        def get_labels(family: Column) -> Column:
            return or_empty(
                F.filter(_FOUND, lambda term: term["family"] == family)["label"]
            )

        labelled = join_lookup(keyed, matches, [_TEXT_KEY], "left")
        labelled = labelled.withColumns(
            {name: get_labels(f) for name, f in families.items()}
        )
        return labelled.drop(_TEXT_KEY, _FOUND)


def _explode_candidate_grams(terms: DataFrame) -> DataFrame:
    """Assign each term a ``tier`` and explode it into one row per candidate ``gram``."""
    size = F.length("needle")
    is_short = size <= SHORT_TERM_BYTES
    short_width = F.coalesce(*(F.when(size >= n, n) for n in GRAM_BYTES))
    width = F.when(is_short, short_width).otherwise(LONG_GRAM_BYTES)
    long_tier = max(GRAM_BYTES) + F.ceil(
        F.log(float(TIER_GROWTH), size / SHORT_TERM_BYTES)
    )
    stride = F.ceil((size - width + 1) / GRAMS_PER_TERM).cast("int")
    return (
        terms.withColumn(
            "tier", F.when(is_short, short_width).otherwise(long_tier).cast("int")
        )
        .withColumn("offset", F.explode(F.sequence(size - width, F.lit(0), -stride)))
        .withColumn("gram", F.substring("needle", F.col("offset") + 1, width))
    )


def _drop_nested_matches(matches: DataFrame) -> DataFrame:
    """Drop matches nested inside a longer match from the same family, except for empty terms."""
    start, stop = F.col("start"), F.col("stop")
    # Order by start, then longest first. Identical spans tie, so neither suppresses the other.
    span_window = Window.partitionBy(_TEXT_KEY, "family").orderBy(
        F.shiftleft(start, 31) - stop
    )
    max_previous_stop = F.max(stop).over(
        span_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    # Deduplicate matches from identical texts before the window shuffles them to a single task.
    spans = matches.distinct().withColumn("reached", F.zeroifnull(max_previous_stop))
    return spans.filter((F.col("reached") < stop) | (start == stop)).drop("reached")

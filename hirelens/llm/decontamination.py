"""Detect benchmark items in documents, even if their numbers, names or units have been changed.

Both sides are normalised to *templates*: lowercase words and mathematical symbols, with a typed
placeholder (a *slot*) for each number, name and unit. Every window of a document's template is
hash-joined to the benchmark's windows. Windows that match at the same offset form an *alignment*,
which is accepted only if it fills the slots consistently: where the item repeats a value, the
document repeats one too, and vice versa.

Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.filtering import only, text_hash, without
from hirelens.operators.bloom import BloomFilter
from hirelens.operators.joins import join_lookup
from hirelens.scratch import checkpointed

# No token starts with this prefix, so placeholders cannot collide with literal tokens.
_PLACEHOLDER = "#"
NUMBER, NAME, UNIT = "#number", "#name", "#unit"

# English number words.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time, money and proportion: full names (plurals also match) and
# short forms.
UNIT_NAMES = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch
    foot yard mile milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre
    cup pint gallon second minute hour day week month year cent dollar euro rupee degree""".split()
UNIT_FORMS = (
    """mm cm km ft yd inches feet mg kg oz lb lbs ml sec min hr hrs mph kph usd eur gbp
    yen $ € £ ¥ ₹ percent % °""".split()
)
UNITS = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_FORMS]
# English words that often start a sentence and are not names.
SENTENCE_OPENERS = (
    """add after all an and are as at before but by calculate can compute convert did
    divide do does each evaluate every explain find for from given he her his how if in is it let
    multiply of on she simplify so solve subtract suppose that the their then there these they this
    to we what when where which while who why with write you""".split()
)

# Kana and Chinese characters are written without spaces, so each counts as one word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]"
_CAPITALISED = rf"\p{{Lu}}\p{{M}}*\p{{Ll}}{_LETTER}*+"
_NUMBER_WORD = rf"(?i:{'|'.join(NUMBER_WORDS)})(?!{_LETTER})"
_OPENER = rf"(?i:{'|'.join(SENTENCE_OPENERS)}) "
_TOKEN = "|".join(
    [
        # A multi-word number or name is a single token, so it fills a single slot.
        rf"{_NUMBER_WORD}(?:[ -]{_NUMBER_WORD}){{1,20}}",
        rf"(?=\p{{Lu}})(?!{_OPENER}){_CAPITALISED}(?: {_CAPITALISED}){{1,20}}",
        rf"{_LETTER}+",
        rf"[0-9]+(?:[.,][0-9]+)*+(?: {_NUMBER_WORD})?",
        r"[\p{L}\p{N}\p{Sc}%°+=<>^×÷−±≤≥≠√]",
        # These are also punctuation, so match them only next to a number or between spaces.
        r"[-*/](?:(?<=[0-9)].)|(?=[0-9(])|(?<=\s.)(?=\s))",
    ]
)
_SENTENCE_END = r"[.!?:](?![\p{L}\p{N}])|[\n。！？]"
_HEADING = r"(?s)\A(?!.*?(?<![\p{L}\p{M}'’])\p{Ll})(?:\P{L}*+\p{L}++){4}"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    A window has ``window`` tokens, or all the tokens of a shorter item. With fewer than
    ``min_words`` literal (non-placeholder) tokens, its template would match too many texts. Such a
    window matches verbatim, or by template once widened forwards or backwards to include that many
    literals. If the entire item has fewer, it is anchored to sentence boundaries instead: a match
    must start at a sentence start or a capital letter, and end at a sentence end. Only items made
    up entirely of slots must match on their original values.

    An alignment is accepted if its consistency, the degree to which slot values map one-to-one, is
    at least ``min_consistency``. Together, the accepted alignments must cover ``min_tokens`` of the
    item's tokens, or a ``min_share`` fraction of them.
    """

    window: int = 8
    min_words: int = 4
    min_consistency: float = 0.75
    min_tokens: int = 13
    min_share: float = 0.5


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    ``matched_tokens`` of the ``item_tokens`` were found between document token positions
    ``first_token`` and ``last_token``. ``reparameterised`` is true if any slot value differs.

    Case, punctuation and whitespace are ignored. Null texts, empty texts and empty tables produce
    no matches. Duplicate rows on either side count once. Null ids are reported like any other,
    and ``text_hash`` distinguishes documents with the same id. Texts are searched in full
    regardless of length, and other columns are ignored.

    Benchmark windows are broadcast if they fit in ``max_broadcast_bytes``, so that only matches
    are shuffled. Otherwise, document window hashes are pre-filtered with a Bloom filter of the
    benchmark's hashes and shuffled first to find candidate documents.
    """
    items = checkpointed(_item_windows(benchmark, rules))
    row_bytes = (
        200 + 32 * F.col("width") + 2 * F.octet_length(F.array_join("item_words", ""))
    )
    is_whole = F.col("whole")
    widths = (
        F.collect_set(F.when(cond, F.col("width"))) for cond in (~is_whole, is_whole)
    )
    estimated_bytes, *widths = items.agg(
        F.sum(row_bytes), *map(F.sort_array, widths)
    ).first()
    if (estimated_bytes or 0) <= max_broadcast_bytes:
        items = F.broadcast(items)
    else:
        keys = items.select("key").distinct()
        windows = _document_windows(docs, *widths, rules)
        hits = join_lookup(
            BloomFilter.of(keys, keys.count()).passing(windows, "key"), keys, ["key"]
        )
        docs = only(docs, hits.select("doc_id", "text_hash").distinct())
    matches = _document_windows(docs, *widths, rules).join(items, "key")

    pair_keys = ["doc_id", "text_hash", "item_id", "item_hash", "item_tokens"]
    alignments = _aggregate_alignments(matches, pair_keys).filter(
        F.col("consistency") >= rules.min_consistency
    )
    coverage = (
        alignments.withColumn("place", F.explode("places"))
        .groupBy(*pair_keys)
        .agg(
            F.size(F.collect_set("place")).alias("matched_tokens"),
            F.min(F.col("place") + F.col("shift")).alias("first_token"),
            F.max(F.col("place") + F.col("shift")).alias("last_token"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )
    threshold = F.least(F.lit(rules.min_tokens), F.col("item_tokens") * rules.min_share)
    # An item's original and lowercase forms can differ in length. Report the better-covered one.
    match_cols = [
        "item_tokens",
        "matched_tokens",
        "first_token",
        "last_token",
        "reparameterised",
    ]
    best = F.max(
        F.struct(F.col("matched_tokens") / F.col("item_tokens"), *match_cols)
    ).alias("best")
    result = (
        coverage.filter(F.col("matched_tokens") >= threshold)
        .groupBy(*pair_keys[:-1])
        .agg(best)
    )
    return result.select(
        "doc_id", "item_id", *(f"best.{name}" for name in match_cols), "text_hash"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_matches`, leaving the rest unchanged."""
    return without(docs, find_benchmark_matches(docs, benchmark, rules))


def tokenize_sentences(text: Column | str) -> Column:
    """Split each sentence or line of a text into words, numbers and symbols, preserving case.

    Headings (four or more words, none starting in lowercase) are lowercased first.
    """

    def tokenize(sentence: Column) -> Column:
        sentence = F.when(sentence.rlike(_HEADING), F.lower(sentence)).otherwise(
            sentence
        )
        return F.regexp_extract_all(sentence, F.lit(_TOKEN), 0)

    return F.transform(F.split(text, _SENTENCE_END), tokenize)


def build_template(tokens: Column) -> Column:
    """Replace numbers, units and names with placeholders, and lowercase the other tokens.

    A name is a capitalised token that is not in ``SENTENCE_OPENERS``.
    """

    def canonicalise(word: Column, pos: Column) -> Column:
        last_word = F.substring_index(F.substring_index(word, " ", -1), "-", -1)
        is_number = word.between("0", ":") | last_word.isin(NUMBER_WORDS)
        is_capitalised = (word != tokens[pos]) & tokens[pos].rlike(f"^{_CAPITALISED}")
        return (
            F.when(is_number, NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when(is_capitalised & ~word.isin(SENTENCE_OPENERS), NAME)
            .otherwise(word)
        )

    return F.transform(F.transform(tokens, lambda token: F.lower(token)), canonicalise)


def _canonicalise_texts(df: DataFrame, *keys: Column | str) -> DataFrame:
    df = df.select(*keys, tokenize_sentences("text").alias("sentences"))
    df = df.withColumn("tokens", F.flatten("sentences"))
    return df.withColumn("template", build_template(F.col("tokens")))


def _item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    # Names cannot be detected in an all-lowercase or all-uppercase copy, so also index each item
    # in lowercase.
    variants = F.explode(F.array("text", F.lower("text"))).alias("text")
    items = benchmark.select("item_id", F.xxhash64("text").alias("item_hash"), variants)
    size = F.size("tokens")
    items = _canonicalise_texts(items, "item_id", "item_hash").withColumn(
        "item_tokens", size
    )
    sliding = F.when(
        size >= rules.min_words, _sliding_span(F.least(size, F.lit(rules.window)))
    )
    whole = F.when(
        F.size("plain") < rules.min_words,
        _window_span(size, F.lit(0), F.lit(0), whole=True),
    )
    widened = _widened_spans(rules, lambda width: width > rules.window)
    spans = F.concat(F.array_compact(F.array(sliding, whole)), widened)
    widths = list(range(rules.min_words, rules.window + 1))
    windows = _explode_windows(items.filter(size > 0), spans, widths, rules)
    return windows.withColumnsRenamed(
        {"start": "item_start", "words": "item_words"}
    ).distinct()


def _document_windows(
    docs: DataFrame, widths: list[int], whole_widths: list[int], rules: MatchRules
) -> DataFrame:
    base_widths = [width for width in widths if width <= rules.window] or [rules.window]
    spans = F.array(*(_sliding_span(F.lit(width)) for width in base_widths))
    if extended_widths := [width for width in widths if width > rules.window]:
        spans = F.concat(
            spans, _widened_spans(rules, lambda width: width.isin(extended_widths))
        )
    if whole_widths:
        spans = F.concat(spans, _sentence_spans(whole_widths))
    templates = _canonicalise_texts(docs, "doc_id", text_hash())
    return _explode_windows(templates, spans, base_widths, rules).drop(
        "width", "kinds", "whole"
    )


def _window_span(
    width: Column, first: Column, last: Column, whole: bool = False
) -> Column:
    """Build a struct describing windows of ``width`` starting at positions ``first`` to ``last``.

    A ``whole`` window covers complete sentences or an entire item, and only matches other
    ``whole`` windows.
    """
    fields = {"width": width, "first": first, "last": last, "whole": F.lit(whole)}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _sliding_span(width: Column) -> Column:
    return _window_span(width, F.lit(0), F.size("template") - width)


def _sentence_spans(widths: list[int]) -> Column:
    """Build a span for each window from a sentence start or capital letter to a sentence end."""

    def flag_last_token(sentence: Column) -> Column:
        return F.transform(sentence, lambda _, pos: pos == F.size(sentence) - 1)

    def build_spans(end_flags: Column) -> Column:
        def spans_ending_at(is_sentence_end: Column, pos: Column) -> Column:
            starts = F.filter(
                F.transform(F.lit(widths), lambda width: pos - width + 1), is_start
            )
            spans = F.transform(
                starts, lambda start: _window_span(pos - start + 1, start, start, True)
            )
            return F.when(is_sentence_end, spans)

        def is_start(start: Column) -> Column:
            has_capital = F.get("tokens", start).rlike(r"^\p{Lu}")
            return (start == 0) | F.get(end_flags, start - 1) | has_capital

        return F.flatten(F.array_compact(F.transform(end_flags, spans_ending_at)))

    # Bind the flags to a lambda argument so that Spark evaluates them once, not once per token.
    return F.transform(
        F.array(F.flatten(F.transform("sentences", flag_last_token))), build_spans
    )[0]


def _widened_spans(
    rules: MatchRules, width_filter: Callable[[Column], Column]
) -> Column:
    """Build a span for each way to widen a window to ``min_words`` literal (``plain``) tokens.

    A widened window has a literal token at the extended end and any number of slots at the other.
    """

    def spans_around(first: Column, i: Column) -> Column:
        last = F.get("plain", i + rules.min_words - 1)
        min_start = F.coalesce(F.get("plain", i - 1) + 1, F.lit(0))
        max_end = (
            F.coalesce(F.get("plain", i + rules.min_words), F.size("template")) - 1
        )
        starts = F.sequence(min_start, first)
        ends = F.array_remove(F.sequence(last, max_end), last)
        spans = F.concat(
            F.transform(
                starts, lambda start: _window_span(last - start + 1, start, start)
            ),
            F.transform(ends, lambda end: _window_span(end - first + 1, first, first)),
        )
        valid_spans = F.filter(spans, lambda span: width_filter(span["width"]))
        return F.when(
            (max_end - min_start >= rules.window) & last.isNotNull(), valid_spans
        )

    return F.flatten(F.array_compact(F.transform("plain", spans_around)))


def _explode_windows(
    df: DataFrame, spans: Column, widths: list[int], rules: MatchRules
) -> DataFrame:
    """Explode ``spans`` into one row per window, dropping ``tokens`` and ``template``.

    ``widths`` lists the widths of the non-widened windows.
    """
    tokens, template, start, width = map(
        F.col, ("tokens", "template", "start", "width")
    )

    def build_join_key(size: int) -> Column:
        pattern = [template[start + offset] for offset in range(size)]
        words = [F.lower(tokens[start + offset]) for offset in range(size)]
        n_slots = reduce(
            add, (token.startswith(_PLACEHOLDER).cast("int") for token in pattern)
        )
        has_enough_literals = n_slots <= size - rules.min_words
        hashed = F.when(has_enough_literals, F.xxhash64(*pattern)).otherwise(
            F.xxhash64(*words)
        )
        return F.when(width == size, hashed)

    positions = F.transform(
        template, lambda token, pos: F.when(~token.startswith(_PLACEHOLDER), pos)
    )
    df = df.withColumn("plain", F.array_compact(positions)).withColumn("spans", spans)
    # Use inline_outer so that Spark does not re-evaluate the spans to check for empty arrays.
    df = df.select("*", F.inline_outer("spans"))
    first, last = F.col("first"), F.col("last")
    windows = df.withColumn(
        "start", F.explode(F.when(last >= first, F.sequence(first, last)))
    )
    kinds = F.slice(template, start + 1, width)
    words = F.slice(tokens, start + 1, width)
    pattern = F.array_join(kinds, " ")
    literal_text = F.lower(F.array_join(words, " "))
    when_has_literal = F.when(pattern.rlike(f"(^| )[^{_PLACEHOLDER}]"), pattern)
    whole_key = F.when(
        F.col("whole"), F.xxhash64("whole", when_has_literal.otherwise(literal_text))
    )
    return windows.withColumns(
        {
            "key": F.coalesce(
                whole_key, *map(build_join_key, widths), F.xxhash64(kinds)
            ),
            "words": words,
            "kinds": kinds,
        }
    ).drop("sentences", "tokens", "template", "plain", "spans", "first", "last")


def _aggregate_alignments(matches: DataFrame, pair_keys: list[str]) -> DataFrame:
    """Aggregate matched item positions (``places``) and slot bindings per pair and ``shift``.

    The size of the collected sets is bounded by the item's length.
    """

    def bind_slot(kind: Column, pos: Column) -> Column:
        expected, actual = (
            F.lower(F.get(column, pos)) for column in ("item_words", "words")
        )
        return F.when(
            kind.startswith(_PLACEHOLDER),
            F.struct(expected.alias("asked"), actual.alias("found")),
        )

    def collect_union(values: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(values)))

    item_start = F.col("item_start")
    alignments = matches.groupBy(
        *pair_keys, (F.col("start") - item_start).alias("shift")
    ).agg(
        collect_union(F.sequence(item_start, item_start + F.col("width") - 1)).alias(
            "places"
        ),
        collect_union(F.array_compact(F.transform("kinds", bind_slot))).alias("slots"),
    )
    n_distinct = [
        F.size(F.array_distinct(f"slots.{side}")) for side in ("asked", "found")
    ]
    return alignments.withColumns(
        {
            "consistency": F.coalesce(
                F.try_divide(F.least(*n_distinct), F.size("slots")), F.lit(1.0)
            ),
            "reparameterised": F.exists(
                "slots", lambda slot: slot["asked"] != slot["found"]
            ),
        }
    )

"""Selection of terms associated with the toxic label, so that TF-IDF vectors can upweight them.

Each inflected form of an insult may be too rare to be significant on its own. Toxic examples with
no discriminative word therefore fall back to word *stems*, which pool the counts of those forms.
"""

import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.ranking import top_k

# Critical value of the log-likelihood ratio at p = 0.001.
MIN_RATIO = 10.83
# Each toxic example contributes only its top terms, excluding any that score far below its best.
# This filters out words that merely co-occur with an insult, by chance or in near-duplicates.
TERMS_PER_EXAMPLE = 5
MIN_SHARE_OF_BEST = 1 / 3
# A stem is a proper prefix of a word, marked with a trailing hyphen.
SHORTEST_STEM, LONGEST_STEM = 4, 7

_WORD = regex.compile(r"\w+")


def words_of(text: str) -> list[str]:
    """Split a text into case-folded runs of word characters."""
    return _WORD.findall(text.casefold())


def select_discriminative_terms(examples: DataFrame) -> list[str]:
    """Select terms that indicate toxicity from examples (``doc_id``, ``toxic``, distinct ``terms``).

    Returns at most ``TERMS_PER_EXAMPLE`` terms per toxic example, and none unless both labels occur.
    """
    n_total, n_toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not n_toxic or n_toxic == n_total:
        return []
    examples = examples.select("doc_id", "toxic", "terms")
    toxic_examples = examples.filter(F.col("toxic") == 1)
    words = _select_significant_terms(examples, toxic_examples, n_total, n_toxic)

    unmatched = toxic_examples.filter(~F.exists("terms", lambda word: word.isin(words)))
    if unmatched.isEmpty():
        return words
    stems = _select_significant_terms(
        _replace_terms_with_stems(examples, words),
        _replace_terms_with_stems(unmatched, words),
        n_total,
        n_toxic,
    )
    return words + stems


def get_stems(word: str) -> list[str]:
    """Return a word's stems, longest first."""
    return [
        f"{word[:n]}-"
        for n in range(min(len(word) - 1, LONGEST_STEM), SHORTEST_STEM - 1, -1)
    ]


def _replace_terms_with_stems(
    examples: DataFrame, excluded_words: list[str]
) -> DataFrame:
    """Drop ``excluded_words`` from each example's ``terms`` and replace the rest with their stems."""

    def extract_stems(n: int) -> Column:
        longer_words = F.filter("terms", lambda word: F.length(word) > n)
        return F.transform(
            longer_words, lambda word: F.concat(F.left(word, F.lit(n)), F.lit("-"))
        )

    stems = F.concat(*map(extract_stems, range(SHORTEST_STEM, LONGEST_STEM + 1)))
    remaining_words = F.filter("terms", lambda word: ~word.isin(excluded_words))
    return examples.withColumn("terms", remaining_words).withColumn(
        "terms", F.array_distinct(stems)
    )


def _select_significant_terms(
    examples: DataFrame, source_examples: DataFrame, n_total: int, n_toxic: int
) -> list[str]:
    """Return each source example's top ``terms`` that are overrepresented in toxic examples.

    Significance is measured by the log-likelihood ratio (Dunning, 1993).
    """
    # explode_outer keeps Spark from evaluating the terms a second time to filter out empty arrays.
    term = F.explode_outer("terms").alias("term")
    counts = examples.select("toxic", term).groupBy("term")
    counts = counts.agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
    n = F.col("n")
    hits = F.col("hits")
    toxic_rate = n_toxic / n_total
    cells = [
        (hits, n * toxic_rate),
        (n - hits, n * (1 - toxic_rate)),
        (n_toxic - hits, (n_total - n) * toxic_rate),
        (n_total - n - n_toxic + hits, (n_total - n) * (1 - toxic_rate)),
    ]
    llr = sum(
        F.when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    significant_terms = counts.withColumn("ratio", llr).filter(
        (hits > n * toxic_rate) & (llr > MIN_RATIO)
    )
    candidates = source_examples.select("doc_id", term).join(significant_terms, "term")
    top_terms = (
        top_k(candidates, ["doc_id"], [F.desc("ratio"), "term"], TERMS_PER_EXAMPLE)
        .withColumn("best", F.max("ratio").over(Window.partitionBy("doc_id")))
        .filter(F.col("ratio") >= MIN_SHARE_OF_BEST * F.col("best"))
    )
    return sorted(value for (value,) in top_terms.select("term").distinct().collect())

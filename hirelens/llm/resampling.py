"""Sample documents similar to a target dataset using importance resampling (Xie et al., 2023).

The target and the corpus are each modelled as a distribution over hashed n-gram buckets. An array
stores their log-ratio per bucket, and a document's weight is the sum over its n-grams. Adding
Gumbel noise and taking the top k scores samples documents without replacement, in proportion to
their importance. Logarithms are fixed-point integers in thousandths, so sums and ranks are exact.

The texts are read twice and never shuffled.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.filtering import only, text_hash
from hirelens.llm.regular_sort import with_ranks
from hirelens.llm.tasks import map_batches, map_text, text_chunks, sanitize_text
from hirelens.llm.word_ngrams import WordNgrams
from hirelens.scratch import checkpointed

_UNITS = 1000
_METRIC_COLUMNS = ["n_words", "n_features", "weight"]


@dataclass(frozen=True)
class SampleSpec:
    """Settings to sample a ``share`` (rounded down) of documents with ``min_words`` or more words."""

    share: Fraction | float = Fraction(5, 100)
    min_words: int = 20
    seed: int = 42


@dataclass(frozen=True)
class ImportanceWeights:
    """Importance model whose ``gains`` hold each bucket's target-to-corpus log probability ratio."""

    ngrams: WordNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, ngrams: WordNgrams = WordNgrams()
    ) -> Self:
        """Fit on the full ``text`` of every row in both inputs, with add-one smoothing.

        Duplicate rows each count, and null texts are ignored. An empty input is treated as uniform.
        """
        corpus_counts, target_counts = (
            _bucket_counts(df, ngrams) + 1.0 for df in (docs, target)
        )
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(
            ngrams, np.array([math.floor(_UNITS * math.log(ratio)) for ratio in ratios])
        )

    def measures(self, text: Column | str) -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``weight`` (all 0 if no words)."""
        model = SparkSession.active().sparkContext.broadcast(self)

        def compute_metrics(texts: pa.Array) -> pa.Array:
            totals = model.value.ngrams.totals(texts, model.value.gains)
            return pa.StructArray.from_arrays(totals, _METRIC_COLUMNS)

        fields = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
        return map_text(compute_metrics, f"struct<{fields}>", text)

    def ranking(self, docs: DataFrame, spec: SampleSpec = SampleSpec()) -> DataFrame:
        """Return each row's ``doc_id``, ``text_hash``, :meth:`measures`, ``score`` and ``rank``.

        Sampled rows are ranked from 1 by descending score, then ascending id. Other rows get a null
        rank. A null id gets the same noise as an empty id and sorts last in ties. Duplicate rows
        each count and get consecutive ranks. Other columns are ignored; empty input returns no rows.
        """
        doc_id = F.col("doc_id").cast("long")
        scored = checkpointed(
            docs.select(doc_id, text_hash(), self.measures("text").alias("measures"))
            .select("doc_id", "text_hash", "measures.*")
            .withColumn("score", F.col("weight") + _gumbel_noise(spec.seed))
        )
        is_eligible = F.col("n_words") >= spec.min_words
        eligible = scored.filter(is_eligible)
        sample_size = math.floor(Fraction(str(spec.share)) * eligible.count())
        ranked = with_ranks(
            eligible, [-F.col("score"), doc_id, F.col("text_hash")], sample_size
        )
        return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)

    def resample(self, docs: DataFrame, spec: SampleSpec = SampleSpec()) -> DataFrame:
        """Return the sampled rows unchanged, including all duplicates of each sampled row."""
        return only(docs, self.ranking(docs, spec).filter(F.isnotnull("rank")))


def kl_divergence(
    docs: DataFrame, target: DataFrame, ngrams: WordNgrams = WordNgrams()
) -> float:
    """Compute KL(target || documents) between the n-gram distributions, in nats.

    The decrease from the full corpus to a sample measures the benefit of resampling. Both inputs
    are counted in full as in :meth:`ImportanceWeights.fit`, so equal inputs give 0, even if empty.
    """
    counts = (_bucket_counts(df, ngrams) + 1.0 for df in (docs, target))
    doc_probs, target_probs = (n / n.sum() for n in counts)
    return float(target_probs @ np.log(target_probs / doc_probs))


def _bucket_counts(docs: DataFrame, ngrams: WordNgrams) -> np.ndarray:
    def count_ngrams(batches):
        n = np.zeros(ngrams.buckets, np.int64)
        for chunk in text_chunks(batches):
            n += ngrams.counts(chunk["text"])
        yield {"bucket": np.flatnonzero(n), "n": n[n > 0]}

    partial_counts = map_batches(
        docs.select(sanitize_text()), count_ngrams, "bucket int, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(ngrams.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from only the seed and id, so task retries produce the same scores."""
    key = F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    uniform = (
        F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2.0**32
    return F.floor(-_UNITS * F.log(-F.log(uniform)))

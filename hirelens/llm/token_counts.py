"""Exact token statistics from a histogram of encoded lengths.

The corpus is tokenized once and only ``(length, documents)`` pairs are shuffled. A corpus of T
tokens has at most about sqrt(2T) distinct lengths. Totals, quantiles and truncation statistics are
derived from the histogram's suffix sums without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.tasks import map_batches, text_chunks, sanitize_text
from hirelens.llm.tokenizing import broadcast_encoder
from hirelens.scratch import checkpointed

# Width of the length bands used for partial sums. T tokens span at most about sqrt(2T / width) bands.
_BAND = 64


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per encoded length ``n_tokens``, with the columns of :func:`with_suffix_sums`.

    Every row of ``docs`` is counted, including duplicates. Texts are encoded without truncation or
    special tokens, and a null or empty text has length 0. Other columns are ignored, and empty
    input produces no rows.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_lengths(batches):
        for chunk in text_chunks(batches):
            _, offsets = get_encoder().encode(chunk["text"])
            lengths, doc_counts = np.unique(np.diff(offsets), return_counts=True)
            yield {"n_tokens": pa.array(lengths), "documents": pa.array(doc_counts)}

    counts = map_batches(
        docs.select(sanitize_text()), count_lengths, "n_tokens long, documents long"
    )
    return with_suffix_sums(
        counts.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))
    )


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add suffix sums to a table of ``documents`` counts per distinct ``n_tokens``.

    ``documents_at_least`` and ``tokens_at_least`` sum over this length and all longer ones,
    ``truncated_tokens`` is the number of tokens left after truncating every document to this
    length, and ``share_at_most`` is the fraction of documents that need no truncation.
    """
    counts = (
        checkpointed(counts.select("n_tokens", "documents"))
        .withColumn("tokens", F.col("n_tokens") * F.col("documents"))
        .withColumn("band", F.floor(F.col("n_tokens") / _BAND))
    )
    metrics = ("documents", "tokens")
    bands = counts.groupBy("band").agg(
        *(F.sum(metric).alias(metric) for metric in metrics)
    )
    desc_window = Window.orderBy(F.desc("band"))
    preceding_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands = bands.select(
        "band",
        *(
            F.coalesce(F.sum(m).over(preceding_window), F.lit(0)).alias(f"{m}_above")
            for m in metrics
        ),
        *(F.sum(m).over(full_window).alias(f"total_{m}") for m in metrics),
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    suffix_sums = counts.join(F.broadcast(bands), "band").withColumns(
        {
            f"{m}_at_least": F.sum(m).over(band_window) + F.col(f"{m}_above")
            for m in metrics
        }
    )
    return suffix_sums.select(
        "n_tokens",
        "documents",
        "documents_at_least",
        "tokens_at_least",
        (F.col("total_tokens") - _truncated_token_count(F.col("n_tokens"))).alias(
            "truncated_tokens"
        ),
        (_documents_at_most() / F.col("total_documents")).alias("share_at_most"),
        "total_documents",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each ``share`` of documents, or null if none exist."""

    def build_quantile(share: float) -> Column:
        covers_share = _documents_at_most() >= F.col("total_documents") * F.lit(
            Decimal(str(share))
        )
        n_tokens = F.min(F.when(covers_share, F.col("n_tokens")))
        return F.struct(F.lit(float(share)).alias("share"), n_tokens.alias("n_tokens"))

    return histogram.agg(F.array(*map(build_quantile, shares)).alias("rows")).select(
        F.inline("rows")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``kept_tokens``, ``cut_tokens`` and ``cut_documents`` for each ``context_limit``."""

    def build_totals(limit: int) -> Column:
        exceeds_limit = F.col("n_tokens") > limit
        # Both values peak at the first length above the limit, so max() selects that suffix sum.
        cut_tokens = F.coalesce(
            F.max(F.when(exceeds_limit, _truncated_token_count(F.lit(limit)))), F.lit(0)
        )
        cut_documents = F.coalesce(
            F.max(F.when(exceeds_limit, F.col("documents_at_least"))), F.lit(0)
        )
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            (F.coalesce(F.max("total_tokens"), F.lit(0)) - cut_tokens).alias(
                "kept_tokens"
            ),
            cut_tokens.alias("cut_tokens"),
            cut_documents.alias("cut_documents"),
        )

    return histogram.agg(F.array(*map(build_totals, limits)).alias("rows")).select(
        F.inline("rows")
    )


def _truncated_token_count(limit: Column) -> Column:
    return F.col("tokens_at_least") - limit * F.col("documents_at_least")


def _documents_at_most() -> Column:
    return F.col("total_documents") - F.col("documents_at_least") + F.col("documents")

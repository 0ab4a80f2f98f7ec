"""Join per-document results back to the corpus while minimising the amount of text shuffled."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.tasks import arrow_call, sanitize_text
from hirelens.operators.bloom import BloomFilter
from hirelens.scratch import checkpointed

# About 64 MB as a hash table.
MAX_BROADCAST_KEYS = 1_000_000

DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows whose ``doc_id`` is null or duplicated."""
    return F.xxhash64("text").alias("text_hash")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on (``doc_id``, ``text_hash``), keeping all columns."""
    return _filter_by_keys(docs, rejected, "anti")


def only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with ``wanted`` on (``doc_id``, ``text_hash``), keeping all columns."""
    return _filter_by_keys(docs, wanted, "semi")


def with_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Left-join the array column ``name`` from ``findings``, defaulting to an empty array.

    ``findings`` must have at most one row per document. It can be arbitrarily large, so it is
    never broadcast. Only documents that pass a Bloom filter of its keys are shuffled for the join.
    """
    findings = checkpointed(findings)
    bloom = BloomFilter.of(findings.select(DOCUMENT_KEY), findings.count())
    joined = _join_on_document_key(
        bloom.passing(docs, "doc_id", text_hash()), findings.hint("merge"), "left"
    )
    return (
        joined.select("docs.*", name)
        .unionByName(
            bloom.failing(docs, "doc_id", text_hash()), allowMissingColumns=True
        )
        .withColumn(name, F.coalesce(name, F.array()))
    )


def rewrite_texts(
    docs: DataFrame,
    findings: DataFrame,
    name: str,
    rewrite: Callable[[pa.Array, pa.Array], pa.Array],
) -> DataFrame:
    """Rewrite ``text`` for documents that have findings, preserving all rows and columns.

    ``rewrite`` receives the texts and the arrays from :func:`with_findings`. Texts without
    findings, including nulls, are left unchanged and are not sent to Python.
    """
    packed = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long"), sanitize_text()
    )
    row, has_findings = F.col("row"), F.size(name) > 0
    rewritten = arrow_call(
        rewrite, "string", F.when(has_findings, F.col("text")).otherwise(""), name
    )
    text = F.when(has_findings, rewritten).otherwise(row["text"])
    columns = (
        (text if column == "text" else row[column]).alias(column)
        for column in docs.columns
    )
    return with_findings(packed, findings, name).select(*columns)


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = checkpointed(keys.select(DOCUMENT_KEY))
    if (n_keys := keys.count()) <= MAX_BROADCAST_KEYS:
        return _join_on_document_key(docs, F.broadcast(keys), how)
    bloom = BloomFilter.of(keys, n_keys)
    joined = _join_on_document_key(
        bloom.passing(docs, "doc_id", text_hash()), keys, how
    )
    return (
        joined
        if how == "semi"
        else joined.union(bloom.failing(docs, "doc_id", text_hash()))
    )


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("keys.doc_id"))
    same_text = text_hash() == F.col("keys.text_hash")
    return docs.alias("docs").join(keys.alias("keys"), same_id & same_text, how)

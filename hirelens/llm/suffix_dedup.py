"""Exact substring deduplication using a distributed sample sort of the corpus's suffixes.

1. Sort a sample of the suffixes and pick evenly spaced ones as *splitters* (range boundaries).
2. Range-partition the suffixes by their leading bytes into *buckets* between adjacent splitters.
   Ties are broken by position, so copies of a very common passage spread over several buckets.
3. Sort each bucket with multikey quicksort, which makes equal substrings adjacent, earliest first.
4. Compare across bucket boundaries. A substring that shares a prefix with a splitter may also occur
   in the next bucket, so each bucket emits its first occurrence for comparison.

Only the sparse suffixes of :mod:`hirelens.llm.suffixes` are shuffled. Where two adjacent ones match
partially, the bucket expands and sorts the substrings they represent. Substrings are compared by
bytes, never by hash, so the result matches that of a full suffix array (Lee et al., 2022).

The number of shuffle partitions (*routes*) is capped. If there are more buckets, adjacent ones
share a partition, and the splitters between them are shuffled along with the data. The number of
corpus scans is therefore constant, and neither the broadcast size nor the number of compressed
blocks (*parcels*) per batch keeps growing with the corpus.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.arrays import concat_ranges, splitmix64, slice_by_size
from hirelens.llm.filtering import DOCUMENT_KEY, rewrite_texts, text_hash, with_findings
from hirelens.llm.intervals import merge_intervals
from hirelens.llm.multikey_sort import multikey_order
from hirelens.llm.suffix_parcels import TRAINING_BYTES, ParcelCodec
from hirelens.llm.suffixes import (
    SuffixLayout,
    as_keys,
    common_prefix_lengths,
    get_positions,
    equals_previous,
)
from hirelens.llm.tasks import (
    Columns,
    arrow_call,
    as_bytes,
    select_ids_and_texts,
    map_batches,
    text_chunks,
)
from hirelens.operators.ordering import with_row_numbers
from hirelens.scratch import (
    checkpointed,
    releasing_shuffles,
    create_scratch_dir,
    materialize_to_parquet,
)

# Bucket ids are local to a partition. This sentinel id marks a splitter row rather than a parcel.
_SPLITTER = -1
_PARCELS_SCHEMA = "route int, bucket int, suffixes binary"
# A span to remove or, if ``string`` is set, a candidate to compare across bucket boundaries first.
_SPANS_SCHEMA = "doc_id long, text_hash long, start long, stop long, string binary"
_SAMPLES_PER_BUCKET = 64
_SUFFIXES_PER_BATCH = 200_000


@dataclass(frozen=True)
class BucketConfig:
    """Partitioning settings for the suffix sort. Neither setting affects the result.

    A task sorts about ``suffixes`` suffixes at a time and needs 1 KB per suffix. ``routes`` caps
    the number of shuffle partitions, and one splitter is broadcast per partition. A task with
    several buckets groups its suffixes by bucket using Spark's local sort, which can spill to disk.
    """

    suffixes: int = 200_000
    routes: int = 32_768


class _Splitters(NamedTuple):
    """Sorted partition boundaries, splitter rows within partitions, and the parcel codec."""

    outer: list[bytes]
    inner: DataFrame | None
    packer: ParcelCodec


def find_repeated_spans(
    docs: DataFrame, length: int = 100, buckets: BucketConfig = BucketConfig()
) -> DataFrame:
    """Find the maximal UTF-8 byte spans, ``[start, stop)``, that duplicate earlier text.

    A byte is in a span if it is covered by a ``length``-byte substring that also occurs earlier:
    in a document with a lower ``doc_id``, or at a lower offset in the same one, overlapping or not.
    Substrings never cross documents, so null, empty and shorter texts have no spans.

    Null ids sort last, and ties on id are broken by ``text_hash``. Duplicate rows count as one
    document. Other columns are ignored, and empty input gives no rows.
    """
    layout = SuffixLayout(length)
    texts = select_ids_and_texts(docs).select("*", text_hash())
    if (
        ids_are_unique := texts.groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        # Unique ids need no tiebreaker, and the hash would only increase the shuffle size.
        distinct = texts.withColumn("text_hash", F.lit(0).cast("long"))
    else:
        distinct = texts.dropDuplicates(DOCUMENT_KEY)

    scratch_dir = create_scratch_dir(docs.sparkSession, "suffix-dedup")
    splitters = _sample_splitters(distinct, layout, buckets)
    with releasing_shuffles(docs.sparkSession):
        raw_spans = materialize_to_parquet(
            _sort_buckets(distinct, layout, splitters), scratch_dir
        )
    spans = merge_intervals(_compare_across_boundaries(raw_spans), DOCUMENT_KEY)
    if ids_are_unique:
        hashes = texts.select(F.col("doc_id").alias("hashed_id"), "text_hash")
        spans = spans.drop("text_hash").join(
            hashes, F.col("doc_id").eqNullSafe(F.col("hashed_id"))
        )
    return spans.select(*DOCUMENT_KEY, "start", "stop")


def remove_repeats(
    docs: DataFrame, length: int = 100, buckets: BucketConfig = BucketConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, duplicate ``spans`` and remaining content.

    Spans come from :func:`find_repeated_spans`. ``kept`` holds the exact remaining bytes. ``text``
    is the same content without the partial UTF-8 characters left at span boundaries. Duplicate
    rows all get the same result.
    """
    spans = _spans_by_document(docs, length, buckets)

    def get_remaining_bytes(*columns: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, _split_around_spans(*columns)), pa.binary())

    return with_findings(select_ids_and_texts(docs), spans, "spans").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        arrow_call(get_remaining_bytes, "binary", "text", "spans").alias("kept"),
        arrow_call(_remove_spans, "string", "text", "spans").alias("text"),
    )


def without_repeats(
    docs: DataFrame, length: int = 100, buckets: BucketConfig = BucketConfig()
) -> DataFrame:
    """Return all rows and columns, with ``text`` deduplicated as in :func:`remove_repeats`.

    A fully duplicated text becomes empty. Texts without duplicate spans, including nulls, and all
    other columns are unchanged. Duplicate rows get the same result, and empty input stays empty.
    """
    return rewrite_texts(
        docs, _spans_by_document(docs, length, buckets), "spans", _remove_spans
    )


def _spans_by_document(
    docs: DataFrame, length: int, buckets: BucketConfig
) -> DataFrame:
    sorted_spans = F.sort_array(F.array_agg(F.struct("start", "stop"))).alias("spans")
    return (
        find_repeated_spans(docs, length, buckets)
        .groupBy(DOCUMENT_KEY)
        .agg(sorted_spans)
    )


def _sample_splitters(
    texts: DataFrame, layout: SuffixLayout, buckets: BucketConfig
) -> _Splitters:
    sample_interval = max(buckets.suffixes // _SAMPLES_PER_BUCKET, 1)
    bucket_stride = buckets.suffixes // sample_interval

    def sample_suffixes(batches):
        for suffixes in _suffix_batches(batches, layout):
            pos = suffixes["place"]
            hashes = splitmix64(
                splitmix64(pos["doc_id"] ^ pos["text_hash"]) + pos["start"]
            )
            yield {
                "suffix": [
                    row.tobytes() for row in suffixes[hashes % sample_interval == 0]
                ]
            }

    with create_scratch_dir(texts.sparkSession, "suffix-sample") as scratch_dir:
        sample = materialize_to_parquet(
            map_batches(texts, sample_suffixes, "suffix binary"), scratch_dir
        )
        ranked = with_row_numbers(
            sample,
            ["suffix"],
            "rank",
            lambda df: materialize_to_parquet(df, scratch_dir),
        )
        n_samples, rank = sample.count(), F.col("rank")
        partition_stride = bucket_stride * math.ceil(
            (n_samples // bucket_stride + 1) / buckets.routes
        )
        is_outer = rank % partition_stride == 0
        is_training_row = (
            rank % (n_samples * layout.record.itemsize // TRAINING_BYTES + 1) == 0
        )
        collected = (
            ranked.filter(is_outer | is_training_row)
            .select("suffix", is_outer)
            .collect()
        )
        min_key, max_key = (
            byte * layout.record.itemsize for byte in (b"\x00", b"\xff")
        )
        inner = ranked.filter((rank % bucket_stride == 0) & ~is_outer).select(
            F.floor(rank / partition_stride).cast("int"), F.lit(_SPLITTER), "suffix"
        )
        return _Splitters(
            [
                min_key,
                *sorted(
                    bytes(suffix) for suffix, is_boundary in collected if is_boundary
                ),
                max_key,
            ],
            checkpointed(inner) if partition_stride > bucket_stride else None,
            ParcelCodec.trained([bytes(suffix) for suffix, _ in collected]),
        )


def _suffix_batches(
    batches: Iterable[pa.RecordBatch], layout: SuffixLayout
) -> Iterator[np.ndarray]:
    parts = (
        part.tobytes()
        for chunk in text_chunks(batches)
        for part in layout.suffixes(chunk)
    )
    return _rebatch_suffixes(parts, layout)


def _rebatch_suffixes(
    parts: Iterable[bytes], layout: SuffixLayout
) -> Iterator[np.ndarray]:
    """Coalesce small buffers of serialized suffixes into batches of bounded size."""
    buffer = bytearray()
    for part in parts:
        buffer += part
        if len(buffer) >= _SUFFIXES_PER_BATCH * layout.record.itemsize:
            batch, buffer = buffer, bytearray()
            yield np.frombuffer(batch, layout.record)
    if buffer:
        yield np.frombuffer(buffer, layout.record)


def _sort_buckets(
    texts: DataFrame, layout: SuffixLayout, splitters: _Splitters
) -> DataFrame:
    """Shuffle and sort the suffixes, one task per partition, and return each bucket's spans."""
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (splitters.outer, splitters.packer)
    )

    def assign_partitions(batches):
        outer, codec = broadcast.value
        partition_bounds = layout.from_bytes(outer[1:-1])
        for suffixes in _suffix_batches(batches, layout):
            parcels = codec.parcels(suffixes, partition_bounds)
            yield _parcels_to_columns(
                (partition, 0, parcel) for partition, parcel in parcels.items()
            )

    def assign_buckets(batches):
        (_, codec), inner = broadcast.value, []
        for partition, bucket, payloads in _group_by_bucket(batches):
            if bucket == _SPLITTER:
                inner = sorted(payloads)
                yield _parcels_to_columns(
                    (partition, _SPLITTER, splitter) for splitter in inner
                )
                continue
            for suffixes in _rebatch_suffixes(codec.unpacked(payloads), layout):
                parcels = codec.parcels(suffixes, layout.from_bytes(inner))
                yield _parcels_to_columns(
                    (partition, *item) for item in parcels.items()
                )

    def find_spans(batches):
        (outer, codec), inner = broadcast.value, []
        for partition, bucket, payloads in _group_by_bucket(batches):
            if bucket == _SPLITTER:
                inner = sorted(payloads)
                continue
            bounds = [outer[partition], *inner, outer[partition + 1]][
                bucket : bucket + 2
            ]
            suffixes = _sort_records(layout.from_bytes(codec.unpacked(payloads)))
            yield from _bucket_spans(suffixes, layout.from_bytes(bounds), layout)

    parcel_rows = map_batches(texts, assign_partitions, _PARCELS_SCHEMA)
    n_partitions = len(splitters.outer) - 1
    if splitters.inner is None:
        return map_batches(
            parcel_rows.repartitionById(n_partitions, "route"),
            find_spans,
            _SPANS_SCHEMA,
        )
    shuffled = parcel_rows.union(splitters.inner).repartitionById(n_partitions, "route")
    bucketed = map_batches(
        shuffled.sortWithinPartitions("bucket"), assign_buckets, _PARCELS_SCHEMA
    )
    return map_batches(
        bucketed.sortWithinPartitions("bucket"), find_spans, _SPANS_SCHEMA
    )


def _parcels_to_columns(parcels: Iterable[tuple[int, int, bytes]]) -> Columns:
    return dict(zip(("route", "bucket", "suffixes"), map(list, zip(*parcels))))


def _group_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, Iterator[bytes]]]:
    """Yield ``(partition, bucket, payloads)`` for each run of consecutive rows in one bucket."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (partition, bucket), group in groupby(rows, itemgetter(0, 1)):
        yield partition, bucket, map(itemgetter(2), group)


def _sort_records(records: np.ndarray) -> np.ndarray:
    return as_keys(records).take(multikey_order(records)).view(records.dtype)


def _bucket_spans(
    suffixes: np.ndarray, bounds: np.ndarray, layout: SuffixLayout
) -> Iterator[Columns]:
    """Yield a sorted bucket's duplicate spans and its candidates for cross-bucket comparison."""
    is_duplicate = equals_previous(suffixes)
    duplicates, suffixes = suffixes.compress(is_duplicate), suffixes.compress(
        ~is_duplicate
    )
    yield _records_to_spans(
        duplicates, layout.length, duplicates["farthest"], duplicates["nearest"]
    )

    # A substring can have a duplicate only if all its bytes from the anchor onward match an
    # adjacent suffix or, for a duplicate in another bucket, the splitter between the buckets.
    adjacent_lcp = np.pad(common_prefix_lengths(suffixes[:-1], suffixes[1:]), 1)
    boundary_lcp = np.maximum(
        *(common_prefix_lengths(suffixes, bound) for bound in bounds)
    )
    max_lcp = np.max([adjacent_lcp[:-1], adjacent_lcp[1:], boundary_lcp], axis=0)
    nearest = np.maximum(suffixes["nearest"], layout.length - max_lcp)
    candidates = np.flatnonzero(nearest <= suffixes["farthest"])
    suffixes, nearest, boundary_lcp = (
        suffixes.take(candidates),
        nearest[candidates],
        boundary_lcp[candidates],
    )
    stops = suffixes["farthest"].astype(np.int64) + 1

    # Equal substrings have equal shifts, so process a few shifts at a time to bound memory use.
    n_starts, n_stops = (
        np.bincount(ends, minlength=layout.max_shift + 2) for ends in (nearest, stops)
    )
    for shift_range in slice_by_size(
        np.cumsum(n_starts - n_stops), _SUFFIXES_PER_BATCH
    ):
        starts = np.maximum(nearest, shift_range.start)
        counts = (np.minimum(stops, shift_range.stop) - starts).clip(min=0)
        rows = np.arange(len(suffixes)).repeat(counts)
        shifts = concat_ranges(starts, counts)
        substrings = layout.strings(suffixes, rows, shifts)
        order = multikey_order(substrings)
        is_repeat = np.empty(len(substrings), bool)
        is_repeat[order] = equals_previous(substrings.take(order))

        # A suffix's duplicate substrings all cover its anchor, so they merge into one span.
        match_rows = rows[is_repeat]
        match_shifts = shifts[is_repeat]
        is_first = np.diff(match_rows, prepend=-1) != 0
        is_last = np.diff(match_rows, append=-1) != 0
        matched = suffixes.take(match_rows[is_first])
        yield _records_to_spans(
            matched, layout.length, match_shifts[is_last], match_shifts[is_first]
        )
        unresolved = substrings.compress(
            ~is_repeat & (boundary_lcp[rows] + shifts >= layout.length)
        )
        unresolved_bytes = [substring.tobytes() for substring in unresolved["string"]]
        yield {
            **_records_to_spans(unresolved, layout.length),
            "string": unresolved_bytes,
        }


def _records_to_spans(
    records: np.ndarray,
    length: int,
    farthest: np.ndarray | int = 0,
    nearest: np.ndarray | int = 0,
) -> Columns:
    """Return one span per record, covering its substrings at shifts ``nearest`` to ``farthest``."""
    positions = get_positions(records)
    start = positions["start"] - farthest
    stop = positions["start"] - nearest + length
    return {**positions, "start": start, "stop": stop, "string": pa.nulls(len(records))}


def _compare_across_boundaries(spans: DataFrame) -> DataFrame:
    """Return confirmed spans plus candidates that have an earlier occurrence in another bucket."""
    # Each bucket emits a given substring at most once.
    by_position = [F.asc_nulls_last("doc_id"), "text_hash", "start"]
    row_number = F.row_number().over(Window.partitionBy("string").orderBy(by_position))
    duplicates = (
        spans.filter(F.isnotnull("string"))
        .withColumn("turn", row_number)
        .filter(F.col("turn") > 1)
    )
    return (
        spans.filter(F.isnull("string")).union(duplicates.drop("turn")).drop("string")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = (
        "".join(p.decode(errors="ignore") for p in parts)
        for parts in _split_around_spans(texts, spans)
    )
    return pa.array(cleaned, pa.string())


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the byte segments before, between and after the spans of each text."""
    for text, text_spans in zip(as_bytes(texts), spans.to_pylist()):
        starts = [0, *(span["stop"] for span in text_spans)]
        stops = [*(span["start"] for span in text_spans), len(text)]
        yield [text[start:stop] for start, stop in zip(starts, stops)]

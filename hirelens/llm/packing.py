"""Bin packing of documents into training sequences by first-fit decreasing (Johnson, 1973).

Documents are hash-partitioned into groups of a fixed target size, and each group is packed
independently. Every group then has the corpus's length distribution, regardless of document order,
source or duplication, and partitioning costs only about one partially filled sequence per group.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.arrays import sizes_to_offsets, concat_ranges
from hirelens.llm.tasks import select_ids_and_texts, map_batches, text_chunks
from hirelens.llm.tokenizing import broadcast_encoder
from hirelens.scratch import checkpointed

GROUP_BYTES = 8 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Per-document overhead, added to the text size when sizing groups.
_DOCUMENT_BYTES = 64
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long"
_SEQUENCE_SCHEMA = f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{_PIECE_SCHEMA}, offset long>>"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    pad_id: int = 0,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    Each document is tokenized and terminated with ``eos_id``. Only documents longer than
    ``capacity`` are split, into full-length pieces and a remainder. ``ids`` holds little-endian
    32-bit integers, padded to ``capacity`` unless ``n_tokens`` is a power of two. Each group holds
    about ``group_bytes`` of text. Sequence ids are unique but not consecutive. The result is
    deterministic if document ids are unique.

    A null or empty text is encoded as just ``eos_id``. Every row is packed, even with a null or
    duplicate ``doc_id``; pieces of equal length are ordered by id. Other columns are ignored, and
    empty input returns no sequences.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches):
        for chunk in text_chunks(batches):
            ids, offsets = get_encoder().encode(chunk["text"], eos_id)
            doc_tokens = np.diff(offsets)
            n_pieces = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
            start = concat_ranges(0, n_pieces) * capacity
            bounds = np.append(offsets[doc_indices] + start, len(ids))
            yield {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": start,
                "length": np.diff(bounds),
                "doc_tokens": doc_tokens[doc_indices],
                "ids": _ids_to_binary(ids, bounds),
                "row": chunk["row"].take(doc_indices),
            }

    def pack_group(key: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        first_id = key[0].as_py() << 32
        return _build_sequences(
            pieces.drop_columns(["row", "group"]), first_id, capacity, pad_id
        )

    keyed_df, total_bytes = _with_unique_row_key(select_ids_and_texts(docs))
    n_groups = max(math.ceil(total_bytes / group_bytes), 1)
    pieces_df = map_batches(
        keyed_df, tokenize_and_split, f"{_PIECE_SCHEMA}, ids binary, row long"
    )
    # Hash each piece separately so that a long document cannot skew one group.
    group = F.pmod(F.xxhash64(F.lit(seed), "row", "start"), F.lit(n_groups))
    partitioned_df = pieces_df.withColumn("group", group.cast("int")).repartitionById(
        n_groups, F.col("group")
    )
    return partitioned_df.groupBy("group").applyInArrow(pack_group, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``ids`` and its position in the document and sequence."""
    first_byte = F.col("offset") * _TOKEN_ID_DTYPE.itemsize + 1
    ids = F.substring(
        "ids", first_byte, F.col("length") * _TOKEN_ID_DTYPE.itemsize
    ).alias("ids")
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", ids
    )


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    """Assign each length, in order, to the first bin with enough free space.

    A tournament tree stores each bin's free space in its leaves and the subtree maximum in each
    internal node, so finding and updating a bin take logarithmic time.
    """
    n_leaves = 1 << (len(lengths) - 1).bit_length()
    free = [capacity] * (2 * n_leaves)
    bins = []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free[2 * node] < length)
        bins.append(node - n_leaves)
        free[node] -= length
        while node > 1 and free[node // 2] != (
            max_free := max(free[node], free[node ^ 1])
        ):
            node //= 2
            free[node] = max_free
    return bins


def _with_unique_row_key(texts_df: DataFrame) -> tuple[DataFrame, int]:
    """Add a unique ``row`` key for partitioning, and return the DataFrame and its size in bytes.

    The key is ``doc_id`` if that is unique. Otherwise it is a generated surrogate key, so that a
    duplicate id cannot skew one group.
    """
    size = F.sum(F.octet_length("text").cast("long") + _DOCUMENT_BYTES).alias("size")
    id_stats_df = texts_df.groupBy("doc_id").agg(size, F.count("*").alias("rows"))
    total_bytes, max_rows_per_id = (
        id_stats_df.agg(F.sum("size"), F.max("rows")).fillna(0).first()
    )
    if max_rows_per_id > 1:
        return (
            checkpointed(texts_df.withColumn("row", F.monotonically_increasing_id())),
            total_bytes,
        )
    return texts_df.withColumn("row", F.col("doc_id")), total_bytes


def _build_sequences(
    pieces: pa.Table, first_id: int, capacity: int, pad_id: int
) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    pieces = pieces.sort_by([("length", "descending"), *tie_breakers])
    bins = np.array(first_fit(pieces["length"].to_pylist(), capacity))
    pieces = pieces.take(np.argsort(bins, kind="stable"))
    bins = np.sort(bins)

    piece_offsets = sizes_to_offsets(np.bincount(bins))
    token_offsets = sizes_to_offsets(pieces["length"].to_numpy())
    n_tokens = np.diff(token_offsets[piece_offsets])
    padding = np.where(np.bitwise_count(n_tokens) == 1, 0, capacity - n_tokens)
    pad_bytes = np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()
    piece_bytes = pieces["ids"].to_pylist()
    ids = [
        b"".join([*piece_bytes[start:stop], pad_bytes * n_pad])
        for start, stop, n_pad in zip(
            piece_offsets, piece_offsets[1:], padding.tolist()
        )
    ]
    offsets = token_offsets[:-1] - token_offsets[piece_offsets[bins]]
    piece_metadata = pieces.drop_columns("ids").append_column(
        "offset", pa.array(offsets)
    )
    return pa.table(
        {
            "sequence_id": first_id + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "ids": ids,
            "pieces": pa.ListArray.from_arrays(
                piece_offsets, piece_metadata.to_struct_array().combine_chunks()
            ),
        }
    )


def _ids_to_binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(bounds * _TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids.astype(_TOKEN_ID_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )

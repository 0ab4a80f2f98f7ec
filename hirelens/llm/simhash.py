"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and deletion variants.

The 64 bits are split into ``d // 2 + 1`` segments, so fingerprints within Hamming distance ``d``
differ by at most one bit in some segment. Each segment is indexed with one bit at a time masked
to 0, so two such segments always share a signature and an equi-join finds them. For ``d = 3``
this gives two 32-bit segments, far more selective than exact matching on four 16-bit segments.

Fingerprints are deduplicated before the join, and those that share a segment value are grouped
into blocks of bounded size. Tasks verify candidate block pairs and emit a spanning forest instead
of all matching pairs. Within a dense cluster of distinct near-duplicates, the number of comparisons
is still quadratic in the number of blocks.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hirelens.llm.arrays import concat_ranges, slice_by_size
from hirelens.llm.filtering import only, text_hash, without
from hirelens.llm.forests import STARS_SCHEMA, merge_stars, reduce_to_stars
from hirelens.llm.tasks import ascii_words, map_batches, map_text
from hirelens.operators.joins import join_to_groups
from hirelens.scratch import checkpointed, create_scratch_dir, materialize_to_parquet

SEED = 42
BLOCK_SIZE = 1024

_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 20


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, as a long, by strict bitwise majority of XXH64 shingle hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts.
    A text with too few words forms a single shingle; a null text or one without words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [_majority_bits(words, shingle_words) for words in ascii_words(texts)]
        return pa.array(np.packbits(bits).view("<i8"))

    return map_text(compute_fingerprints, "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Groups are connected components, with edges between fingerprints within Hamming distance
    ``max_distance``. Null and empty texts are duplicates of each other. ``is_first`` marks the
    group's lowest id, with null ids last and ties broken by ``text_hash``. Duplicate rows are
    preserved, texts are never truncated, other columns are ignored, and empty input gives no rows.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = checkpointed(docs.select("doc_id", text_hash(), fingerprint))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")

    with create_scratch_dir(docs.sparkSession, "simhash") as scratch_dir:
        distinct = hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
        distinct = materialize_to_parquet(distinct, scratch_dir)
        labels = merge_stars(
            _link_near_duplicates(distinct, max_distance, block_size), scratch_dir
        )
        labelled = distinct.join(
            labels.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        component = F.coalesce("component", "fingerprint")
        labelled = materialize_to_parquet(
            labelled.withColumn("component", component), scratch_dir
        )
        groups = labelled.groupBy("component").agg(
            F.min("first").alias("first"), F.count("*").alias("members")
        )
        members = join_to_groups(
            labelled.drop("first"), groups, ["component"], "members"
        )
        members = members.select("fingerprint", "first", "copies")
        grouped = join_to_groups(hashed_docs, members, ["fingerprint"], "copies")

    return grouped.select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, the first, from each :func:`near_duplicate_groups` group, unchanged."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = groups.groupBy("doc_id", "text_hash", "is_first").count()
    duplicate_keys = checkpointed(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    unique_docs = without(docs, duplicate_keys)
    first_keys = duplicate_keys.filter("is_first")
    if first_keys.isEmpty():
        return unique_docs
    return unique_docs.union(only(docs, first_keys).dropDuplicates(["doc_id", "text"]))


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def _link_near_duplicates(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return star graphs connecting all distinct fingerprints within ``max_distance`` bits."""
    blocks = checkpointed(
        _build_blocks(fingerprints, max_distance // 2 + 1, block_size)
    )
    value = F.col("value")
    bit_masks = F.lit([_to_signed_int64(1 << bit) for bit in range(64)])
    set_bits = F.filter(bit_masks, lambda bit: value.bitwiseAND(bit) != 0)
    # Masking an unset bit leaves the value unchanged, so one signature covers all unset bits.
    signatures = F.array_append(
        F.transform(set_bits, lambda bit: value.bitwiseXOR(bit)), value
    )
    variants = blocks.withColumn("signature", F.explode(signatures))
    exact = blocks.toDF(
        "mask", "signature", "other_block", "others", "other_ones", "other_zeros"
    )

    same_value = value == F.col("signature")
    is_self_match = (F.col("block") == F.col("other_block")) & (F.size("members") == 1)
    is_redundant = same_value & (
        is_self_match | (F.col("block") > F.col("other_block"))
    )
    # Bits where every member of one block differs from every member of the other give a lower
    # bound on the Hamming distance. The bound is exact when both blocks hold one fingerprint.
    ones, zeros = F.col("ones"), F.col("zeros")
    diff = ones.bitwiseAND(F.col("other_zeros")).bitwiseOR(
        zeros.bitwiseAND(F.col("other_ones"))
    )
    is_candidate = F.bit_count(diff) <= max_distance
    candidates = variants.join(exact, ["mask", "signature"]).filter(
        is_candidate & ~is_redundant
    )
    # The join sends all blocks of a hot signature to one task; repartition to reduce the skew.
    pair_key = ["mask", "value", "block", "signature", "other_block"]
    repartitioned = candidates.repartition(*pair_key).sortWithinPartitions(*pair_key)

    def verify_candidates(batches):
        return reduce_to_stars(
            edges
            for batch in batches
            for edges in _find_close_pairs(batch, max_distance)
        )

    return map_batches(
        repartitioned.select("members", "others"), verify_candidates, STARS_SCHEMA
    )


def _build_blocks(
    fingerprints: DataFrame, n_segments: int, block_size: int
) -> DataFrame:
    """Group fingerprints by segment ``mask`` and ``value`` into numbered blocks of ``members``.

    ``ones`` and ``zeros`` hold the bits that are set and unset, respectively, in every member.
    """
    bounds = [64 * segment // n_segments for segment in range(n_segments + 1)]
    masks = F.lit(
        [_to_signed_int64((1 << high) - (1 << low)) for low, high in pairwise(bounds)]
    )
    segments = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    segments = segments.withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    sort_cols = ["mask", "value", "fingerprint"]
    ordered = segments.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    block_id = F.expr(f"monotonically_increasing_id() div {block_size}")
    numbered = ordered.withColumn("block", block_id)
    return numbered.groupBy("mask", "value", "block").agg(
        F.collect_list("fingerprint").alias("members"),
        F.bit_and("fingerprint").alias("ones"),
        F.bitwise_not(F.bit_or("fingerprint")).alias("zeros"),
    )


def _find_close_pairs(
    blocks: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    members, others = (column.flatten().to_numpy() for column in blocks.columns)
    n_members, n_others = (
        column.value_lengths().to_numpy() for column in blocks.columns
    )
    candidate_starts = np.repeat(np.cumsum(n_others) - n_others, n_members)
    candidate_counts = np.repeat(n_others, n_members)
    for chunk in slice_by_size(candidate_counts, _PAIRS_PER_BATCH):
        a = np.repeat(members[chunk], candidate_counts[chunk])
        b = others[concat_ranges(candidate_starts[chunk], candidate_counts[chunk])]
        is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
            a != b
        )
        yield np.vstack([a[is_match], b[is_match]])


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)

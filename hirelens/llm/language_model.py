"""Document scoring with an unpruned word n-gram language model.

The model is a directory of bounded-size tries, so it grows with the corpus and is never broadcast.
N-grams are shuffled to the shard that stores them, and partial sums are then shuffled by document.
Only bounded lists of the most frequent words and word pairs are broadcast. They keep codes short
and let those words be spread across shards, without affecting scores.

Probabilities are smoothed by merging the counts of all orders (Bacchiani and Roark, 2003)::

    P(w | u v) = (P(w) + c(v w) / s2 + c(u v w) / s3) / (1 + c(v) / s2 + c(u v) / s3)

P(w) is the add-one unigram probability, and the strength of an order is the count at which its
context has the same weight as the unigrams. The numerator (``mass``) is stored on the token's trie
path. The denominator (``norm``) is stored on the previous token's path and applied when that token
is scored. One traversal of one shard per token therefore gives a text's exact probability, up to
quantisation.

Words are split on ASCII whitespace, lowercased (A to Z only) and identified by 63-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.literals import create_literal_df
from hirelens.llm.arrays import splitmix64
from hirelens.llm.ngram_parcels import (
    END_TOKEN,
    MIN_ROUTES,
    PARCELS_SCHEMA,
    ShardRouting,
    pack_parcels,
    ngrams_of,
    unpack_parcels,
    pair_hashes,
    token_hashes,
)
from hirelens.llm.ngram_trie import NgramTrie, distinct_prefixes
from hirelens.llm.tasks import (
    Columns,
    select_ids_and_texts,
    map_batches,
    text_chunks,
    sanitize_text,
)

SMOOTHING_STRENGTHS = (3000.0, 300.0)
SHARD_TOKENS = 1_500_000
MAX_FREQUENT_WORDS = 1 << 20
# Logarithms are quantised to this many steps per power of ten, for a relative error under 1%.
QUANTISATION_STEPS = 128

_CHUNK_BYTES = 6 << 20
_SCORING_BATCH_SIZE = 1 << 19
_MERGE_BATCH_SIZE = 1 << 21
_TRIES_PER_FOLDER = 1024
# Minimum occurrences within a chunk for a word pair to be counted there as a hot-pair candidate.
_SUSPECT_USES = 32
_NULL_ID = -1 << 63
_SETTINGS_SCHEMA = "strengths array<double>, tokens long, distinct_tokens long, min_count long, shard_tokens long"
_COUNTS_SCHEMA = "hash long, is_pair boolean, n long"
_METRIC_COLUMNS = ("n_tokens", "n_known", "steps", "base_score")
_SUMS_SCHEMA = "doc_id long, n_tokens long, n_known long, steps long, base_score double"


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to smoothed probabilities. ``strengths`` has one entry per order above 1."""

    strengths: list[float]
    tokens: int
    distinct_tokens: int
    routing: ShardRouting

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.strengths) + 1

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one probabilities, treating all out-of-vocabulary words as a single word."""
        return (counts + 1) / (self.tokens + self.distinct_tokens + 1)

    def trie(self, ngrams: np.ndarray, counts: np.ndarray) -> NgramTrie:
        """Build the trie for one shard's n-grams, with their quantised masses and norms."""
        trie = NgramTrie()
        # A shard may hold only some of the n-grams that end in a frequent word or a hot pair.
        global_counts = [
            self.routing.count_of(ngrams[0]),
            self.routing.hot_pair_counts(ngrams),
        ]
        for level, (parents, nodes) in enumerate(trie.build(ngrams)):
            node_counts = np.bincount(nodes, counts).astype(np.int64)
            if level < len(global_counts):
                np.maximum.at(node_counts, nodes, global_counts[level])
            if level == 0:
                trie.put("count", level, node_counts)
                mass, norm = self.unigram(node_counts), np.ones(1)
            else:
                mass = mass[parents] + node_counts / self.strengths[level - 1]
                trie.put("mass", level, _quantise_log10(mass))
            if level < len(self.strengths):
                norm = norm[parents] + node_counts / self.strengths[level]
                trie.put("norm", level, _quantise_log10(norm))
        return trie

    def figures(self, trie: NgramTrie | None, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return each n-gram's contribution to its document's ``_METRIC_COLUMNS``, for one shard."""
        levels = trie.walk(ngrams) if trie else iter(())
        counts = self.routing.count_of(ngrams[0])
        if trie:
            nodes, paths = next(levels)
            counts = np.maximum(counts, trie.get("count", 0, nodes)[paths])
        unigram_probs = self.unigram(counts)
        pair_counts = self.routing.hot_pair_counts(ngrams)
        mass = _quantise_log10(unigram_probs + pair_counts / self.strengths[0])
        norm = _quantise_log10(
            sum(map(np.divide, [counts, pair_counts], self.strengths), start=1)
        )
        for level, (nodes, paths) in enumerate(levels, start=1):
            is_known = (nodes >= 0)[paths]
            mass = np.where(is_known, trie.get("mass", level, nodes)[paths], mass)
            if level < len(self.strengths):
                norm = np.where(is_known, trie.get("norm", level, nodes)[paths], norm)
        # The end token has no successor, so apply the norm of the text's first token there instead.
        n_texts = self.routing.counts[END_TOKEN]
        norm[ngrams[0] == END_TOKEN] = _quantise_log10(
            1 + np.sum(n_texts / np.array(self.strengths))
        )
        return [np.ones(len(counts)), counts > 0, mass - norm, np.log10(unigram_probs)]


@dataclass(frozen=True)
class NgramModel:
    """A model stored under ``path``, which Spark and Arrow must both reach on every executor."""

    spark: SparkSession
    path: str
    min_routes: int = MIN_ROUTES

    def fit(
        self,
        docs: DataFrame,
        strengths: tuple[float, ...] = SMOOTHING_STRENGTHS,
        shard_tokens: int = SHARD_TOKENS,
        frequent_words: int = MAX_FREQUENT_WORDS,
    ) -> Self:
        """Count all n-grams up to order ``len(strengths) + 1`` and write the model.

        A null or empty text counts as just the end token, and duplicate rows are counted each time.
        Empty input produces an empty vocabulary. An existing model is never overwritten.
        """
        texts_df = docs.select(sanitize_text())
        self._count_words(texts_df, strengths, shard_tokens, frequent_words)
        smoothing_bc = self.spark.sparkContext.broadcast(self._smoothing())
        order, model_uri = len(strengths) + 1, self._uri()

        def count_ngrams(batches):
            routing = smoothing_bc.value.routing
            for chunk in text_chunks(batches, _CHUNK_BYTES):
                tokens, sizes = token_hashes(chunk["text"])
                dense_ids, codes = routing.coded(tokens)
                ngrams, counts = _sum_ngram_counts(ngrams_of(dense_ids, sizes, order))
                yield routing.parcels(codes[ngrams], counts)

        def build_tries(batches):
            for shard, blocks in unpack_parcels(batches, order, 2 * shard_tokens):
                smoothing_bc.value.trie(*_merge_ngram_counts(blocks)).save(
                    _trie_file(model_uri, shard)
                )
                yield {"shard": [shard]}

        parcels_df = map_batches(texts_df, count_ngrams, PARCELS_SCHEMA)
        routed_df = parcels_df.repartitionById(
            smoothing_bc.value.routing.routes, F.col("shard")
        )
        shards_df = map_batches(
            _split_routes(routed_df, smoothing_bc), build_tries, "shard int"
        )
        shards_df.write.parquet(f"{self.path}/shards")
        return self

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability ``score`` and unigram-only ``base_score`` per ``doc_id``.

        ``n_tokens`` counts the words plus the end token, ``n_known`` counts those seen in training,
        and ``train_tokens`` is the size of the training corpus. A null or empty text counts as just
        the end token. Rows that share an id, including null, are scored separately and summed.
        Texts are never truncated, other columns are ignored, and empty input returns no rows.
        """
        smoothing = self._smoothing()
        smoothing_bc = self.spark.sparkContext.broadcast(smoothing)
        unused_shards = self._unused_shards(smoothing.routing.shards)
        order, model_uri = smoothing.order, self._uri()
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))

        def route_ngrams(batches):
            routing = smoothing_bc.value.routing
            for chunk in text_chunks(batches, _CHUNK_BYTES):
                tokens, sizes = token_hashes(chunk["text"])
                dense_ids, codes = routing.coded(tokens)
                doc_ids = np.repeat(
                    chunk["doc_id"].fill_null(_NULL_ID).to_numpy(), sizes
                )
                yield routing.parcels(
                    ngrams_of(codes[dense_ids], sizes, order), doc_ids
                )

        def score_ngrams(batches):
            for shard, blocks in unpack_parcels(batches, order, _SCORING_BATCH_SIZE):
                trie = (
                    None
                    if shard in unused_shards
                    else NgramTrie.open(_trie_file(model_uri, shard))
                )
                for block in blocks:
                    metrics = smoothing_bc.value.figures(trie, block[:-1])
                    doc_ids, (*int_metrics, base_scores) = _sum_by_document(
                        block[-1], metrics
                    )
                    entries = np.vstack(
                        [np.array(int_metrics, np.int64), base_scores.view(np.int64)]
                    )
                    yield pack_parcels(
                        splitmix64(doc_ids) % n_partitions, entries, doc_ids
                    )

        def sum_metrics(batches):
            for _, blocks in unpack_parcels(
                batches, len(_METRIC_COLUMNS), _MERGE_BATCH_SIZE
            ):
                for *int_metrics, base_bits, doc_ids in blocks:
                    doc_ids, totals = _sum_by_document(
                        doc_ids, [*int_metrics, base_bits.view(np.float64)]
                    )
                    yield {"doc_id": doc_ids, **dict(zip(_METRIC_COLUMNS, totals))}

        ngrams_df = map_batches(
            select_ids_and_texts(docs), route_ngrams, PARCELS_SCHEMA
        )
        scores_df = map_batches(
            _split_routes(_partition_by_shard(ngrams_df), smoothing_bc),
            score_ngrams,
            PARCELS_SCHEMA,
        )
        sums_df = map_batches(_partition_by_shard(scores_df), sum_metrics, _SUMS_SCHEMA)
        return sums_df.groupBy(F.nullif("doc_id", F.lit(_NULL_ID)).alias("doc_id")).agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(smoothing.tokens).cast("long").alias("train_tokens"),
            F.sum("base_score").alias("base_score"),
            (F.least(F.sum("steps"), F.lit(0)) / QUANTISATION_STEPS).alias("score"),
        )

    def _count_words(
        self,
        texts_df: DataFrame,
        strengths: tuple[float, ...],
        shard_tokens: int,
        frequent_words: int,
    ) -> None:
        def count_words(batches):
            for chunk in text_chunks(batches, 4 * _CHUNK_BYTES):
                yield from _count_words_and_pairs(token_hashes(chunk["text"])[0])

        grouped_counts = map_batches(texts_df, count_words, _COUNTS_SCHEMA).groupBy(
            "hash", "is_pair"
        )
        grouped_counts.agg(F.sum("n").alias("n")).write.parquet(f"{self.path}/counts")
        hot_pairs_df = self._read("counts").where(
            F.col("is_pair") & (F.col("n") > shard_tokens // 2)
        )
        self._count_pairs(
            texts_df,
            hot_pairs_df.orderBy(F.desc("n"), "hash").limit(frequent_words).toArrow(),
        )

        # Safe to collect: N tokens have at most sqrt(2N) distinct word frequencies.
        histogram = (
            self._words().groupBy("n").count().toArrow().sort_by([("n", "descending")])
        )
        frequencies = histogram["n"].to_numpy()
        n_words = histogram["count"].to_numpy()
        settings = {
            "strengths": list(strengths),
            "tokens": int(frequencies @ n_words),
            "distinct_tokens": int(n_words.sum()),
            "min_count": int(
                frequencies[np.cumsum(n_words) > frequent_words].max(initial=0)
            )
            + 1,
            "shard_tokens": shard_tokens,
        }
        create_literal_df(self.spark, [settings], _SETTINGS_SCHEMA).write.parquet(
            f"{self.path}/settings"
        )

    def _count_pairs(self, texts_df: DataFrame, pairs: pa.Table) -> None:
        """Write exact counts for the given pairs, including chunks in which they are rare."""
        pair_index_bc = self.spark.sparkContext.broadcast(
            pd.Index(pairs["hash"].to_numpy())
        )

        def count_pairs(batches):
            for chunk in text_chunks(batches, _CHUNK_BYTES):
                tokens, _ = token_hashes(chunk["text"])
                indices = pair_index_bc.value.get_indexer(
                    pair_hashes(tokens, np.roll(tokens, 1))
                )
                indices, counts = np.unique(indices[indices >= 0], return_counts=True)
                yield _to_count_columns(
                    pair_index_bc.value.to_numpy()[indices], counts, is_pair=True
                )

        counts_df = map_batches(
            texts_df if len(pairs) else texts_df.limit(0), count_pairs, _COUNTS_SCHEMA
        )
        counts_df.groupBy("hash").agg(F.sum("n").alias("n")).write.parquet(
            f"{self.path}/hot_pairs"
        )

    def _unused_shards(self, n_shards: int) -> set[int]:
        """Return the shards with no trie. These occur only with a very small vocabulary."""
        shards_df = self.spark.read.parquet(f"{self.path}/shards")
        return {
            row.id for row in self.spark.range(n_shards).subtract(shards_df).collect()
        }

    def _uri(self) -> str:
        """Return the model directory as an Arrow URI on the file system Spark resolves it to."""
        (settings_file,) = self.spark.read.parquet(f"{self.path}/settings").inputFiles()
        return settings_file.rsplit("/", 2)[0].replace("s3a://", "s3://", 1)

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(_COUNTS_SCHEMA).parquet(f"{self.path}/{table}")

    def _words(self) -> DataFrame:
        return self._read("counts").where(~F.col("is_pair"))

    def _smoothing(self) -> Smoothing:
        settings = (
            self.spark.read.schema(_SETTINGS_SCHEMA)
            .parquet(f"{self.path}/settings")
            .first()
        )
        is_frequent = (F.col("n") >= settings.min_count) | (F.col("hash") == END_TOKEN)
        frequent = self._words().where(is_frequent).toArrow()
        frequent = frequent.sort_by([("n", "descending"), ("hash", "ascending")])
        hashes = frequent["hash"].to_numpy()
        counts = frequent["n"].to_numpy()
        is_word = hashes != END_TOKEN
        routing = ShardRouting(
            np.append(END_TOKEN, hashes[is_word]),
            np.append(counts[~is_word].sum(), counts[is_word]),
            self._read("hot_pairs").toArrow().to_pandas().set_index("hash")["n"],
            shards=max(math.ceil(settings.tokens / settings.shard_tokens), 1),
            spread_above=settings.shard_tokens // 32,
            min_routes=self.min_routes,
        )
        return Smoothing(
            settings.strengths, settings.tokens, settings.distinct_tokens, routing
        )


def _count_words_and_pairs(tokens: np.ndarray) -> Iterator[Columns]:
    """Yield counts for every word in a chunk, then for the chunk's hot-pair candidates."""
    dense_ids, words = pd.factorize(tokens)
    counts = np.bincount(dense_ids)
    yield _to_count_columns(words, counts, is_pair=False)
    is_common = (counts >= _SUSPECT_USES)[dense_ids]
    indices = np.flatnonzero(is_common & np.roll(is_common, 1))
    pairs, counts = np.unique(
        pair_hashes(tokens[indices], tokens[indices - 1]), return_counts=True
    )
    yield _to_count_columns(
        pairs[counts >= _SUSPECT_USES], counts[counts >= _SUSPECT_USES], is_pair=True
    )


def _to_count_columns(hashes: np.ndarray, counts: np.ndarray, is_pair: bool) -> Columns:
    return {"hash": hashes, "is_pair": np.full(len(counts), is_pair), "n": counts}


def _partition_by_shard(parcels_df: DataFrame) -> DataFrame:
    """Partition and sort parcels by shard. Spark may split a skewed shard across partitions."""
    return parcels_df.hint("rebalance", "shard").sortWithinPartitions("shard")


def _split_routes(routed_df: DataFrame, smoothing_bc: Broadcast) -> DataFrame:
    """Split per-route parcels into sorted per-shard parcels without a shuffle."""
    if smoothing_bc.value.routing.routes == smoothing_bc.value.routing.shards:
        return routed_df

    def split_by_shard(batches):
        for _, blocks in unpack_parcels(
            batches, smoothing_bc.value.order, _SCORING_BATCH_SIZE
        ):
            for block in blocks:
                yield smoothing_bc.value.routing.parcels(
                    block[:-1], block[-1], by_route=False
                )

    return map_batches(routed_df, split_by_shard, PARCELS_SCHEMA).sortWithinPartitions(
        "shard"
    )


def _trie_file(model_uri: str, shard: int) -> str:
    return f"{model_uri}/tries-{shard // _TRIES_PER_FOLDER}/shard-{shard}.arrow"


def _sum_by_document(
    doc_ids: np.ndarray, metrics: list
) -> tuple[np.ndarray, list[np.ndarray]]:
    doc_indices, distinct_ids = pd.factorize(doc_ids, sort=True)
    return distinct_ids, [np.bincount(doc_indices, metric) for metric in metrics]


def _quantise_log10(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) * QUANTISATION_STEPS).astype(np.int64)


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate n-grams and sum their counts. Word ids must be small non-negative integers."""
    *_, (parents, _, paths) = distinct_prefixes(ngrams)
    distinct_indices = np.empty(len(parents), np.int64)
    distinct_indices[paths] = np.arange(len(paths))
    return ngrams.take(distinct_indices, axis=1), np.bincount(paths, counts).astype(
        np.int64
    )


def _merge_ngram_counts(blocks: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge a shard's counts incrementally, so memory scales with the distinct n-grams."""
    merged = next(blocks)
    for block in blocks:
        merged = np.hstack([merged, block])
        dense_ids, codes = pd.factorize(merged[:-1].ravel())
        ngrams, counts = _sum_ngram_counts(
            dense_ids.reshape(len(merged) - 1, -1), merged[-1]
        )
        merged = np.vstack([codes[ngrams], counts])
    return merged[:-1], merged[-1]

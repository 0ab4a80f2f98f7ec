"""ORC storage for token ids, supporting stripe-level reads and lookups by document id.

A store is a directory with two ORC tables. ``tokens`` has one file per *shard*, a range of document
ids, with one row per document in ascending order. ``shards`` records each shard's global token
offset, so tasks do not need the sizes of other shards and token ids are written only once. The
``shards`` table is written last and marks the store as complete.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.tasks import select_ids_and_texts, map_batches, text_chunks
from hirelens.llm.tokenizing import broadcast_encoder
from hirelens.operators.ordering import SLICE, range_partition

_TOKENS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC file layout settings. A stripe is read by one task; a row group is skipped as a whole."""

    stripe_bytes: int = 64 << 20
    row_group_documents: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str | int | float]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            # This file version uses the more compact integer run-length encoding (RLE v2).
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.row_group_documents,
            "orc.create.index": "true",
            "orc.row.index.stride": self.row_group_documents,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


@dataclass(frozen=True)
class TokenStore:
    """Tokenized documents stored at ``path``, a directory accessible to all executors."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        layout: OrcLayout = OrcLayout(),
    ) -> None:
        """Encode each text in full, append ``end_id`` and write the token ids sorted by ``doc_id``.

        A null or empty text is stored as just ``end_id``. Null document ids sort first, and rows
        with duplicate ids are all kept, ordered by a hash of their text. Empty input creates an
        empty store. Other columns are ignored. An existing store is never overwritten.
        """
        get_encoder = broadcast_encoder(self.spark, tokenizer_path)

        def encode_shard(batches):
            tokens_written = 0
            for chunk in text_chunks(batches):
                token_ids, offsets = get_encoder().encode(chunk["text"], end_id)
                yield {
                    "doc_id": chunk["doc_id"],
                    "shard": chunk[SLICE],
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, token_ids),
                }
                tokens_written += len(token_ids)

        sorted_docs = range_partition(
            select_ids_and_texts(docs), ["doc_id", F.xxhash64("text")]
        )
        encoded_docs = map_batches(sorted_docs, encode_shard, _TOKENS_SCHEMA)
        encoded_docs.write.options(**layout.options()).orc(f"{self.path}/tokens")

        shard_stats = (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.count("*").alias("documents"),
                F.sum("n_tokens").alias("tokens"),
            )
        )
        shard_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
        shard_stats.withColumn("start", shard_offset).write.orc(f"{self.path}/shards")

    def shards(self) -> DataFrame:
        """Return each shard's document id range, size and global token offset ``start``."""
        return self.spark.read.schema(_SHARDS_SCHEMA).orc(f"{self.path}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` are pushed down to the ORC reader, which uses statistics and Bloom
        filters to skip stripes and row groups without reading their token ids.
        """
        # Safe to broadcast: there is one shard per shuffle partition of the job that wrote the store.
        shard_offsets = F.broadcast(self.shards().select("shard", "start"))
        doc_offset = (F.col("start") + F.col("start_in_shard")).alias("start")
        return (
            self._tokens()
            .join(shard_offsets, "shard")
            .select("doc_id", doc_offset, "n_tokens", "ids")
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).orc(f"{self.path}/tokens")

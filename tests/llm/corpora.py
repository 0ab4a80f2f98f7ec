"""Synthetic documents and reference implementations shared across tests."""

import random
import re
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelens.llm.tokenizing import tokenizer_file

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """score fingerprint component_id n_tokens ids start tokens template words group slice
    shard text_hash toxic prediction judgement count item_id held_out key docs keys""".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    words = (
        "w" + str(n).translate(str.maketrans("0123456789", "aeioubdklr"))
        for n in word_ids
    )
    return "".join(word + rng.choice(" " * 19 + "\n") for word in words).strip()


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "ÉCOLE Straße\xa0naïve İstanbul ΣΟΦΟΣ\x85x 日本語 🙂\x00\x1c end"),
    (6, "12345 67.8 !!!"),
    (7, "the same text twice, under two ids"),
    (8, "the same text twice, under two ids"),
    (9, "a whole row that is repeated"),
    (9, "a whole row that is repeated"),
    (10, "one id"),
    (10, "with two different texts"),
    (None, "a row without an id"),
    (None, None),
    (-5, "  spaces   before,\n\n\n between <|endoftext|> and after.  \n"),
    (2**62 + 1, generate_text(1, 60_000)),
    (11, "x" * 20_000),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a corpus from (doc_id, text[, lang]) rows, adding columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).coalesce(partitions)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def reference_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def plain_ids(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def is_held_out(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2

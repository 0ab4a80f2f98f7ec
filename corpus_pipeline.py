"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last return a subset of the input rows with every column unchanged, including extra columns.
Every stage processes texts without truncation and returns an empty DataFrame for empty input.

Run it as ``python corpus_pipeline.py --data DATA --output OUTPUT``, or with ``spark-submit``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm import corpus
from hirelens.llm.corpus import read_spread, read_table
from hirelens.llm.decontamination import decontaminate
from hirelens.llm.language_id import LanguageIdentifier
from hirelens.llm.packing import pack_documents, explode_pieces
from hirelens.llm.simhash import drop_near_duplicates
from hirelens.llm.tokenizing import tokenizer_file
from hirelens.llm.toxicity import ToxicityModel
from hirelens.scratch import create_scratch_dir, materialize_to_parquet
from hirelens.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on ``labels`` classifies as toxic.

    The model trains on all labelled rows, or on a sample if they exceed its ``MAX_EXAMPLES``.
    Without labels, all rows are kept. Null and empty texts are treated as non-toxic, and duplicate
    rows are kept or dropped together.
    """
    labels = read_table(spark, sf_dir, "labels")
    return ToxicityModel.fit(docs, labels).keep_clean(docs, corpus.TOXICITY_THRESHOLD)


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a corpus language.

    The ``lang`` column may be null or wrong: it is only a training label, and the model trains on
    every row that has one. Duplicate rows are kept or dropped together. A text tied between two
    languages is kept, and one tied between three is dropped.
    """
    model = LanguageIdentifier.fit(docs)
    return model.keep_recognised(docs, corpus.MIN_LANGUAGE_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, from each group of exact or near duplicates.

    Null and empty texts form one group. A null id is kept only if its group has no non-null id.
    """
    return drop_near_duplicates(docs, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least one ``benchmark`` item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return each chunk with its token ids and sequence position.

    A null or empty text yields only the end token, and a long text is split into several chunks.
    Duplicate rows are each packed, and a chunk goes into the first sequence it fits (first-fit).
    """
    tokenizer = tokenizer_file(corpus.PACKING_TOKENIZER)
    sequences = pack_documents(
        docs, tokenizer, corpus.PACKING_END_ID, corpus.SEQUENCE_TOKENS
    )
    return explode_pieces(sequences)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``.

    Each stage's output is materialized as Parquet and deleted once the next output is written.
    """
    docs = read_spread(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, f"corpus-{name}")
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main() -> None:
    """Run the pipeline on a directory of tables and write the packed chunks to a new directory."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "--data", required=True, help="the folder of documents, labels, benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result as Parquet"
    )
    parser.add_argument(
        "--master", help="such as 'local[*]' (default: that of spark-submit)"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

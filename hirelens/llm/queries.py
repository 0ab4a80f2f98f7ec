"""Predefined queries that each apply one operator to the ``documents`` table in a data directory.

Models are trained on all but one fold and then score every document. ``held_out`` flags the
documents in the remaining fold, which can be used for evaluation.
"""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import corpus
from hirelens.llm.corpus import held_out, read_spread, read_table
from hirelens.llm.decontamination import find_benchmark_matches
from hirelens.llm.language_id import LanguageIdentifier
from hirelens.llm.language_model import NgramModel
from hirelens.llm.packing import pack_documents, explode_pieces
from hirelens.llm.resampling import ImportanceWeights
from hirelens.llm.simhash import near_duplicate_groups
from hirelens.llm.suffix_dedup import remove_repeats
from hirelens.llm.tasks import map_batches
from hirelens.llm.token_counts import length_histogram
from hirelens.llm.token_store import TokenStore
from hirelens.llm.tokenizing import tokenizer_file
from hirelens.llm.toxicity import ToxicityModel
from hirelens.scratch import create_scratch_dir


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token length's document count, quantile and tokens retained at that limit."""
    docs = read_table(spark, data_dir, "documents")
    return length_histogram(docs, tokenizer_file(corpus.STORE_TOKENIZER))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with one row per document and item."""
    docs = read_spread(spark, data_dir, "documents")
    return find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text_hash"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC and read back each document's offset, token count and checksum."""
    store = TokenStore(spark, create_scratch_dir(spark, "token-store").path)
    docs = read_table(spark, data_dir, "documents")
    store.write(docs, tokenizer_file(corpus.STORE_TOKENIZER), corpus.STORE_END_ID)

    def compute_checksums(batches):
        for batch in batches:
            ids = (row.values.to_numpy().astype("<u4") for row in batch["ids"])
            columns = {name: batch[name] for name in ("doc_id", "start", "n_tokens")}
            yield {**columns, "ids_crc32": list(map(zlib.crc32, ids))}

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(store.documents(), compute_checksums, schema)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate component."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(corpus.LANGUAGE_MODEL_FOLDS)
    model = NgramModel(spark, create_scratch_dir(spark, "ngram-model").path)
    scores = model.fit(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out, *scores.columns[1:])


def packed_sequence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = tokenizer_file(corpus.PACKING_TOKENIZER)
    sequences = pack_documents(
        docs, tokenizer, corpus.PACKING_END_ID, corpus.SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the words and examples that explain it."""
    docs = read_spread(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = held_out(corpus.CLASSIFIER_FOLDS)
    scores = ToxicityModel.fit(docs, labels.filter(~is_held_out)).score(docs)
    predicted = (
        (F.col("score") >= corpus.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scores.select("doc_id", is_held_out, "score", predicted, "words", "evidence")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score. Text in no known language scores low."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(corpus.CLASSIFIER_FOLDS)
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select("doc_id", is_held_out, "lang_pred", "score")


def importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark, and its rank if in the 5% sample."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    ranking = ImportanceWeights.fit(docs, benchmark).ranking(docs)
    return ranking.select("doc_id", "n_features", "weight", "score", "rank")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a hash of the remaining bytes."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), corpus.MIN_REPEAT_BYTES
    )
    zero = F.lit(0).cast("long")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            "spans", zero, lambda acc, span: acc + span.stop - span.start
        ).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

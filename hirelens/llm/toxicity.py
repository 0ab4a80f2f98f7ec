"""Toxicity scoring by k-nearest neighbours, using exact TF-IDF cosine similarity.

Each text is queried, with all its words, against a block-max index of labelled examples (see
:mod:`hirelens.llm.tf_idf`) to get a distance-weighted vote of its nearest neighbours. A long,
mostly clean text would dilute a toxic section, so *passages* containing a discriminative term are
queried too. Platt scaling converts the highest vote into a probability.

The examples are a bounded sample. Their index is broadcast, so scoring needs no shuffle.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.arrays import sizes_to_offsets, concat_ranges
from hirelens.llm.block_max import BlockMaxIndex, SparseRows
from hirelens.llm.tasks import map_batches, map_text, text_chunks, sanitize_text
from hirelens.llm.tf_idf import READ_BYTES, Terms, TermSpace
from hirelens.llm.toxic_terms import select_discriminative_terms, words_of
from hirelens.scratch import checkpointed, create_scratch_dir, materialize_to_parquet

MAX_EXAMPLES = 40_000
MAX_INDEXED_BYTES = 3 << 20
NEIGHBOURS = 30
EVIDENCE_EXAMPLES = 3
# About a paragraph. Passages overlap by half.
PASSAGE_WORDS = 128
# Keeps the weight of an exact match finite.
MIN_DISTANCE = 0.05

_EXAMPLES_PER_TASK = 2500
_BLOCK_EXAMPLES = 128
_PREDICTION_SCHEMA = (
    "struct<score double, vote double, words array<string>, "
    "evidence array<struct<example_id long, cosine double, toxic int>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN toxicity model. ``index`` holds the example vectors in ascending id order."""

    space: TermSpace
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -math.inf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_indexed_bytes: int = MAX_INDEXED_BYTES,
        neighbours: int = NEIGHBOURS,
    ) -> Self:
        """Fit the model on at most ``max_examples`` of the ``labels`` (``doc_id``, ``toxic``).

        This sample is used to select discriminative terms and calibrate the votes. Up to
        ``max_indexed_bytes`` of its whole texts per label are indexed. Both the sample and the
        indexed subset are chosen by id hash. Document frequencies are computed over all ``docs``.

        A label is ignored if it is null or does not match exactly one row. Conflicting labels are
        resolved by majority, first per id and then per text, with ties counting as toxic.
        """
        with create_scratch_dir(docs.sparkSession, "toxicity") as scratch_dir:
            sample = materialize_to_parquet(
                _sample_examples(docs, labels, max_examples), scratch_dir
            )
            index_examples = (
                _select_index_examples(sample, max_indexed_bytes)
                .toArrow()
                .sort_by("doc_id")
            )
            texts = index_examples["text"].to_pylist()
            toxic = index_examples["toxic"].to_numpy()
            space = TermSpace.fit(docs, texts, select_discriminative_terms(sample))
            terms = space.read(texts)
            vectors = space.vectors(terms, terms.offsets[:-1], np.diff(terms.offsets))
            index = BlockMaxIndex(
                vectors, len(space.terms), _assign_blocks(vectors, toxic)
            )
            model = cls(
                space, index, index_examples["doc_id"].to_numpy(), toxic, neighbours
            )
            return model._calibrated(sample) if toxic.any() else model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the :meth:`judgement` fields for its full text.

        Duplicates and null ids are kept, other columns are ignored, and empty input gives no rows.
        """
        predictions = docs.select("doc_id", self.judgement("text").alias("judgement"))
        return predictions.select("doc_id", "judgement.*")

    def judgement(self, text: Column | str) -> Column:
        """Return a struct of ``score``, ``vote``, discriminative ``words`` and ``evidence``.

        The score estimates the probability of a toxic label. A text that shares no word with any
        example, such as a null or empty one, has a vote of 0 and no evidence. Similarity ties are
        broken by lowest example id. A model without toxic examples scores everything 0. The
        evidence lists the nearest neighbours of the full text, or of a passage with a higher vote.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_text(
            lambda texts: broadcast_model.value.judge(texts),
            _PREDICTION_SCHEMA,
            text,
            READ_BYTES,
        )

    def keep_clean(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(self.judgement("text")["score"] < threshold)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Compute the predictions for one chunk of texts."""
        terms = self.space.read(texts.to_pylist())
        votes, matches, best_queries = self._highest_votes(terms)
        starts, stops = (
            np.searchsorted(matches.rows, best_queries, side)
            for side in ("left", "right")
        )
        sizes = np.minimum(stops - starts, EVIDENCE_EXAMPLES)
        match_indices = concat_ranges(starts, sizes)
        example_indices = matches.columns[match_indices]
        evidence = pa.StructArray.from_arrays(
            [
                self.example_ids[example_indices],
                matches.values[match_indices],
                self.toxic[example_indices],
            ],
            ["example_id", "cosine", "toxic"],
        )
        fields = {
            "score": _logistic(self.slope * votes + self.intercept),
            "vote": votes,
            "words": self._telling_words(terms),
            "evidence": pa.ListArray.from_arrays(sizes_to_offsets(sizes), evidence),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _highest_votes(
        self, terms: Terms, doc_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, SparseRows, np.ndarray]:
        """Return each text's highest vote, all queries' neighbours, and each text's best query index.

        If ``doc_ids`` is given, each text is excluded from its own neighbours (leave-one-out).
        """
        text_indices, starts, sizes = self._texts_and_passages(terms)
        queries = self.space.vectors(terms, starts, sizes)
        matches = self.index.nearest(queries, self.neighbours + (doc_ids is not None))
        weights = matches.values / (1 - matches.values + MIN_DISTANCE)
        if doc_ids is not None:
            is_other_doc = (
                self.example_ids[matches.columns] != doc_ids[text_indices[matches.rows]]
            )
            prefix_counts = sizes_to_offsets(is_other_doc)
            ranks = (
                prefix_counts[:-1]
                - prefix_counts[np.searchsorted(matches.rows, matches.rows)]
            )
            weights *= is_other_doc & (ranks < self.neighbours)
        toxic_weight = np.bincount(
            matches.rows, weights * self.toxic[matches.columns], matches.size
        )
        total_weight = np.bincount(matches.rows, weights, matches.size)
        votes = np.divide(
            toxic_weight, total_weight, np.zeros(matches.size), where=total_weight > 0
        )
        vote_order = np.lexsort((-votes, text_indices))
        best_queries = vote_order[np.diff(text_indices[vote_order], prepend=-1) != 0]
        return votes[best_queries], matches, best_queries

    def _texts_and_passages(self, terms: Terms) -> tuple[np.ndarray, ...]:
        """Return each query's text index, word offset and length: full texts first, then passages."""
        starts = terms.offsets[:-1]
        sizes = np.diff(terms.offsets)
        stride = PASSAGE_WORDS // 2
        text_indices = np.arange(len(sizes))
        max_offsets = sizes - PASSAGE_WORDS
        n_passages = np.where(max_offsets > 0, -(-max_offsets // stride) + 1, 0)
        parents = text_indices.repeat(n_passages)
        passage_starts = starts[parents] + np.minimum(
            concat_ranges(0, n_passages) * stride, max_offsets[parents]
        )
        prefix_counts = sizes_to_offsets(terms.numbers < len(self.space.telling))
        has_toxic_term = (
            prefix_counts[passage_starts + PASSAGE_WORDS]
            > prefix_counts[passage_starts]
        )
        passages = (
            parents[has_toxic_term],
            passage_starts[has_toxic_term],
            np.full(has_toxic_term.sum(), PASSAGE_WORDS),
        )
        return tuple(map(np.append, (text_indices, starts, sizes), passages))

    def _telling_words(self, terms: Terms) -> pa.Array:
        positions = np.flatnonzero(terms.numbers < len(self.space.telling))
        ids_by_text = np.split(
            terms.numbers[positions], np.searchsorted(positions, terms.offsets[1:-1])
        )
        words = [
            sorted({self.space.telling[i] for i in term_ids.tolist()})
            for term_ids in ids_by_text
        ]
        return pa.array(words, pa.list_(pa.string()))

    def _calibrated(self, sample: DataFrame) -> Self:
        """Return a copy calibrated by Platt scaling on each text's highest leave-one-out vote."""
        broadcast_model = sample.sparkSession.sparkContext.broadcast(self)

        def compute_votes(batches):
            model = broadcast_model.value
            for chunk in text_chunks(batches, READ_BYTES):
                terms = model.space.read(chunk["text"].to_pylist())
                votes, _, _ = model._highest_votes(terms, chunk["doc_id"].to_numpy())
                yield {"vote": votes, "toxic": chunk["toxic"]}

        votes = map_batches(
            sample.drop("terms"), compute_votes, "vote double, toxic int"
        )
        vote_counts = sorted(votes.groupBy("vote", "toxic").count().collect())
        slope, intercept = _fit_platt_scaling(*np.array(vote_counts).T)
        return replace(self, slope=slope, intercept=intercept)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a labelled sample, deduplicated by ``text``, with ``doc_id``, ``toxic`` and ``terms``."""
    majority_label = (F.avg("toxic") >= 0.5).cast("int").alias("toxic")
    labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("int")
    ).dropna()
    labelled = docs.select("doc_id").join(
        labels.groupBy("doc_id").agg(majority_label), "doc_id"
    )
    valid_labels = checkpointed(
        labelled.groupBy("doc_id", "toxic").count().filter(F.col("count") == 1)
    )
    # Sample the lowest hashes. Rows whose hash is too high to qualify are dropped before the shuffle.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() <= 1.1 * max_examples + 1000
    )
    sample = candidates.orderBy(sample_key).limit(max_examples)
    texts = docs.select("doc_id", sanitize_text()).join(F.broadcast(sample), "doc_id")
    deduplicated = texts.groupBy("text").agg(
        F.min("doc_id").cast("long").alias("doc_id"), majority_label
    )

    def extract_distinct_words(chunk: pa.Array) -> pa.Array:
        words = [sorted(set(words_of(text))) for text in chunk.to_pylist()]
        return pa.array(words, pa.list_(pa.string()))

    terms = map_text(extract_distinct_words, "array<string>", "text", READ_BYTES)
    # The sample is bounded, so coalesce to avoid a task and a file per partition of a large job.
    n_partitions = math.ceil(max(max_examples, 1) / _EXAMPLES_PER_TASK)
    return deduplicated.coalesce(n_partitions).select(
        "doc_id", "toxic", "text", terms.alias("terms")
    )


def _select_index_examples(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Select up to ``max_bytes`` of texts per label, in ascending order of id hash."""
    sizes = sample.select("doc_id", "toxic", F.octet_length("text").alias("size"))
    label_window = Window.partitionBy("toxic").orderBy(F.hash("doc_id"), "doc_id")
    # Window partitions stay small: at most one narrow row per text in the bounded sample.
    cumulative_bytes = F.sum("size").over(label_window)
    candidates = sizes.filter(F.col("size") <= max_bytes).withColumn(
        "used", cumulative_bytes
    )
    selected = F.broadcast(candidates.filter(F.col("used") <= max_bytes))
    return sample.join(selected, "doc_id", "semi").select("doc_id", "toxic", "text")


def _assign_blocks(vectors: SparseRows, toxic: np.ndarray) -> np.ndarray:
    """Assign each example to an index block, grouping by label and dominant term.

    The dominant term is the one that contributes most to the example's dot products with the others.
    """
    contributions = (
        vectors.values * np.bincount(vectors.columns, vectors.values)[vectors.columns]
    )
    order = np.argsort(contributions, kind="stable")
    dominant_terms = np.zeros(vectors.size, np.int64)
    dominant_terms[vectors.rows[order]] = vectors.columns[order]
    return np.argsort(np.lexsort((dominant_terms, toxic))) // _BLOCK_EXAMPLES


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(x / 2)) / 2


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve to smoothed labels (Platt, 1999) and return its slope and intercept.

    If votes are not positively associated with toxic labels, the curve is constant at the base rate.
    """
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    if not n_toxic:
        return 0.0, -math.inf
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        scores = _logistic(features @ coefficients)
        hessian = features.T * (counts * scores * (1 - scores)) @ features
        coefficients += np.linalg.lstsq(
            hessian, features.T @ (counts * (targets - scores))
        )[0]
    if coefficients[0] <= 0 or np.ptp(votes) < 1e-9:
        base_rate = np.average(targets, weights=counts)
        return 0.0, math.log(base_rate / (1 - base_rate))
    return float(coefficients[0]), float(coefficients[1])

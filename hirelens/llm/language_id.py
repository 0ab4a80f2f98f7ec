"""Language identification by multinomial naive Bayes over hashed character n-grams.

Feature hashing gives the model a fixed size, so it can train on every text and still be broadcast.
Training shuffles only partial counts per language and bucket, and prediction needs no shuffle.

Naive Bayes only compares the known languages with each other, so it is overconfident on
out-of-distribution text. Scores are therefore scaled by the *goodness of fit* to the predicted
language: 1 if the text's n-grams are as likely as those of that language's training texts, and 0
if they are no more likely than random buckets.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.arrays import sizes_to_offsets
from hirelens.llm.tasks import map_batches, map_text, text_chunks, sanitize_text

UNDETERMINED = "und"
# Maximum log-probabilities to broadcast: 256 MB, or 256 languages at the default bucket count.
MAX_CELLS = 1 << 26
# Goodness-of-fit thresholds between which the score multiplier rises linearly from 0 to 1.
FOREIGN_FIT, NATIVE_FIT = 0.45, 0.75

_SPACE, _BREAK = 32, 0
# The odd number nearest to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_COUNTING_BATCH_SIZE = 16 << 20
_COUNTING_WINDOW = 1 << 19
_SCORING_CELLS = 1 << 18


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets.

    Letters are lowercased, and each run of other characters is collapsed to a single space.
    """

    longest: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        """The number of buckets, which is also the index of an uncounted sentinel bucket."""
        return 1 << self.bits

    def hashed(
        self, code_points: np.ndarray, window_size: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the window offset and each position's bucket, per window and n-gram length."""
        for start in range(0, len(code_points), window_size):
            size = min(window_size, len(code_points) - start)
            padded = np.pad(
                code_points[start : start + size + self.longest], (0, self.longest)
            )
            hashes = np.zeros(size, np.uint32)
            crosses_boundary = np.zeros(size, bool)
            for shift in range(self.longest):
                next_chars = padded[shift : shift + size]
                hashes = (hashes ^ hashes >> 15 ^ next_chars) * _HASH_MULTIPLIER
                crosses_boundary |= next_chars == _BREAK
                buckets = (hashes >> 32 - self.bits).astype(np.intp)
                buckets[crosses_boundary] = self.buckets
                yield start, buckets

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Count the n-grams in each bucket across all texts."""
        code_points, _ = _code_points(texts)
        windows = self.hashed(code_points, _COUNTING_WINDOW)
        return sum(
            np.bincount(buckets, minlength=self.buckets + 1)[:-1]
            for _, buckets in windows
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier. ``log_probabilities`` has a row per bucket and a column per language.

    ``seen`` flags the buckets observed in any language. For each language, ``of_unseen`` is the
    log-probability of an unseen n-gram, ``of_random`` is the mean log-probability over all buckets,
    and ``of_typical`` is the mean over that language's training n-grams.
    """

    ngrams: CharacterNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    seen: np.ndarray
    of_unseen: np.ndarray
    of_random: np.ndarray
    of_typical: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ngrams: CharacterNgrams = CharacterNgrams(),
        smoothing: float = 0.1,
    ) -> Self:
        """Train on the full ``text`` of every row with a non-null ``lang``.

        Duplicate rows are counted each time. Null or empty texts contribute only to the priors.
        """
        labelled_df = docs.filter(F.col("lang").isNotNull()).select(
            "lang", sanitize_text()
        )
        max_langs = MAX_CELLS // ngrams.buckets
        docs_per_lang = dict(
            sorted(labelled_df.groupBy("lang").count().limit(max_langs + 1).collect())
        )
        if len(docs_per_lang) > max_langs:
            raise ValueError(
                f"More than {max_langs} languages need fewer than {ngrams.buckets} buckets"
            )

        def count_ngrams(batches):
            for batch in text_chunks(batches, _COUNTING_BATCH_SIZE):
                for lang in pc.unique(batch["lang"]):
                    chunks = text_chunks([batch.filter(pc.equal(batch["lang"], lang))])
                    n = sum(ngrams.counts(chunk["text"]) for chunk in chunks)
                    nonzero = np.flatnonzero(n)
                    yield {
                        "lang": pa.repeat(lang, len(nonzero)),
                        "bucket": nonzero,
                        "n": n[nonzero],
                    }

        partial_counts_df = map_batches(
            labelled_df, count_ngrams, "lang string, bucket int, n long"
        )
        cells = (
            partial_counts_df.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((ngrams.buckets + 1, len(docs_per_lang)), np.float32)
        lang_indices = pc.index_in(cells["lang"], pa.array(docs_per_lang, pa.string()))
        counts[cells["bucket"].to_numpy(), lang_indices.to_numpy()] = cells[
            "n"
        ].to_numpy()

        # Buckets unseen in every language carry no signal, so their rows stay zero.
        seen = counts.any(axis=1)
        totals = counts.sum(axis=0, dtype=np.float64)
        smoothed_totals = totals + smoothing * max(seen.sum(), 1)
        seen_logp = np.log((counts[seen] + smoothing) / smoothed_totals)
        unseen_logp = np.log(smoothing / smoothed_totals)
        random_logp = (
            unseen_logp + (seen_logp - unseen_logp).sum(axis=0) / ngrams.buckets
        )
        typical_logp = (counts[seen] * seen_logp).sum(axis=0) / totals.clip(min=1)
        counts[seen] = seen_logp
        doc_counts = np.array(list(docs_per_lang.values()), float)
        log_priors = np.log(doc_counts / doc_counts.sum())
        return cls(
            ngrams,
            list(docs_per_lang),
            log_priors,
            counts,
            seen,
            unseen_logp,
            random_logp,
            typical_logp,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the :meth:`prediction` for its full text.

        Duplicate rows and null ids are kept and other columns dropped. Empty input returns no rows.
        """
        predictions_df = docs.select(
            "doc_id", self.prediction("text").alias("prediction")
        )
        return predictions_df.select("doc_id", "prediction.*")

    def prediction(self, text: Column | str) -> Column:
        """Return a struct column with the most likely language, ``lang_pred``, and its ``score``.

        The score is the language's probability among the known languages, scaled down for a poor
        fit, so random letters and text in an unknown script score near 0.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties go to the first language in code point order.
        """
        model_bc = SparkSession.active().sparkContext.broadcast(self)
        schema = "struct<lang_pred string, score double>"
        return map_text(lambda texts: model_bc.value.classify(texts), schema, text)

    def keep_recognised(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: list[str] | None = None,
    ) -> DataFrame:
        """Filter to rows in ``languages`` (default: all known) that score at least ``min_score``.

        A model with no languages cannot classify, so it drops only texts with no letters.
        """
        if not self.languages:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        prediction = self.prediction("text")
        is_allowed = prediction["lang_pred"].isin(
            self.languages if languages is None else languages
        )
        return docs.filter(is_allowed & (prediction["score"] >= min_score))

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language and score of each text in a chunk."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_likelihoods, n_seen, n_total = (
                stat[has_letters] for stat in self.tallies(texts)
            )
            # Each character is counted once per n-gram length, so scale down to compensate.
            logits = (log_likelihoods + self.log_priors) / self.ngrams.longest
            best = logits.argmax(axis=1)
            labels[has_letters] = np.array(self.languages, object)[best]
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            seen_logp = log_likelihoods[np.arange(len(best)), best]
            mean_logp = (
                seen_logp + (n_total - n_seen) * self.of_unseen[best]
            ) / n_total
            fit = (mean_logp - self.of_random[best]) / (
                self.of_typical - self.of_random
            )[best]
            scores[has_letters] = np.interp(
                fit, [FOREIGN_FIT, NATIVE_FIT], [0, 1]
            ) / odds.sum(axis=1)
        fields = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    def tallies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's log-likelihoods, seen n-gram count and total n-gram count.

        The log-likelihoods are the sparse n-gram count matrix times ``log_probabilities``.
        """
        code_points, starts = _code_points(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        n_seen = np.zeros(len(texts), np.int64)
        window_size = max(_SCORING_CELLS // len(self.languages), 1)
        for start, buckets in self.ngrams.hashed(code_points, window_size):
            first, stop = np.searchsorted(
                starts, [start, start + len(buckets) - 1], "right"
            )
            offsets = np.maximum(starts[first - 1 : stop] - start, 0)
            ngram_logp = self.log_probabilities.take(buckets, axis=0).astype(np.float64)
            totals[first - 1 : stop] += np.add.reduceat(ngram_logp, offsets)
            n_seen[first - 1 : stop] += np.add.reduceat(
                self.seen.take(buckets), offsets, dtype=int
            )
        lengths = np.diff(starts, append=len(code_points)) - 1
        return (
            totals,
            n_seen,
            sum((lengths - n).clip(min=0) for n in range(self.ngrams.longest)),
        )


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded code points, with ``_BREAK`` before each text, and the text offsets."""
    padded = [f"  {text} " for text in texts.to_pylist()]
    code_points = _case_folding_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    code_points[sizes_to_offsets([len(text) for text in padded])[:-1]] = _BREAK
    is_space = code_points == _SPACE
    code_points = code_points[~(is_space & np.roll(is_space, 1))]
    return code_points, np.flatnonzero(code_points == _BREAK)


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and marks and maps all else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, folded), np.uint32)

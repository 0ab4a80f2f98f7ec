"""Detect and collapse periodic runs: spans of text that repeat word for word.

Periods are grouped into power-of-two ranges (*octaves*): 1, 2 to 3, 4 to 7 and so on. For each
octave, *boundaries* are evenly spaced through a document so that every run in that octave crosses
one. Adjacent boundaries share a *tile*, a window of the surrounding words that overlaps the next
tile. Tiles are processed independently, in any task: two Z-functions at a boundary give how far
each period extends to the right and left (Main and Lorentz, 1984). The resulting *fragments* are
shuffled by document and period, then merged.

Time complexity is O(n log n) for a text of n words. A boundary is pruned before tiling if every
period fails a few word comparisons or only repeats a shorter period, since no run can cross it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.arrays import sizes_to_offsets, concat_ranges, slice_by_size
from hirelens.llm.filtering import DOCUMENT_KEY, rewrite_texts, text_hash, with_findings
from hirelens.llm.intervals import merge_intervals
from hirelens.llm.tasks import (
    Columns,
    arrow_call,
    as_bytes,
    select_ids_and_texts,
    map_batches,
    text_chunks,
)
from hirelens.llm.text_arrays import Words, split_on_whitespace

# ``first`` and ``last`` (boundaries) and ``start`` (of ``words``) are word offsets in the document.
_TILES_SCHEMA = "doc_id long, text_hash long, octave long, first long, last long, start long, words array<int>"
_FRAGMENTS_SCHEMA = "doc_id long, text_hash long, period long, start long, stop long"
# Maximum span of a tile's boundaries in words, so that a long run is spread across many tasks.
_TILE_SPAN = 1 << 12
_TILE_WORDS_PER_BATCH = 1 << 20
_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_SPACED_WORD = re.compile(rb"\s*+\S+|\s+")


@dataclass(frozen=True)
class RunRule:
    """Thresholds for detecting a periodic run.

    A run is a maximal span of words: it cannot be extended with the same smallest period. Its
    length must be at least ``min_length`` words and at least ``min_exponent`` times that period.
    """

    min_length: int = 6
    min_exponent: int = 4

    def __post_init__(self) -> None:
        if self.min_exponent < 2:
            raise ValueError("A run must hold its period at least twice")

    def spacing(self, octave: int) -> int:
        """Return the boundary spacing, in words, for the octave starting at the given period.

        Every run in the octave has this many consecutive words matching the word one period later.
        """
        return max((self.min_exponent - 1) * octave, self.min_length - (2 * octave - 1))


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return one row per run: ``doc_id``, ``text_hash``, ``start``, ``length`` and ``period``.

    Runs are measured in words, which are split on ASCII whitespace, compared exactly and indexed
    from 0. Runs with different periods may overlap or nest. Null and empty texts have no runs, and
    long texts are not truncated. Duplicate rows count once, and ``text_hash`` distinguishes rows
    with a shared or null id. Other columns are ignored, and empty input returns no rows.
    """

    def generate_tiles(batches):
        for chunk in text_chunks(batches):
            yield from _build_tiles(chunk, rule)

    def find_fragments(batches):
        return (_find_fragments_in_tiles(batch, rule) for batch in batches)

    tiles = map_batches(
        select_ids_and_texts(docs).select("*", text_hash()),
        generate_tiles,
        _TILES_SCHEMA,
    )
    repartitioned = tiles.repartition(*DOCUMENT_KEY, "octave", "first")
    fragments = map_batches(repartitioned, find_fragments, _FRAGMENTS_SCHEMA)
    period = F.col("period")
    length = (F.col("stop") - F.col("start") + period).alias("length")
    return (
        merge_intervals(fragments, [*DOCUMENT_KEY, "period"])
        .select(*DOCUMENT_KEY, "start", length, period)
        .filter(
            F.col("length")
            >= F.greatest(F.lit(rule.min_length), rule.min_exponent * period)
        )
    )


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return each row's ``doc_id``, ``runs`` sorted by start and period, and collapsed ``text``.

    A word is dropped if it falls within any run, after that run's first period. The remaining words
    are joined with single spaces, so null text becomes empty. Duplicate rows and null ids are kept.
    """
    runs = _runs_by_document(docs, rule)
    collapsed = arrow_call(_collapse_texts, "string", "text", "runs").alias("text")
    return with_findings(select_ids_and_texts(docs), runs, "runs").select(
        "doc_id", "runs", collapsed
    )


def without_loops(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Remove the same words as :func:`collapse_runs`, preserving all rows and columns.

    Each word is removed with its leading whitespace, so the remaining text keeps its line and
    paragraph breaks. Texts without runs (including nulls) and all other columns are unchanged.
    Duplicate rows are rewritten identically, and empty input returns no rows.
    """
    return rewrite_texts(
        docs, _runs_by_document(docs, rule), "runs", _remove_run_repeats
    )


def z_function(items: list, count: int) -> list[int]:
    """Return the common prefix length of ``items`` with each of its first ``count`` suffixes."""
    size = len(items)
    z_values, left, right = [size], 0, 0
    for i in range(1, count):
        n = min(z_values[i - left], right - i) if i < right else 0
        while i + n < size and items[n] == items[i + n]:
            n += 1
        if i + n > right:
            left, right = i, i + n
        z_values.append(n)
    return z_values


def _runs_by_document(docs: DataFrame, rule: RunRule) -> DataFrame:
    run = F.struct("start", "period", "length")
    return (
        find_runs(docs, rule)
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.array_agg(run)).alias("runs"))
    )


def _build_tiles(chunk: pa.RecordBatch, rule: RunRule) -> Iterator[Columns]:
    words = split_on_whitespace(chunk["text"])
    sizes = np.diff(words.offsets)
    octave = 1
    while octave + (spacing := rule.spacing(octave)) <= sizes.max():
        doc_idx, boundaries = _find_candidate_boundaries(words, octave, spacing)
        is_split = np.ones(len(doc_idx) + 1, bool)
        is_split[1:-1] = (np.diff(doc_idx) > 0) | (np.diff(boundaries) > spacing)
        is_split[1:-1] |= np.diff(boundaries // _TILE_SPAN) > 0
        doc_idx, firsts, lasts = (
            doc_idx[is_split[1:]],
            boundaries[is_split[:-1]],
            boundaries[is_split[1:]],
        )
        starts = np.maximum(firsts - spacing, 0)
        lengths = np.minimum(lasts + spacing + 2 * octave - 1, sizes[doc_idx]) - starts
        offsets = words.offsets[doc_idx] + starts
        for batch_slice in slice_by_size(lengths, _TILE_WORDS_PER_BATCH):
            word_ids = words.numbers[
                concat_ranges(offsets[batch_slice], lengths[batch_slice])
            ]
            yield {
                **{
                    name: chunk[name].take(doc_idx[batch_slice])
                    for name in DOCUMENT_KEY
                },
                "octave": np.full_like(starts[batch_slice], octave),
                "first": firsts[batch_slice],
                "last": lasts[batch_slice],
                "start": starts[batch_slice],
                "words": pa.ListArray.from_arrays(
                    sizes_to_offsets(lengths[batch_slice]), word_ids
                ),
            }
        octave *= 2


def _find_candidate_boundaries(
    words: Words, octave: int, spacing: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document indices and word offsets of the octave's boundaries that a run may cross.

    A run's period extends for at least half the spacing on one side of a boundary it crosses.
    """
    sizes = np.diff(words.offsets)
    counts = np.where(sizes >= octave + spacing, (sizes - octave - 1) // spacing + 1, 0)
    doc_idx = np.repeat(np.arange(len(sizes)), counts)
    boundaries = concat_ranges(0, counts) * spacing
    offsets = words.offsets[doc_idx] + boundaries
    word_ids = np.pad(words.numbers, (0, octave), constant_values=-1)
    is_repeat = (
        sliding_window_view(word_ids, octave)[offsets + octave]
        == word_ids[offsets, None]
    )
    boundary_idx, period_offsets = np.nonzero(is_repeat)
    text_starts = words.offsets[doc_idx[boundary_idx]]
    text_ends = words.offsets[doc_idx[boundary_idx] + 1]

    def matches_at(shift: int) -> np.ndarray:
        left = offsets[boundary_idx] + shift
        right = left + octave + period_offsets
        is_equal = word_ids.take(left, mode="clip") == word_ids.take(right, mode="clip")
        return is_equal & (left >= text_starts) & (right < text_ends)

    shifts = {spacing // 6, spacing // 3, spacing // 2}
    right_match, left_match = (
        np.all([matches_at(sign * n) for n in shifts], axis=0) for sign in (1, -1)
    )
    candidates, group_starts = np.unique(
        boundary_idx[right_match | left_match], return_index=True
    )
    periods = octave + period_offsets[right_match | left_match]
    gcds = np.gcd.reduceat(periods, group_starts)
    max_periods = np.maximum.reduceat(periods, group_starts)
    candidates = candidates[
        ~_are_repetitions(word_ids, offsets[candidates], max_periods, gcds)
    ]
    return doc_idx[candidates], boundaries[candidates]


def _are_repetitions(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Check whether each span consists of two or more copies of its first ``periods`` words."""
    tail_lengths = lengths - periods
    span_idx = np.repeat(np.arange(len(starts)), tail_lengths)
    offsets = concat_ranges(starts, tail_lengths)
    is_repetition = tail_lengths > 0
    is_repetition[
        span_idx[word_ids[offsets] != word_ids[offsets + periods[span_idx]]]
    ] = False
    return is_repetition


def _find_fragments_in_tiles(tiles: pa.RecordBatch, rule: RunRule) -> Columns:
    fragments = []
    fields = (tiles[name].to_pylist() for name in ("octave", "first", "last", "start"))
    for row, (words, octave, first, last, tile_start) in enumerate(
        zip(tiles["words"], *fields)
    ):
        boundaries = range(
            first - tile_start, last - tile_start + 1, rule.spacing(octave)
        )
        for period, start, stop in _iter_fragments(
            words.values.to_numpy(), boundaries, octave
        ):
            fragments.append((row, period, tile_start + start, tile_start + stop))
    rows, periods, starts, stops = np.array(fragments, np.int64).reshape(-1, 4).T
    key_columns = {name: tiles[name].take(rows) for name in DOCUMENT_KEY}
    return {**key_columns, "period": periods, "start": starts, "stop": stops}


def _iter_fragments(
    words: np.ndarray, boundaries: range, octave: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(period, start, stop)`` for each span of a tile long enough to be part of a run.

    A period that reaches the next boundary is extended to its end, skipping the boundaries inside.
    Any second period there would imply that both repeat a shorter one (Fine and Wilf, 1965).
    """
    spacing = boundaries.step
    lookahead = spacing + 2 * octave - 1
    while boundaries:
        boundary, n_skipped = boundaries[0], 0
        lookbehind = min(boundary, spacing)
        window = words[boundary - lookbehind : boundary + lookahead].tolist()
        for period, left, right in _iter_period_extents(window, lookbehind, octave):
            if period <= spacing and period + right == lookahead:
                is_mismatch = words[boundary:-period] != words[boundary + period :]
                right = int(np.append(is_mismatch, True).argmax())
                n_skipped = (period + right - lookahead) // spacing
            if left + right >= spacing:
                yield period, boundary - left, boundary + right
        boundaries = boundaries[1 + n_skipped :]


def _iter_period_extents(
    words: list[int], boundary: int, octave: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each period that matches at the boundary, with its left and right extents in words.

    Multiples of a shorter period of the same words are skipped.
    """
    stop = min(2 * octave, len(words) - boundary)
    z_right = z_function(words[boundary:], stop)
    reversed_words = [
        *reversed(words[:boundary]),
        None,
        *reversed(words[: boundary + stop - 1]),
    ]
    z_left = z_function(reversed_words, boundary + stop - octave + 1)
    multiples = set()
    for base in range(1, stop // 2 + 1):
        if base not in multiples and z_right[base] >= base:
            multiples.update(range(2 * base, min(base + z_right[base] + 1, stop), base))
    for period in range(octave, stop):
        if z_right[period] and period not in multiples:
            yield period, z_left[boundary + stop - period], z_right[period]


def _collapse_texts(texts: pa.Array, runs: pa.Array) -> pa.Array:
    text_parts = (
        (
            _drop_repeated_words(text.split(), text_runs)
            if text_runs
            else _iter_normalised_chunks(text)
        )
        for text, text_runs in zip(as_bytes(texts), runs.to_pylist())
    )
    return pa.array(map(b" ".join, text_parts), pa.string())


def _iter_normalised_chunks(text: bytes) -> Iterator[bytes]:
    """Split text into chunks of single-spaced words, to avoid allocating one object per word."""
    return filter(None, map(bytes.strip, text.translate(_TO_SPACES).split(b"  ")))


def _remove_run_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    text_parts = map(
        _drop_repeated_words,
        map(_SPACED_WORD.findall, as_bytes(texts)),
        runs.to_pylist(),
    )
    return pa.array(map(b"".join, text_parts), pa.string())


def _drop_repeated_words(words: list[bytes], runs: list[dict]) -> list[bytes]:
    """Drop the words of each run that come after its first period."""
    result, cursor = [], 0
    repeat_spans = (
        (run["start"] + run["period"], run["start"] + run["length"]) for run in runs
    )
    for start, stop in sorted(repeat_spans):
        result += words[cursor:start]
        cursor = max(cursor, stop)
    return result + words[cursor:] if runs else words

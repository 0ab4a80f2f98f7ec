"""Match text against term lists that are small enough to broadcast.

Short lists are embedded in the query plan as literals and scanned term by term. Long lists use an
automaton that finds all terms in one pass (Aho and Corasick, 1975), so cost is nearly independent
of the term count. Both are column expressions that need no join, shuffle or state.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.literals import nested_literal
from hirelens.functions.skill_lists import or_empty

# With up to this many terms per family, matching runs entirely in the JVM.
MAX_SCANNED_TERMS = 200


class Term(NamedTuple):
    """A vocabulary entry: the output ``label`` and the lowercase search string ``needle``."""

    label: str
    needle: str


@dataclass(frozen=True)
class TermLists:
    """An in-memory matcher holding each family's terms in label output order.

    With ``longest``, matches nested inside a longer match from the same family produce no label.
    This requires the offsets of all matches, so it always uses the automaton.
    """

    terms: Mapping[str, Sequence[Term]]
    longest: bool = False

    @classmethod
    def of(
        cls, entries: Sequence[tuple[str, int, str, str]], longest: bool = False
    ) -> Self:
        """Build from (family, ordinal, label, needle) entries. Duplicates keep the lowest ordinal."""
        terms = defaultdict(list)
        for family, _, label, needle in sorted(entries):
            terms[family].append(Term(label, needle))
        return cls(
            {name: list(dict.fromkeys(group)) for name, group in terms.items()}, longest
        )

    def with_labels(
        self, df: DataFrame, text_col: str, families: Mapping[str, Column]
    ) -> DataFrame:
        """Set each column in ``families`` to the result of :meth:`labels_in` for its family."""
        return df.withColumns(
            {name: self.labels_in(text_col, f) for name, f in families.items()}
        )

    def labels_in(self, text_col: Column | str, family: Column) -> Column:
        """Return the label of each term in ``family`` that occurs in the text, once, ignoring case."""
        if (
            self.longest
            or max(map(len, self.terms.values()), default=0) > MAX_SCANNED_TERMS
        ):
            return self._matched_at_once(F.make_valid_utf8(F.lower(text_col)), family)

        def scan_terms(lower_text: Column) -> Column:
            return F.filter(
                self._listed(family), lambda t: F.contains(lower_text, t.needle)
            )["label"]

        # Bind the text as a lambda argument so that it is lowercased once, not once per term.
        return or_empty(
            F.transform(F.array(F.lower(text_col).cast("binary")), scan_terms)[0]
        )

    def _listed(self, family: Column) -> Column:
        """Return the terms for a row's family as an array of structs."""
        entries = {
            name: [term._asdict() for term in group]
            for name, group in self.terms.items()
        }
        term_map = nested_literal(
            entries, "map<string, array<struct<label string, needle string>>>"
        )
        # Spark searches binary faster than strings, and the results are identical for UTF-8.
        binary_term_map = term_map.cast(
            "map<string, array<struct<label string, needle binary>>>"
        )
        return F.try_element_at(binary_term_map, family)

    def _matched_at_once(self, lower_text: Column, family: Column) -> Column:
        broadcast_automata = self._automata
        longest = self.longest

        def drop_nested_matches(matches: Iterable[tuple]) -> Iterator[tuple[int, ...]]:
            min_start = None
            for _, start, indices in sorted(
                (-end, end - n, indices) for end, (n, indices) in matches
            ):
                if min_start is None or start < min_start:
                    min_start = start
                    yield indices

        def find_labels(text: str | None, family: str | None) -> list[str]:
            if text is None or family not in broadcast_automata.value:
                return []
            automaton, empty_term_indices, labels = broadcast_automata.value[family]
            matches = automaton.iter(text) if len(automaton) else ()
            matched_indices = (
                set(drop_nested_matches(matches))
                if longest
                else {indices for _, (_, indices) in matches}
            )
            return [
                labels[index]
                for index in sorted(empty_term_indices.union(*matched_indices))
            ]

        def match_batch(texts: pa.Array, families: pa.Array) -> pa.Array:
            batch_labels = list(
                map(find_labels, texts.to_pylist(), families.to_pylist())
            )
            return pa.array(batch_labels, pa.list_(pa.string()))

        return F.arrow_udf(match_batch, "array<string>")(lower_text, family)

    @cached_property
    def _automata(self) -> Broadcast:
        """Broadcast each family's automaton (needle to length and indices), empty-term indices and labels."""
        automata = {}
        for family, terms in self.terms.items():
            indices_by_needle = defaultdict(list)
            automaton = ahocorasick.Automaton()
            for index, term in enumerate(terms):
                indices_by_needle[term.needle].append(index)
            empty_term_indices = frozenset(indices_by_needle.pop("", ()))
            for needle, indices in indices_by_needle.items():
                automaton.add_word(needle, (len(needle), tuple(indices)))
            automaton.make_automaton()
            automata[family] = (
                automaton,
                empty_term_indices,
                [term.label for term in terms],
            )
        return SparkSession.active().sparkContext.broadcast(automata)

"""Tag postings with the skills mentioned in their descriptions."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.literals import nested_literal
from hirelens.operators.lists import collect_bounded_rows
from hirelens.operators.term_index import TermIndex, with_search_strings
from hirelens.operators.term_lists import TermLists
from hirelens.schemas import DAILY

SOFT = "soft"
DEFAULT_FAMILY = "engineering"
# At this size (roughly 150,000 terms), the automata use about 100 MB per Python worker.
MAX_IN_MEMORY_BYTES = 2 << 20
# Vocabularies with up to this many terms are collected without checking their byte size.
_SMALL_VOCABULARY_THRESHOLD = 1000


def build_term_matcher(
    terms: DataFrame, longest: bool = False
) -> TermLists | TermIndex:
    """Build a matcher for (``family``, ``ord``, ``term``) rows, choosing the strategy by size.

    All strategies return the same labels: the terms that are literal substrings of the text after
    lowercasing both, ordered by ``ord`` and then by label. Null text yields no labels. If the rows
    have a lowercase ``needle``, it is used as the search string and the term is only its label.

    With ``longest``, matches nested inside a longer match from the same family are dropped, so
    "JavaScript" does not match 'Java'. Partially overlapping matches are both kept.
    """
    entries = with_search_strings(terms).select("family", "ord", "term", "needle")
    first_rows = entries.limit(_SMALL_VOCABULARY_THRESHOLD + 1).collect()
    if len(first_rows) <= _SMALL_VOCABULARY_THRESHOLD:
        return TermLists.of(first_rows, longest)
    if terms.agg(F.sum(F.octet_length("term") + 1)).first()[0] <= MAX_IN_MEMORY_BYTES:
        return TermLists.of(entries.collect(), longest)
    return TermIndex.of(terms, longest)


@dataclass(frozen=True)
class Vocabulary:
    """One version of the skill terms, of any size, with a mapping from position to term family.

    Terms match as literal substrings, including any surrounding spaces: 'Excel' matches
    "excellent", but ' R ' does not match "R,".
    """

    families: Mapping[str, str]
    terms: DataFrame
    search: TermLists | TermIndex

    @classmethod
    def load(
        cls,
        positions: DataFrame,
        skill_terms: DataFrame,
        version: str = DAILY,
        longest: bool = False,
    ) -> Self:
        """Load a version from the reference tables. See :func:`build_term_matcher` for ``longest``."""
        families = dict(
            collect_bounded_rows(positions.select("position", "family"), "positions")
        )
        terms = skill_terms.filter(F.col("version") == version).select(
            "family", "ord", "term"
        )
        return cls(families, terms, build_term_matcher(terms, longest))

    def family(self) -> Column:
        """Return the term family for a row's position, or the default if it is not listed."""
        mapped_family = F.try_element_at(
            nested_literal(self.families, "map<string, string>"), "position"
        )
        return F.coalesce(mapped_family, F.lit(DEFAULT_FAMILY))

    def tag(self, postings: DataFrame) -> DataFrame:
        """Set ``technical_skills`` and ``soft_skills`` from the position and the description."""
        families = {"technical_skills": self.family(), "soft_skills": F.lit(SOFT)}
        return self.search.with_labels(postings, "job_description", families)

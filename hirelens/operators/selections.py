"""Dashboard position and country filters, and the adverts that match them."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.literals import nested_literal, create_literal_df
from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.lists import collect_distinct_values
from hirelens.schemas import ADVERT_FIELDS, SKILL_FIELDS

ALL_COUNTRIES = "All Countries"
SELECTION = ["position", "country"]
# Up to this many countries, one aggregate per country is cheaper than a second, column-pruned scan.
MAX_COUNTRY_AGGREGATES = 16


@dataclass(frozen=True)
class Selections:
    """The cross product of a set of positions and a set of countries.

    ``ALL_COUNTRIES`` matches postings from any country, listed or not. Reposts are deduplicated
    within each selection: an advert posted under two positions counts under both, and one posted in
    two countries counts once in ``ALL_COUNTRIES``, which is therefore not the sum of the countries.
    """

    positions: tuple[str, ...]
    countries: tuple[str, ...]

    @classmethod
    def of(cls, position: str, *countries: str) -> Self:
        """Create selections for one position in the given countries."""
        return cls((position,), countries)

    @classmethod
    def listed(cls, positions: DataFrame, countries: DataFrame) -> Self:
        """Create selections for every listed position and country, plus ``ALL_COUNTRIES``."""
        return cls(
            tuple(collect_distinct_values(positions, "position")),
            (*collect_distinct_values(countries, "country"), ALL_COUNTRIES),
        )

    def without_all_countries(self) -> Self:
        """Return a copy without the ``ALL_COUNTRIES`` selections."""
        return type(self)(
            self.positions, tuple(c for c in self.countries if c != ALL_COUNTRIES)
        )

    def grid(self, spark: SparkSession) -> DataFrame:
        """Return one row per selection, including selections with no adverts."""
        positions = [{"position": position} for position in sorted(set(self.positions))]
        countries = F.explode(
            nested_literal(sorted(set(self.countries)), "array<string>")
        )
        return create_literal_df(spark, positions, "position string").withColumn(
            "country", countries
        )

    def postings(self, postings: DataFrame) -> DataFrame:
        """Explode each posting into one row per matching selection, identified by ``country``.

        The posting's original country is preserved as ``stored_country``.
        """
        return (
            self._matching(postings)
            .withColumn("stored_country", F.col("country"))
            .withColumn(
                "country", F.explode(self._scopes(F.array(self._named_country())))
            )
            .filter(F.col("country").isNotNull())
        )

    def adverts(self, postings: DataFrame) -> DataFrame:
        """Return the first posting of each advert in each selection."""
        return deduplicate_adverts(self.postings(postings), *SELECTION)

    def descriptions(self, postings: DataFrame) -> DataFrame:
        """Return one description per advert and position, with its matching ``countries``.

        Unlike :meth:`adverts`, this shuffles a description once, however many selections it matches.
        """
        # Sort so that downstream shuffle keys stay deterministic across task retries.
        advert_countries = F.sort_array(F.collect_set(self._named_country()))
        return (
            self._matching(postings)
            .groupBy("advert_key", "position")
            .agg(
                F.any_value("job_description").alias("job_description"),
                self._scopes(advert_countries).alias("countries"),
            )
        )

    def sightings(self, postings: DataFrame) -> DataFrame:
        """Return each advert once per position, with its first posting per selection in ``firsts``.

        This provides both :meth:`adverts` and :meth:`descriptions` with one scan and one shuffle.
        With many countries, first postings are computed separately from the text so that per-row
        cost does not grow with the country count. Both paths shuffle the text only once.
        """
        if len(set(self.countries)) > MAX_COUNTRY_AGGREGATES:
            return self._gathered_sightings(postings)

        def first_posting_in(country: str) -> Column:
            posting = F.struct(
                F.lit(country).alias("country"), "id", "date_posted", *SKILL_FIELDS
            )
            matches_country = F.lit(country == ALL_COUNTRIES) | (
                F.col("country") == country
            )
            return F.min_by(posting, F.when(matches_country, F.col("id")))

        first_postings = F.array_compact(
            F.array(*map(first_posting_in, sorted(set(self.countries))))
        )
        text_aggs = (F.any_value(name).alias(name) for name in ADVERT_FIELDS)
        grouped = self._matching(postings).groupBy("advert_key", "position")
        return grouped.agg(*text_aggs, first_postings.alias("firsts"))

    def _gathered_sightings(self, postings: DataFrame) -> DataFrame:
        group_cols = ["advert_key", "position"]
        first_posting = F.struct("country", "id", "date_posted", *SKILL_FIELDS).alias(
            "first"
        )
        text_aggs = (
            F.any_value(name, ignoreNulls=True).alias(name) for name in ADVERT_FIELDS
        )
        # The collected list is bounded: an advert has at most one first posting per selection.
        return (
            self._matching(postings)
            .select(*group_cols, *ADVERT_FIELDS)
            .unionByName(
                self.adverts(postings).select(*group_cols, first_posting),
                allowMissingColumns=True,
            )
            .groupBy(group_cols)
            .agg(*text_aggs, F.sort_array(F.collect_list("first")).alias("firsts"))
        )

    def _matching(self, postings: DataFrame) -> DataFrame:
        postings = postings.filter(F.col("position").isin(*self.positions))
        if ALL_COUNTRIES in self.countries:
            return postings
        return postings.filter(F.col("country").isin(*self.countries))

    def _named_country(self) -> Column:
        named_countries = self.without_all_countries().countries
        return F.when(F.col("country").isin(*named_countries), F.col("country"))

    def _scopes(self, named_countries: Column) -> Column:
        if ALL_COUNTRIES in self.countries:
            return F.concat(named_countries, F.array(F.lit(ALL_COUNTRIES)))
        return named_countries


def filter_listed_positions(postings: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep postings whose position exactly matches a listed position."""
    return postings.filter(
        F.col("position").isin(collect_distinct_values(positions, "position"))
    )

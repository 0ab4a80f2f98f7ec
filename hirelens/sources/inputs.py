"""Reader for the input tables, each a Parquet file or directory under a common root."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hirelens.board import DEFAULT_BOARD, Board
from hirelens.operators.searches import Searches
from hirelens.operators.selections import Selections
from hirelens.operators.tagging import Vocabulary
from hirelens.operators.text_form import from_text_form
from hirelens.schemas import DAILY, FETCH_LOGS, INPUT_SCHEMAS
from hirelens.sources.web_archive import WebArchive


@dataclass(frozen=True)
class Inputs:
    """Reads ``<folder>/<table>.parquet`` with the table's declared schema.

    If ``archives`` is set, both fetch logs are read from web archives at ``<archives>/<table>``.
    If ``longest`` is set, the vocabulary ignores matches that are part of a longer term.
    """

    spark: SparkSession
    folder: str
    archives: str | None = None
    longest: bool = False

    def read(self, table: str) -> DataFrame:
        """Read an input table."""
        if self.archives and table in FETCH_LOGS:
            return self.archive(table).fetches()
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))

    def archive(self, log_table: str) -> WebArchive:
        """Return the web archive for a fetch log."""
        return WebArchive(self.spark, f"{self.archives}/{log_table}")

    def archived(self, archive_dir: str) -> Self:
        """Write the fetch logs to new web archives, and return a reader backed by them."""
        archive_reader = replace(self, archives=archive_dir)
        for log_table in FETCH_LOGS:
            archive_reader.archive(log_table).write(self.read_spread(log_table))
        return archive_reader

    def read_spread(self, table: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning across all cores if needed.

        The shuffle is skipped if the partition count already exceeds half the number of cores.
        """
        df = self.read(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df
            if df.rdd.getNumPartitions() > parallelism / 2
            else df.repartition(parallelism)
        )

    def postings(self) -> DataFrame:
        """Read ``stored_postings``, parsing its dates and skill arrays for analysis."""
        return from_text_form(self.read("stored_postings"))

    def vocabulary(self, version: str = DAILY) -> Vocabulary:
        """Load the given version of the skill vocabulary."""
        lookup_dfs = self.read("positions"), self.read("skill_terms")
        return Vocabulary.load(*lookup_dfs, version, self.longest)

    def searches(self, board: Board = DEFAULT_BOARD) -> Searches:
        """Return the searches that a crawl runs."""
        return Searches.listed(self.read("countries"), self.read("positions"), board)

    def selections(self) -> Selections:
        """Return the selections available in the dashboard."""
        return Selections.listed(self.read("positions"), self.read("countries"))

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{table}.parquet"

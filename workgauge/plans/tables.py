"""The four input tables of the method, read from a folder of Parquet tables or of CSV exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ACCOUNTS_YEAR, ADVERT_YEARS, MILLIONS
from ..functions.codes import parse_iso_date
from ..sources.adverts import ADVERT_COLUMNS, read_adverts_csv, read_adverts_parquet
from ..sources.reference_tables import census_cells, read_accounts, read_census, read_table, read_word_vectors


@dataclass(frozen=True)
class Tables:
    """Inputs: ``adverts``, ``word_vectors``, ``census_matrix`` and ``supply_use``.

    Each lives at ``<root>/<name>.parquet``.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def adverts(self, years=ADVERT_YEARS, extra_columns=()) -> DataFrame:
        return read_adverts_parquet(self.spark, self.path("adverts"), years, tuple(extra_columns))

    def raw_adverts(self) -> DataFrame:
        return self.spark.read.parquet(self.path("adverts"))

    def vectors(self) -> DataFrame:
        return read_word_vectors(self.spark, self.path("word_vectors"))

    def census(self) -> DataFrame:
        return read_census(self.spark, self.path("census_matrix"))

    def census_cells(self) -> DataFrame:
        return census_cells(self.spark, self.path("census_matrix"))

    def accounts(self, year: int | None = ACCOUNTS_YEAR, scale: float = MILLIONS) -> DataFrame:
        return read_accounts(self.spark, self.path("supply_use"), year, scale)

    def raw_accounts(self) -> DataFrame:
        return self.spark.read.parquet(self.path("supply_use"))

    def files(self, name: str) -> DataFrame:
        """A scan of a table's files, to tell them apart by their metadata."""
        return read_table(self.spark, self.path(name))

    def advert_files(self) -> DataFrame:
        """A scan of the advert files with the ``year`` of each row."""
        return self.raw_adverts().withColumn("year", F.year(parse_iso_date(F.col("date"))))


@dataclass(frozen=True)
class ExportedTables(Tables):
    """The tables as CSV exports under ``root``; word vectors stay Parquet, at ``vectors_path``.

    Adverts lie in ``adverts/<year>/``, the others in ``census_matrix.csv`` and
    ``supply_use.csv``.  Columns are found by name.  Adverts without text are
    left out.
    """

    vectors_path: str = ""

    def path(self, name: str) -> str:
        if name == "word_vectors":
            return self.vectors_path
        return f"{self.root.rstrip('/')}/{name}" + ("" if name == "adverts" else ".csv")

    def adverts(self, years=ADVERT_YEARS, extra_columns=()) -> DataFrame:
        read = read_adverts_csv(self.spark, self.path("adverts"), years, extra_columns=tuple(extra_columns))
        dated = read.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
        return dated.filter(F.col("year").isin(list(years))).select(*ADVERT_COLUMNS, *extra_columns)

    def files(self, name: str) -> DataFrame:
        if name != "adverts":
            return super().files(name)
        return self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(self.path(name))

    def advert_files(self) -> DataFrame:
        year = F.regexp_extract("path", r"/([0-9]{4})/[^/]*$", 1)
        return self.files("adverts").withColumn("year", F.when(year != "", year).cast("int"))

"""Source table specifications, as declared in the settings."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starload.runtime import stage
from starload.sources.csv import screen_csv
from starload.sources.jdbc import Database

FILE_FORMATS = ("parquet", "orc", "csv")


@dataclass(frozen=True)
class FileSource:
    """A Parquet, ORC or CSV file or directory. ``multiline`` allows line breaks in CSV values."""

    format: str
    path: str
    multiline: bool = True

    def read(self, spark: SparkSession) -> tuple[DataFrame, list[DataFrame]]:
        """Return the data in its source schema (all strings for CSV) and any malformed records."""
        if self.format == "csv":
            valid_df, malformed_df = screen_csv(spark, self.path, self.multiline)
            return valid_df, [malformed_df]
        return spark.read.format(self.format).load(self.path), []


@dataclass(frozen=True)
class DatabaseSource:
    """A JDBC table, read in parallel over multiple connections."""

    url: str = field(repr=False)
    table: str
    split_column: str = "id"
    readers: int = 8
    options: Mapping = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> tuple[DataFrame, list[DataFrame]]:
        """Return a staged snapshot so the database is read only once. No records are malformed."""
        database = Database(spark, self.url, self.options)
        return stage(database.read(self.table, self.split_column, self.readers)), []


Source = FileSource | DatabaseSource

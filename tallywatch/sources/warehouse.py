"""Read source tables and conform them to their declared schemas."""

import os
from collections.abc import Mapping
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywatch.functions.dates import DayRange
from tallywatch.sources import schemas
from tallywatch.sources.files import FileSystem
from tallywatch.sources.formats import infer_format_options, has_embedded_schema

Source = str | os.PathLike | Mapping[str, str | DataFrame]

CATALOG_PREFIX = "table:"

# The event-time column of each large table, and the optional partition column that holds its
# UTC date.
_TIME_COLUMNS = {
    "screened_txns": ("txn_ts", "txn_date"),
    "rule_evaluations": ("eval_ts", "eval_date"),
}


def get_table_locations(folder: str | os.PathLike) -> dict[str, str]:
    """Map each table name to its Parquet path under ``folder``."""
    return {
        name: f"{os.fspath(folder).rstrip('/')}/{name}.parquet"
        for name in schemas.SCHEMAS
    }


class Warehouse:
    """Batch and streaming access to a job's source tables.

    ``source`` is a folder holding ``<table>.parquet`` for each table, or a mapping from table
    names to a path, ``table:<catalog name>`` or a DataFrame. A path is Parquet unless it ends in
    ``.orc``, ``.json`` or ``.csv``. Only the tables that a job uses have to exist.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = (
            source if isinstance(source, Mapping) else get_table_locations(source)
        )
        self._opened: dict[str, DataFrame] = {}

    def payments(self, date_range: DayRange | None = None) -> DataFrame:
        return self.table("screened_txns", date_range)

    def evaluations(self, date_range: DayRange | None = None) -> DataFrame:
        return self.table("rule_evaluations", date_range)

    @cached_property
    def corrections(self) -> DataFrame:
        return self.table("txn_corrections")

    @cached_property
    def excluded_accounts(self) -> DataFrame:
        return self.table("excluded_accounts")

    @cached_property
    def client_segments(self) -> DataFrame:
        return self.table("client_segments")

    @cached_property
    def rule_versions(self) -> DataFrame:
        return self.table("rule_versions")

    @cached_property
    def previous_snapshot(self) -> DataFrame:
        return self.table("previous_snapshot")

    def table(self, name: str, date_range: DayRange | None = None) -> DataFrame:
        """Read a table's declared columns, optionally filtered to events within ``date_range``.

        Files are listed once, so the whole job sees a consistent snapshot while new files arrive.
        """
        if name not in self._opened:
            self._opened.setdefault(name, self._open(name))
        df = self._opened[name]
        if date_range is None:
            return schemas.conform_to_schema(df, name)
        time_col, partition_col = _TIME_COLUMNS[name]
        if partition_col in df.columns:
            df = df.where(date_range.holds_day(partition_col))
        if dict(df.dtypes).get(time_col) == "timestamp_ntz":
            # Predicate pushdown only works on the stored column, so filter before converting it.
            return schemas.conform_to_schema(
                df.where(date_range.holds_without_zone(time_col)), name
            )
        return schemas.conform_to_schema(df, name).where(date_range.holds(time_col))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files.

        Existing files are validated as in a batch read, and later files must match their schema.
        """
        location = self._location(name)
        if isinstance(location, DataFrame):
            return schemas.conform_to_schema(location, name)
        # By default Spark skips a file that arrives with a timestamp over a week old.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if location.startswith(CATALOG_PREFIX):
            return schemas.conform_to_schema(
                reader.table(location.removeprefix(CATALOG_PREFIX)), name
            )
        options = {
            **infer_format_options(location),
            "schema": self._stream_schema(name, location),
        }
        if FileSystem(self.spark, location).is_file(location):
            # File streams accept only directories and globs, so express a single file as a glob.
            location = f"{location[:-1]}[{location[-1]}]"
        return schemas.conform_to_schema(reader.load(location, **options), name)

    def _stream_schema(self, name: str, location: str) -> StructType | str:
        if has_embedded_schema(location):
            try:
                return self.spark.read.load(
                    location, **infer_format_options(location)
                ).schema
            except AnalysisException as exc:
                if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise schemas.SchemaError(
                        f"table {name}: {exc.getMessage()}"
                    ) from exc
        return schemas.schema_ddl(name)

    def _location(self, name: str) -> str | DataFrame:
        if name not in self._source:
            raise schemas.SchemaError(f"table {name}: no location is given")
        location = self._source[name]
        return location if isinstance(location, DataFrame) else os.fspath(location)

    def _open(self, name: str) -> DataFrame:
        location = self._location(name)
        if isinstance(location, DataFrame):
            return location
        try:
            if location.startswith(CATALOG_PREFIX):
                return self.spark.table(location.removeprefix(CATALOG_PREFIX))
            schema = None if has_embedded_schema(location) else schemas.schema_ddl(name)
            return self.spark.read.load(
                location, schema=schema, **infer_format_options(location)
            )
        except AnalysisException as exc:
            raise schemas.SchemaError(f"table {name}: {exc.getMessage()}") from exc

"""A warehouse is one schema of managed Parquet tables in the Spark catalog."""

import atexit
import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict
from functools import cached_property
from secrets import randbelow
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from starload.functions.names import quote_literal, quote_identifier
from starload.operators.schema import (
    align_to_schema,
    uppercase_column_names,
    warehouse_type,
)
from starload.runtime import resolve_hadoop_path, create_scratch_dir, unique_name
from starload.warehouse.layouts import PARTITION_COLUMN, Layout

TableProperties = Mapping[str, object]

# Table property keys and key prefixes.
_NOTE, _SUMMARY = "starload.", "starload_summary."
_LAYOUT = "starload_layout"
_REPLACED = "starload_replaced_parts"
_REWRITES_KEY = "rewrites"
_NEXT = "__NEXT"
_PREVIOUS = "__PREVIOUS"
_PATCH = "__PATCH"


class Warehouse:
    """Manage tables with case-insensitive table names and uppercase column names.

    Each table supports one writer at a time. Jobs store their progress in table properties
    (``notes``), so metadata and data are committed together. Names containing a double
    underscore are reserved for staging, backup and patch tables.
    """

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        """Open ``schema`` or ``catalog.schema``, creating it at ``location`` if it is absent."""
        self.spark = spark
        self.schema = schema
        self._namespace = ".".join(map(quote_identifier, schema.split(".")))
        location_clause = (
            f"LOCATION {quote_literal(resolve_hadoop_path(spark, location)[1])}"
            if location
            else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._namespace} {location_clause}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts until the application exits."""
        warehouse = cls(spark, unique_name(), create_scratch_dir(spark))
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(warehouse._drop_schema)
        return warehouse

    def qualified(self, table: str) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return f"{self._namespace}.{quote_identifier(table.upper())}"

    def exists(self, table: str) -> bool:
        """Return whether a table with this exact name exists."""
        return self._listed(self._current(table))

    def read(self, table: str) -> DataFrame:
        """Read the table's current rows. Raise an error if the table does not exist."""
        return self._stored(table).drop(PARTITION_COLUMN)

    def read_parts(self, table: str, parts: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including ``PARTITION_COLUMN``.

        A table without a layout is treated as partition 0.
        """
        df = self._stored(table)
        df = (
            df
            if PARTITION_COLUMN in df.columns
            else df.withColumn(PARTITION_COLUMN, lit(0).cast("long"))
        )
        return (
            df if parts is None else df.filter(col(PARTITION_COLUMN).isin(list(parts)))
        )

    def layout(self, table: str) -> Layout | None:
        """Return the table's partition layout, or None if it has none."""
        return _parse_layout(self._properties(self._current(table), ""))

    def parts(self, table: str) -> set[int]:
        """Return the partition IDs registered in the catalog for a table with a layout."""
        names = [self._current(table), *filter(self._listed, [table + _PATCH])]
        partition_dfs = (
            self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}") for name in names
        )
        return {
            int(spec.rpartition("=")[2])
            for df in partition_dfs
            for (spec,) in df.collect()
        }

    def parts_for(self, table: str, rows: DataFrame) -> list[int] | None:
        """Return the partition IDs that ``rows`` map to, or None if pruning does not apply."""
        layout = self.layout(table)
        if not layout or layout.column not in map(str.upper, rows.columns):
            return None
        if len(self.parts(table)) < 2:
            return None
        return [
            partition_id
            for (partition_id,) in rows.select(layout.part()).distinct().collect()
        ]

    def ensure(
        self,
        table: str,
        schema: StructType,
        notes: TableProperties | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Create an empty table with the warehouse's column types, unless it exists."""
        self._finish_swap(table)
        fields = [
            StructField(field.name, warehouse_type(field.dataType)) for field in schema
        ]
        self._create(table, StructType(fields), notes=notes, layout=layout)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows by column name, creating the table if needed. Extra columns are rejected."""
        self.ensure(table, uppercase_column_names(rows).schema)
        self._insert(table, rows, self._begin_write(table))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        notes: TableProperties | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Replace the table's data and schema with those of ``rows``.

        The rows may be derived from the table itself. They are staged and then swapped in by
        renaming, so a failure at any point leaves either the old or the new table intact.
        """
        self._write_next(table, rows, partition_by, notes, layout)
        self._finish_swap(table)
        self._swap(table)

    def rewrite(
        self,
        table: str,
        rows: DataFrame,
        notes: TableProperties | None = None,
        before_swap: Callable[[], None] = lambda: None,
        parts: Collection[int] | None = None,
    ) -> None:
        """Overwrite the given partitions (all by default), preserving the schema and layout.

        Existing notes are kept unless ``notes`` sets them to None. The rows are written to a
        staging table, after which ``before_swap`` can still abort by raising an error. A single
        rename commits the change. Only partitions that are replaced or receive rows are rewritten.
        """
        layout = self.layout(table)
        partition_by = () if layout else self._partitioning(table)
        existing_df = self._stored(table)
        if not (layout and PARTITION_COLUMN in rows.columns):
            rows = rows.drop(PARTITION_COLUMN)
            existing_df = existing_df.drop(PARTITION_COLUMN)
        existing_notes = self.notes(table)
        notes = {
            **existing_notes,
            **(notes or {}),
            _REWRITES_KEY: int(existing_notes.get(_REWRITES_KEY, 0)) + 1,
        }
        self._write_next(
            table,
            align_to_schema(rows, existing_df.schema),
            partition_by,
            notes,
            layout,
        )
        self._finish_swap(table)

        retained_partitions = (
            self.parts(table) - set(parts) if layout and parts is not None else set()
        )
        partitions_to_merge = retained_partitions and retained_partitions & self.parts(
            table + _NEXT
        )
        if partitions_to_merge:
            self._insert(table + _NEXT, self.read_parts(table, partitions_to_merge))
        before_swap()
        if retained_partitions == partitions_to_merge:
            self._swap(table)
            return
        self._set(
            table + _NEXT, {_REPLACED: sorted({*parts, *self.parts(table + _NEXT)})}
        )
        self._rename(table + _NEXT, table + _PATCH)
        self._apply_patch(table)

    def recover_parts(self, table: str, parts: Collection[int]) -> None:
        """Register partitions that an interrupted write may have committed but not registered.

        Otherwise their rows would stay hidden until the next write to those partitions.
        """
        self._alter_parts(self._current(table), "ADD IF NOT EXISTS", " ", parts)

    def rewrites(self, table: str) -> int:
        """Return the table's rewrite count. An unchanged count means rows were only appended."""
        return int(self.notes(table).get(_REWRITES_KEY, 0))

    def replace_partition(
        self, table: str, rows: DataFrame, **partition: str | int
    ) -> None:
        """Overwrite a single partition, creating the table if needed.

        ``rows`` must not include the partition columns. The write is idempotent, so it is safe
        to retry after a failure, and it never modifies other partitions.
        """
        self._finish_swap(table)
        partition_fields = [
            StructField(name, IntegerType() if isinstance(value, int) else StringType())
            for name, value in partition.items()
        ]
        self._create(
            table,
            StructType([*uppercase_column_names(rows).schema, *partition_fields]),
            list(partition),
        )
        self._insert(table, rows, self._begin_write(table), partition)

    def add_columns(self, table: str, schema: StructType) -> None:
        """Add any missing columns from ``schema`` to the table. Existing rows get nulls."""
        existing_columns = self.read(table).columns
        missing_fields = StructType(
            [field for field in schema if field.name.upper() not in existing_columns]
        )
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({_to_nullable_ddl(missing_fields)})"
            )

    def drop(self, table: str) -> None:
        """Drop the table and its staging, backup and patch tables, if they exist."""
        for name in (table + _NEXT, table + _PREVIOUS, table + _PATCH, table):
            self._drop(name)

    def notes(self, table: str) -> dict[str, str]:
        """Return the job metadata stored on the table, or an empty dict if the table is missing."""
        source_table = (
            table + _PATCH if self._listed(table + _PATCH) else self._current(table)
        )
        return self._properties(source_table, _NOTE)

    def annotate(
        self,
        table: str,
        notes: TableProperties,
        summary: Mapping[str, int] | None = None,
    ) -> None:
        """Set notes and :meth:`summary` statistics on an existing table. None removes a note."""
        self._finish_swap(table)
        self._unset(
            table, [_NOTE + name for name, value in notes.items() if value is None]
        )
        self._set(
            table, {**_prefix_keys(_NOTE, notes), **_prefix_keys(_SUMMARY, summary)}
        )

    def summary(self, table: str) -> dict[str, int]:
        """Return cached statistics that avoid a table scan. Each write invalidates them first."""
        stats = (
            {} if self._listed(table + _PATCH) else self._properties(table, _SUMMARY)
        )
        return {name: int(value) for name, value in stats.items()}

    def _listed(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def _current(self, table: str) -> str:
        """Resolve the table name, falling back to the backup between the two renames of a swap."""
        in_swap = not self._listed(table) and self._listed(table + _PREVIOUS)
        return table + _PREVIOUS if in_swap else table

    def _table(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def _stored(self, table: str) -> DataFrame:
        """Read the table, including any committed patch that has not been applied yet."""
        df = self._table(self._current(table))
        if not self._listed(table + _PATCH):
            return df
        unchanged_df = df.filter(
            ~col(PARTITION_COLUMN).isin(self._replaced_parts(table))
        )
        return unchanged_df.unionByName(self._table(table + _PATCH))

    def _write_next(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        notes: TableProperties | None,
        layout: Layout | None,
    ) -> None:
        self._drop(table + _NEXT)
        schema = uppercase_column_names(rows).drop(PARTITION_COLUMN).schema
        self._create(table + _NEXT, schema, partition_by, notes, layout)
        self._insert(table + _NEXT, rows, layout)

    def _swap(self, table: str) -> None:
        if self._listed(table):
            self._rename(table, table + _PREVIOUS)
        self._rename(table + _NEXT, table)
        self._drop(table + _PREVIOUS)

    def _finish_swap(self, table: str) -> None:
        """Apply any pending patch and recover from an interrupted swap.

        Roll the swap back if it stopped between its renames, or complete it if both succeeded.
        """
        if self._listed(table + _PATCH):
            self.recover_parts(table, self._replaced_parts(table))
            self._apply_patch(table)
        if not self._listed(table + _PREVIOUS):
            return
        if self._listed(table):
            self._drop(table + _PREVIOUS)
        else:
            self._rename(table + _PREVIOUS, table)

    def _apply_patch(self, table: str) -> None:
        """Apply the patch table's partitions and notes. Safe to retry after any failure."""
        self._begin_write(table)
        self._alter_parts(table, "DROP IF EXISTS", ", ", self._replaced_parts(table))
        self._insert(table, self._table(table + _PATCH))
        notes = self._properties(table + _PATCH, _NOTE)
        self._unset(
            table,
            [_NOTE + name for name in self._properties(table, _NOTE) - notes.keys()],
        )
        self._set(table, _prefix_keys(_NOTE, notes))
        self._drop(table + _PATCH)

    def _alter_parts(
        self, table: str, action: str, separator: str, parts: Collection[int]
    ) -> None:
        if parts:
            specs = separator.join(
                f"PARTITION ({PARTITION_COLUMN} = {partition_id})"
                for partition_id in parts
            )
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} {action} {specs}")

    def _replaced_parts(self, table: str) -> list[int]:
        return json.loads(self._properties(table + _PATCH, _REPLACED)[""])

    def _partitioning(self, table: str) -> list[str]:
        name = self.qualified(self._current(table))
        metadata_df = self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON")
        return json.loads(metadata_df.first()[0]).get("partition_columns", [])

    def _properties(self, table: str, prefix: str) -> dict[str, str]:
        if not self._listed(table):
            return {}
        property_rows = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(table)}"
        ).collect()
        return {
            key.removeprefix(prefix): value
            for key, value in property_rows
            if key.startswith(prefix)
        }

    def _set(self, table: str, properties: TableProperties) -> None:
        if properties:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} SET {_properties(properties)}"
            )

    def _unset(self, table: str, names: list[str]) -> None:
        if names:
            unset_clause = f"UNSET TBLPROPERTIES IF EXISTS ({', '.join(map(quote_literal, names))})"
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} {unset_clause}")

    def _create(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        notes: TableProperties | None = None,
        layout: Layout | None = None,
    ) -> None:
        if self._listed(table):
            return
        properties = _prefix_keys(_NOTE, notes)
        if layout:
            schema = StructType([*schema]).add(PARTITION_COLUMN, LongType())
            partition_by = [PARTITION_COLUMN]
            # Hex-encode the layout because Spark redacts properties containing words like "token".
            properties[_LAYOUT] = json.dumps(asdict(layout)).encode().hex()
        clauses = [
            f"CREATE TABLE {self.qualified(table)} ({_to_nullable_ddl(schema)}) USING parquet"
        ]
        if partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
            )
        if properties:
            clauses.append(_properties(properties))
        self.spark.sql(" ".join(clauses))

    def _begin_write(self, table: str) -> Layout | None:
        """Invalidate cached statistics before an in-place write and return the table's layout."""
        properties = self._properties(table, "")
        self._unset(table, [key for key in properties if key.startswith(_SUMMARY)])
        return _parse_layout(properties)

    def _insert(
        self,
        table: str,
        rows: DataFrame,
        layout: Layout | None = None,
        partition: Mapping | None = None,
    ) -> None:
        """Append rows to the table, or overwrite ``partition`` if given."""
        name = self.qualified(table)
        spark = rows.sparkSession
        # With the default attempt ID of 0, a write would also commit files left by a killed job.
        target = f"{name} WITH ('mapreduce.job.application.attempt.id' = '{randbelow(2**31)}')"
        if partition:
            pairs = [
                f"{quote_identifier(key)} = {quote_literal(value)}"
                for key, value in partition.items()
            ]
            statement = f"INSERT OVERWRITE {target} PARTITION ({', '.join(pairs)})"
        else:
            statement = f"INSERT INTO {target}"
        derived_columns = (
            {PARTITION_COLUMN: layout.part()}
            if layout and PARTITION_COLUMN not in rows.columns
            else {}
        )
        spark.catalog.refreshTable(name)
        rows = align_to_schema(
            rows, spark.table(name).drop(*partition or derived_columns).schema
        )
        rows = rows.withColumns(derived_columns)
        # Spark uncaches a DataFrame passed as a view; the no-op filter protects the caller's cache.
        spark.sql(statement + " SELECT * FROM {rows}", rows=rows.filter("true"))

    def _rename(self, table: str, new_name: str) -> None:
        # The new name must not include the catalog.
        schema = quote_identifier(self.schema.rpartition(".")[2])
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} RENAME TO {schema}.{quote_identifier(new_name)}"
        )
        if self._rename_loses_partitions and self._partitioning(new_name):
            self.spark.sql(f"ALTER TABLE {self.qualified(new_name)} RECOVER PARTITIONS")

    @cached_property
    def _rename_loses_partitions(self) -> bool:
        """Whether partitions must be recovered after a table rename.

        The in-memory catalog keeps stale partition locations if the path needs URI escaping.
        """
        if self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            return False
        location = self.spark.catalog.getDatabase(self._namespace).locationUri or ""
        return quote(location, safe=":/") != location

    def _drop(self, table: str) -> None:
        if self._listed(table):
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")

    def _drop_schema(self) -> None:
        if SparkSession.getActiveSession():
            self.spark.sql(f"DROP SCHEMA IF EXISTS {self._namespace} CASCADE")


def _to_nullable_ddl(schema: StructType) -> str:
    fields = [StructField(field.name.upper(), field.dataType) for field in schema]
    return StructType(fields).toNullable().toDDL()


def _parse_layout(properties: Mapping[str, str]) -> Layout | None:
    encoded_layout = properties.get(_LAYOUT)
    return (
        Layout(**json.loads(bytes.fromhex(encoded_layout))) if encoded_layout else None
    )


def _prefix_keys(prefix: str, values: TableProperties | None) -> dict[str, object]:
    return {
        prefix + key: value
        for key, value in (values or {}).items()
        if value is not None
    }


def _properties(properties: TableProperties) -> str:
    pairs = [
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in properties.items()
    ]
    return f"TBLPROPERTIES ({', '.join(pairs)})"

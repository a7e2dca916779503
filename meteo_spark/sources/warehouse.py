"""A catalog database of Parquet tables, with writes that are safe to retry after a crash."""

import json
import secrets
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit, struct, to_json
from pyspark.sql.types import LongType, StructField, StructType

from meteo_spark.operators.joins import null_safe_join
from meteo_spark.session import temporary_settings
from meteo_spark.storage import (
    SharedPath,
    register_cleanup,
    kept_for_reuse,
    scratch_folder,
)

Combine = Callable[[DataFrame, DataFrame], DataFrame]

# Batches per ``batch_day`` partition of a log table: one day at one batch per minute.
BATCHES_PER_DAY = 1440


def _null_safe_isin(column: str, values: Sequence[object]) -> Column:
    in_values = col(column).isin([value for value in values if value is not None])
    return in_values | col(column).isNull() if None in values else in_values


def build_partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a partition pruning predicate for the partitions present in ``df``.

    Collects one row per partition, so no more than the catalog lists for the table. The column with
    the highest cardinality is matched with ``IN`` lists to keep the expression tree shallow.
    """
    if not partition_by:
        return lit(True)
    partitions = df.select(*partition_by).distinct().collect()
    *group_cols, isin_col = sorted(
        partition_by,
        key=lambda column: len({partition[column] for partition in partitions}),
    )
    values_by_group = defaultdict(list)
    for partition in partitions:
        values_by_group[tuple(partition[column] for column in group_cols)].append(
            partition[isin_col]
        )
    predicate = lit(False)
    for key, isin_values in values_by_group.items():
        allowed = {
            isin_col: isin_values,
            **{column: [value] for column, value in zip(group_cols, key, strict=True)},
        }
        predicate |= reduce(
            and_, (_null_safe_isin(column, allowed[column]) for column in partition_by)
        )
    return predicate


def _build_range_filter(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate from each column's min and max in ``df``, so Parquet can skip row groups."""
    min_max = df.agg(
        *(array(F.min(name), F.max(name)).cast("array<string>") for name in columns)
    ).first()
    predicates = (
        col(name).between(
            *(lit(bound).cast(df.schema[name].dataType) for bound in bounds)
        )
        for name, bounds in zip(columns, min_max, strict=True)
    )
    return reduce(and_, predicates)


def _partition_clause(values: Mapping[str, object]) -> str:
    def to_sql_literal(value: object) -> str:
        return (
            "NULL"
            if value in (None, "")
            else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
        )

    return f"PARTITION ({', '.join(f'{column} = {to_sql_literal(value)}' for column, value in values.items())})"


def _by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files; Spark splits skewed partitions across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


class Warehouse:
    """Manages the tables of one database, each stored in a directory of the same name under ``location``.

    Table definitions are stored there too, so a session without a metastore can find tables from
    earlier runs. A table keeps the partitioning it was created with. Concurrent writes to the
    same table are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, database: str = "weather"):
        self.spark = spark
        self.database = database
        self.folder = SharedPath(spark, location)
        definitions_dir = self.folder / "_tables"
        if not definitions_dir.exists() and not self.folder.is_empty():
            raise ValueError(
                f"{self.folder} holds other files, which writing a table might overwrite"
            )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{folder}}",
            folder=str(self.folder),
        )
        catalog_location = SharedPath(
            spark, unquote(spark.catalog.getDatabase(f"`{database}`").locationUri)
        )
        if str(catalog_location) != str(self.folder):
            raise ValueError(
                f"database {database} lies in {catalog_location}, not in {self.folder}"
            )
        definitions_dir.make_folder()
        self._catalog_is_current: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse. When using a metastore, call this inside a ``scratch_scope``."""
        scratch_dir = scratch_folder(spark, "warehouse")
        register_cleanup(
            lambda: spark.sql(f"DROP DATABASE IF EXISTS `{scratch_dir.name}` CASCADE")
        )
        return cls(spark, str(scratch_dir), database=scratch_dir.name)

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.database}`.`{name}`"

    def checkpoint(self, name: str) -> SharedPath:
        """Return a stream's checkpoint location, kept with the tables because neither is valid without the other."""
        return self.folder / f"_checkpoints/{name}"

    def tables(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(
            file.name.removesuffix(".json")
            for file in (self.folder / "_tables").children()
        )

    def exists(self, name: str) -> bool:
        """Return whether the table exists, re-registering it if it is missing from the catalog."""
        if not self._definition_file(name).exists():
            return False
        if not self.spark.catalog.tableExists(self.qualified(name)):
            self._register(name, *self._definition(name))
            self._sync_partitions(name)
        return True

    def require(self, name: str) -> None:
        """Raise ``LookupError`` if the table does not exist."""
        if not self.exists(name):
            raise LookupError(f"there is no table {name} in {self.folder}")

    def has_files(self, name: str) -> bool:
        """Return whether the table exists and has been written to."""
        return not (self.folder / name).is_empty() and self.exists(name)

    def partitioning(self, name: str) -> list[str]:
        """Return the table's partition columns."""
        return self._definition(name)[1]

    def refresh(self, name: str) -> None:
        """Refresh cached table metadata so writes from streams and other sessions become visible."""
        self.require(name)
        self.spark.catalog.refreshTable(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents, with columns in definition order."""
        self.refresh(name)
        columns = (f"`{column}`" for column in self._definition(name)[0].names)
        return self.spark.table(self.qualified(name)).selectExpr(*columns)

    def read_around(self, name: str, df: DataFrame) -> DataFrame:
        """Read only the table partitions that are present in ``df``."""
        return self.read(name).filter(
            build_partition_filter(df, self.partitioning(name))
        )

    def create(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(name):
            self._store_definition(name, schema, partition_by)
            self._register(name, schema, partition_by)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or fully overwrite a table and read it back. Existing data is kept until the new data is staged."""
        self.recover(name)
        if self.exists(name):
            writer = _by_partition(df, partition_by).write
            self._stage(
                name,
                writer,
                "table",
                schema=df.schema.jsonValue(),
                partition_by=list(partition_by),
            )
        else:
            self._overwrite_table(name, _by_partition(df, partition_by), partition_by)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        self.recover(name)
        self._add_files(name, df)

    def append_missing(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose ``keys`` are not in the table yet, scanning only the affected partitions.

        Idempotent: a retry after a partial write appends only the remaining rows.
        """
        self.recover(name)
        if not self.has_files(name):
            self._add_files(name, df)
            return
        with kept_for_reuse(df):
            existing_df = self.read_around(name, df).filter(
                _build_range_filter(df, keys)
            )
            self._add_files(
                name,
                (
                    df
                    if existing_df.isEmpty()
                    else df.join(existing_df, list(keys), "left_anti")
                ),
            )

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Overwrite each top-level partition present in ``df``, including all of its subpartitions.

        New partition directories are staged and then swapped in. The old ones are kept under ``_replaced``.
        """
        self.recover(name)
        partition_by = self.partitioning(name)
        self._stage(
            name,
            _by_partition(df, partition_by).write.partitionBy(*partition_by),
            "folders",
        )

    def empty_partition(self, name: str, **values: object) -> None:
        """Truncate a single partition."""
        null_exprs = ", ".join(
            "NULL" for column in self.read(name).columns if column not in values
        )
        partition = f"{self.qualified(name)} {_partition_clause(values)}"
        with temporary_settings(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
        ):
            self.spark.sql(f"INSERT OVERWRITE {partition} SELECT {null_exprs} LIMIT 0")

    def merge(self, name: str, updates_df: DataFrame, combine: Combine) -> None:
        """Overwrite the partitions present in ``updates_df`` with ``combine(existing_df, updates_df)``.

        No other partition is read or written. ``combine`` must return rows for every affected partition.
        If those partitions are all empty, the updates are appended unchanged.
        """
        self.recover(name)
        if not self.has_files(name):
            self._add_files(name, updates_df)
            return
        with kept_for_reuse(updates_df):
            existing_df = self.read_around(name, updates_df)
            if existing_df.isEmpty():
                self._add_files(name, updates_df)
                return
            self._stage(
                name,
                _by_partition(
                    combine(existing_df, updates_df), self.partitioning(name)
                ).write,
                "partitions",
            )

    def upsert(self, name: str, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df`` on ``keys``, replacing matching rows and inserting new ones."""

        def apply_updates(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return null_safe_join(
                target_df, source_df.select(*keys), keys, "left_anti"
            ).unionByName(source_df)

        self.merge(name, updates_df, apply_updates)

    def create_log(self, name: str, schema: StructType) -> None:
        """Create an empty log table for :meth:`write_batch` if it does not exist."""
        batch_fields = [
            StructField(column, LongType()) for column in ("batch_id", "batch_day")
        ]
        self.create(name, StructType([*schema.fields, *batch_fields]), ["batch_day"])

    def write_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently. Files are named by ``batch_id``, so a replay adds no duplicates."""
        self.recover(name)
        if self._batch_file(name, batch_id, "stored").exists():
            # A streaming query only updates its state if the batch is evaluated.
            df.write.format("noop").mode("append").save()
        else:
            batch_df = df.withColumn("batch_id", lit(batch_id).cast("bigint"))
            self._stage(name, batch_df.write, "batch", batch_id=batch_id)

    def recover(self, name: str) -> None:
        """Complete any write interrupted by a killed job. Called before every write.

        Syncs partitions missing from a persistent catalog (checked once) and publishes pending staged data.
        """
        if name not in self._catalog_is_current and self.has_files(name):
            self._sync_partitions(name)
        self._catalog_is_current.add(name)
        if self._pending_note(name).exists():
            self._publish(name)

    def _pending_note(self, name: str) -> SharedPath:
        return self.folder / f"_staged/{name}.pending"

    def _stage(
        self, name: str, writer: DataFrameWriter, kind: str, **metadata: object
    ) -> None:
        """Write data to a staging directory, record a pending manifest, and publish the data.

        A failure before the manifest is recorded leaves the table unchanged. After that, :meth:`recover` can republish.
        """
        staging_dir = (self.folder / "_staged").new_folder(name)
        writer.parquet(f"{staging_dir}/rows")
        (staging_dir / "note").write_text(
            json.dumps({"folder": staging_dir.name, "kind": kind, **metadata})
        )
        (staging_dir / "note").move_to(self._pending_note(name))
        self._publish(name)
        staging_dir.remove()

    def _publish(self, name: str) -> None:
        manifest = json.loads(self._pending_note(name).read_text())
        staging_dir = self.folder / f"_staged/{manifest['folder']}"
        match manifest["kind"]:
            case "table":
                staged_df = self.spark.read.schema(
                    StructType.fromJson(manifest["schema"])
                ).parquet(f"{staging_dir}/rows")
                self._overwrite_table(name, staged_df, manifest["partition_by"])
            case "partitions":
                staged_df = self.spark.read.schema(self._definition(name)[0]).parquet(
                    f"{staging_dir}/rows"
                )
                self._overwrite_partitions(name, staged_df)
            case "folders":
                self._swap_folders(name, staging_dir)
            case "batch":
                self._move_batch(name, staging_dir, manifest["batch_id"])
        self._pending_note(name).move_to(staging_dir / "published")

    def _overwrite_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        writer = df.write.partitionBy(*partition_by)
        writer = writer.options(
            path=str(self.folder / name), partitionOverwriteMode="static"
        )
        writer.saveAsTable(self.qualified(name), format="parquet", mode="overwrite")
        self._store_definition(name, df.schema, partition_by)

    def _swap_folders(self, name: str, staging_dir: SharedPath) -> None:
        backup_dir = self.folder / f"_replaced/{staging_dir.name}"
        for partition_dir in (
            child for child in (staging_dir / "rows").children() if "=" in child.name
        ):
            target_dir = self.folder / f"{name}/{partition_dir.name}"
            if target_dir.exists():
                backup_dir.make_folder()
                target_dir.move_to(backup_dir / partition_dir.name)
            partition_dir.move_to(target_dir)
        self._sync_partitions(name)

    def _batch_file(self, name: str, batch_id: int, suffix: str) -> SharedPath:
        hidden_prefix = "" if suffix.endswith(".parquet") else "_"
        return (
            self.folder
            / f"{name}/batch_day={batch_id // BATCHES_PER_DAY}/{hidden_prefix}batch-{batch_id}-{suffix}"
        )

    def _move_batch(self, name: str, staging_dir: SharedPath, batch_id: int) -> None:
        batch_day = batch_id // BATCHES_PER_DAY
        (self.folder / f"{name}/batch_day={batch_day}").make_folder()
        self._add_partitions(name, [{"batch_day": batch_day}])
        for file in (
            child
            for child in (staging_dir / "rows").children()
            if child.name.endswith(".parquet")
        ):
            file.move_to(self._batch_file(name, batch_id, file.name))
        self._batch_file(name, batch_id, "stored").write_text("")

    def _add_files(self, name: str, df: DataFrame) -> None:
        self.require(name)
        schema, partition_by = self._definition(name)
        # Jobs with the same attempt ID share a temporary directory and would commit files left by a killed job.
        options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._write(
            name,
            _by_partition(df.to(schema.toNullable()), partition_by),
            "append",
            options,
        )

    def _overwrite_partitions(self, name: str, df: DataFrame) -> None:
        self._write(name, df, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def _write(
        self, name: str, df: DataFrame, mode: str, options: Mapping[str, object]
    ) -> None:
        """Write to the table directory and register only the written partitions in the catalog."""
        partition_by = self.partitioning(name)
        observation = Observation()
        if partition_by:
            df = df.observe(
                observation,
                to_json(collect_set(struct(*partition_by))).alias("partitions"),
            )
        self._catalog_is_current.discard(name)
        df.write.partitionBy(*partition_by).options(**options).mode(mode).parquet(
            str(self.folder / name)
        )
        partitions = json.loads(observation.get["partitions"]) if partition_by else []
        self._add_partitions(
            name, (dict.fromkeys(partition_by) | values for values in partitions)
        )
        self._catalog_is_current.add(name)

    def _add_partitions(
        self, name: str, partitions: Iterable[Mapping[str, object]]
    ) -> None:
        if clauses := " ".join(map(_partition_clause, partitions)):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {clauses}"
            )
        else:
            self.spark.catalog.refreshTable(self.qualified(name))

    def _sync_partitions(self, name: str) -> None:
        if self.partitioning(name):
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(name)} SYNC PARTITIONS")

    def _definition_file(self, name: str) -> SharedPath:
        return self.folder / f"_tables/{name}.json"

    def _definition(self, name: str) -> tuple[StructType, list[str]]:
        definition = json.loads(self._definition_file(name).read_text())
        return StructType.fromJson(definition["schema"]), definition["partition_by"]

    def _store_definition(
        self, name: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        definition = {"schema": schema.jsonValue(), "partition_by": list(partition_by)}
        file = self._definition_file(name)
        text = json.dumps(definition)
        if not file.exists():
            temp_file = self.folder / f"_{name}.draft"
            temp_file.write_text(text)
            temp_file.move_to(file)
        elif file.read_text() != text:
            file.write_text(text)

    def _register(
        self, name: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        (self.folder / name).make_folder()
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema.toNullable().toDDL()}) "
            f"USING parquet {partition_ddl} LOCATION {{folder}}",
            folder=str(self.folder / name),
        )

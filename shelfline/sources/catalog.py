"""Tables of a catalog schema: SQL finds them by name, and their rows lie in immutable folders.

Every change writes a new folder of Parquet files and then points the catalog there. A write that
fails leaves the table as it was, and nothing is overwritten or deleted. A folder's name tells
which run and step wrote it, so a restarted run knows what already took effect. One writer
per table set is assumed, as a scheduled load has.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.utils import AnalysisException

BUCKETS = 16
BUCKET = "bucket"
_DONE = "_SUCCESS"


def schema_name(root: str, area: str) -> str:
    """A schema name for ``area`` of the lake at ``root``, after the root's last folder."""
    return re.sub(r"\W", "_", f"{root.rstrip('/').rsplit('/', 1)[-1]}_{area}").lower()


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _hadoop(spark: SparkSession, path: str):
    """``path`` and its file system, as Spark itself reaches them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds, by name; nothing if it doesn't exist."""
    found, files = _hadoop(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(found)) if files.exists(found) else []


class CatalogTables:
    """The tables ``columns`` (name: DDL) of ``schema``, with new rows written below ``root``."""

    def __init__(self, spark: SparkSession, schema: str, root: str, columns: dict[str, str]):
        self.spark = spark
        self.schema = schema
        self.root = root.rstrip("/")
        self.ddl = columns
        self.schemas = {name: StructType.fromDDL(ddl) for name, ddl in columns.items()}

    def sql_name(self, name: str) -> str:
        return f"`{self.schema}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.schema}.{name}")

    def location(self, name: str) -> str:
        """Where the table's rows lie."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.sql_name(name)}")
        return next(row.data_type for row in described.collect() if row.col_name == "Location")

    def _create(self, name: str, location: str, partitioned: str = "") -> None:
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` LOCATION {_text(self.root)}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.sql_name(name)} ({self.ddl[name]}{partitioned} "
                       f"LOCATION {_text(location)}")

    def _point(self, name: str, location: str) -> None:
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.sql_name(name)} SET LOCATION {_text(location)}")
        else:
            self._create(name, location, ") USING parquet")

    def _new_location(self, name: str, run_id: str | None, step: str | None) -> str:
        number = len(folder_names(self.spark, f"{self.root}/{name}")) + 1
        parts = [f"{number:08d}", run_id or "", step or "", uuid.uuid4().hex[:12]]
        return f"{self.root}/{name}/" + "~".join(parts).replace(":", "+")

    @staticmethod
    def _run_and_step(location: str) -> tuple[str, str]:
        parts = location.rstrip("/").rsplit("/", 1)[-1].replace("+", ":").split("~")
        return (parts[1], parts[2]) if len(parts) == 4 else ("", "")

    def done_steps(self, run_id: str) -> set[str]:
        """Steps of ``run_id`` that the tables' current rows come from."""
        written = [self._run_and_step(self.location(name)) for name in self.schemas if self.exists(name)]
        return {step for run, step in written if run == run_id}

    def read(self, name: str, extra: Sequence[StructField] = ()) -> DataFrame:
        """The rows of ``name``. ``extra`` names columns written beside the table's own; they are
        NULL in rows written without them."""
        if not self.exists(name):
            raise LookupError(f"table {self.schema}.{name} does not exist")
        rows = self.spark.table(self.sql_name(name))
        if not extra:
            return rows
        schema = StructType([*self.schemas[name].fields, *extra])
        if not rows.inputFiles():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.location(name))

    def affected(self, name: str, staged: DataFrame) -> DataFrame:
        """The rows that :meth:`commit` replaces when ``staged`` is merged into them: all."""
        return self.read(name)

    def _shaped(self, name: str, df: DataFrame, extra: Sequence[StructField] = ()) -> DataFrame:
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in [*self.schemas[name].fields, *extra]])

    def commit(self, name: str, df: DataFrame, run_id: str | None = None, step: str | None = None,
               extra: Sequence[StructField] = ()) -> None:
        """Makes ``df`` the rows of ``name``, creating schema and table if they are missing.
        Columns bind by name and are cast to the table's types."""
        location = self._new_location(name, run_id, step)
        self._shaped(name, df, extra).write.parquet(location)
        self._point(name, location)

    def adopt(self, name: str, location: str) -> bool:
        """Makes Parquet data at ``location`` the rows of ``name`` without copying it; returns
        whether there was any. It is only ever read from there."""
        try:
            self.spark.read.schema(self.schemas[name]).parquet(location)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        path, files = _hadoop(self.spark, location)
        self._point(name, files.makeQualified(path).toString())
        return True

    def create_empty_tables(self, names: Iterable[str], step: str | None = None) -> None:
        """Drops ``names`` if they exist and creates them empty."""
        for name in names:
            self.drop(name)
            self._create(name, self._new_location(name, None, step), ") USING parquet")

    def drop(self, name: str) -> bool:
        """Drops the table and returns whether it existed. Its files stay, but no later table shows them."""
        existed = self.exists(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(name)}") if existed else None
        return existed

    def register_views(self, prefix: str) -> list[str]:
        """Makes every existing table a temporary view ``<prefix>_<name>`` too; returns the view names."""
        existing = [name for name in self.schemas if self.exists(name)]
        for name in existing:
            self.read(name).createOrReplaceTempView(f"{prefix}_{name}")
        return [f"{prefix}_{name}" for name in existing]


class BucketedTables(CatalogTables):
    """Tables cut into buckets by a hash of ``keys[name]``, which outlive any session and catalog.

    A merge rewrites only the buckets that its keys fall in, and repoints those partitions; the files
    of the others stay as they are. The folders below ``root`` are the record: opening the
    tables points a new catalog, or one that a stopped run left behind, at the latest complete
    version of every bucket. While partitions are being repointed, readers may see some buckets
    before and some after the change.
    """

    def __init__(self, spark: SparkSession, schema: str, root: str, columns: dict[str, str], keys: dict[str, str],
                 buckets: int = BUCKETS):
        super().__init__(spark, schema, root, columns)
        self.keys = keys
        self.buckets = buckets
        for name in columns:
            self._attach(name)

    def _bucket(self, name: str) -> Column:
        key = self.schemas[name][self.keys[name]]
        return F.pmod(F.xxhash64(F.col(key.name).cast(key.dataType)), F.lit(self.buckets)).cast("int").alias(BUCKET)

    def _versions(self, name: str) -> list[str]:
        """Complete versions, oldest first."""
        pattern, files = _hadoop(self.spark, f"{self.root}/{name}/*/{_DONE}")
        return sorted(found.getPath().getParent().getName() for found in files.globStatus(pattern))

    def _parts(self, name: str, version: str) -> dict[str, str]:
        """The partitions that a version holds rows of, each with that version."""
        return {p: version for p in folder_names(self.spark, f"{self.root}/{name}/{version}") if p.startswith(f"{BUCKET}=")}

    def _create_bucketed(self, name: str) -> None:
        self._create(name, f"{self.root}/{name}", f", {BUCKET} INT) USING parquet PARTITIONED BY ({BUCKET})")

    def _attach(self, name: str) -> None:
        versions = self._versions(name)
        if not versions:
            return
        self._create_bucketed(name)
        known = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.sql_name(name)}").collect()}
        if known.get("version") != versions[-1]:
            latest = {part: v for version in versions for part, v in self._parts(name, version).items()}
            self._repoint(name, latest, versions[-1])

    def _repoint(self, name: str, parts: dict[str, str], version: str) -> None:
        """Points each partition ``bucket=n`` at its version."""
        table = self.sql_name(name)
        there = {row.partition for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        places = {p: _text(f"{self.root}/{name}/{v}/{p}") for p, v in parts.items()}
        if new := [f"PARTITION ({p}) LOCATION {places[p]}" for p in places if p not in there]:
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
        for part in places.keys() & there:
            self.spark.sql(f"ALTER TABLE {table} PARTITION ({part}) SET LOCATION {places[part]}")
        self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('version' = {_text(version)})")

    def done_steps(self, run_id: str) -> set[str]:
        """Steps of ``run_id`` that wrote a complete version."""
        written = [self._run_and_step(version) for name in self.schemas for version in self._versions(name)]
        return {step for run, step in written if run == run_id}

    def read(self, name: str, extra: Sequence[StructField] = ()) -> DataFrame:
        return super().read(name, extra).select(*self.schemas[name].names)

    def affected(self, name: str, staged: DataFrame) -> DataFrame:
        """The rows of the buckets that keys of ``staged`` fall in."""
        touched = [row[0] for row in staged.select(self._bucket(name)).distinct().collect()]
        return self.spark.table(self.sql_name(name)).where(F.col(BUCKET).isin(touched)).select(*self.schemas[name].names)

    def commit(self, name: str, df: DataFrame, run_id: str | None = None, step: str | None = None,
               extra: Sequence[StructField] = ()) -> None:
        """Makes ``df`` the rows of all buckets that it has rows in; other buckets stay as they are."""
        location = self._new_location(name, run_id, step)
        shaped = self._shaped(name, df).withColumn(BUCKET, self._bucket(name))
        shaped.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(location)
        self._create_bucketed(name)
        version = location.rsplit("/", 1)[-1]
        self._repoint(name, self._parts(name, version), version)

    def adopt(self, name: str, location: str) -> bool:
        """Copies Parquet data into the table's buckets; returns whether there was any."""
        try:
            rows = self.spark.read.schema(self.schemas[name]).parquet(location)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        self.commit(name, rows, step="adopt")
        return True

    def create_empty_tables(self, names: Iterable[str], step: str | None = None) -> None:
        """Creates ``names`` empty; a table with stored rows can't be emptied this way."""
        for name in names:
            if self._versions(name):
                raise ValueError(f"{self.schema}.{name} has stored rows")
            self._create_bucketed(name)

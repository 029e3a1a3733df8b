"""Tables published as immutable Parquet versions with an append-only commit log.

Parquet tables cannot be updated in place, and overwriting a path that the same plan
reads destroys the input. So every change of a table writes a complete new version
to a fresh folder and then appends one row to the commit log naming it. Readers
follow the log, so:

- a failed or interrupted write leaves the previous version current and readable;
- a version is visible only after its files are fully committed;
- each log row carries the run and step that produced it, so a restarted run can
  tell which of its steps already took effect and skip them.

The log is itself a Parquet folder appended to by Spark, one small file per commit.
It assumes one writer per table set, as a scheduled load has.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.utils import AnalysisException

LOG_DDL = "table_name STRING, location STRING, version BIGINT, run_id STRING, step STRING, committed_at TIMESTAMP"
# Location of a version that exists and holds no rows (nothing is written for it).
EMPTY = ""


@dataclass(frozen=True)
class Commit:
    table_name: str
    location: str | None
    version: int
    run_id: str | None
    step: str | None


def _only_missing(error: AnalysisException) -> None:
    """A log that doesn't exist yet is empty; any other failure to read it is raised."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = {name: StructType.fromDDL(ddl) for name, ddl in schemas.items()}
        self._commits: list[Commit] | None = None

    # ------------------------------------------------------------ log

    @property
    def log_path(self) -> str:
        return f"{self.root}/commits"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_DDL).parquet(self.log_path)
        except AnalysisException as error:
            _only_missing(error)
            return self.spark.createDataFrame([], LOG_DDL)

    def commits(self) -> list[Commit]:
        """All commits, read from the log once per handle and kept current on append.

        The log holds one row per table change, so it stays small however large the
        tables grow.
        """
        if self._commits is None:
            try:
                rows = self.spark.read.schema(LOG_DDL).parquet(self.log_path) \
                    .select("table_name", "location", "version", "run_id", "step").collect()
            except AnalysisException as error:
                _only_missing(error)
                rows = []  # no log yet: nothing committed
            self._commits = [Commit(r.table_name, r.location, r.version, r.run_id, r.step) for r in rows]
        return self._commits

    def head(self, name: str) -> Commit | None:
        mine = [c for c in self.commits() if c.table_name == name]
        return max(mine, key=lambda c: c.version) if mine else None

    def done_steps(self, run_id: str) -> set[str]:
        """Steps of ``run_id`` that committed a table version."""
        return {c.step for c in self.commits() if c.run_id == run_id}

    def _append_log(self, name: str, location: str | None, run_id: str | None, step: str | None) -> None:
        self._append_logs([(name, location, run_id, step)])

    def _append_logs(self, entries: list[tuple[str, str | None, str | None, str | None]]) -> None:
        """Appends commit rows for several tables in one small write."""
        commits = []
        for name, location, run_id, step in entries:
            head = self.head(name)
            commits.append(Commit(name, location, (head.version + 1) if head else 1, run_id, step))
        rows = self.spark.createDataFrame(
            [(c.table_name, c.location, c.version, c.run_id, c.step) for c in commits],
            "table_name STRING, location STRING, version BIGINT, run_id STRING, step STRING") \
            .withColumn("committed_at", F.current_timestamp())
        rows.coalesce(1).write.mode("append").parquet(self.log_path)
        self.commits().extend(commits)

    # ------------------------------------------------------------ tables

    def exists(self, name: str) -> bool:
        head = self.head(name)
        return head is not None and head.location is not None

    def read(self, name: str, extra: Sequence[StructField] = ()) -> DataFrame:
        """The current rows of ``name``. ``extra`` names columns committed beside the
        table's own; they are NULL in versions written without them."""
        schema = StructType([*self.schemas[name].fields, *extra])
        head = self.head(name)
        if head is None or head.location is None:
            raise LookupError(f"table {name} does not exist")
        if head.location == EMPTY:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(head.location)

    def commit(self, name: str, df: DataFrame, run_id: str | None = None, step: str | None = None,
               extra: Sequence[StructField] = ()) -> str:
        """Writes ``df`` as the next version of ``name`` and makes it current.

        Columns bind by name and are cast to the table schema. If the write fails,
        nothing is logged and the previous version stays current.
        """
        fields = [*self.schemas[name].fields, *extra]
        shaped = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
        location = f"{self.root}/tables/{name}/v-{uuid.uuid4().hex}"
        shaped.write.mode("errorifexists").parquet(location)
        self._append_log(name, location, run_id, step)
        return location

    def record(self, name: str, location: str, run_id: str | None = None, step: str | None = None) -> None:
        """Makes data already written at ``location`` the current version of ``name``."""
        self._append_log(name, location, run_id, step)

    def step_locations(self, name: str) -> dict[str, str]:
        """For data appended step by step (one commit per stream batch): the location of
        the latest commit of each step of ``name``."""
        latest: dict[str, Commit] = {}
        for c in self.commits():
            if c.table_name == name and c.location is not None:
                if c.step not in latest or c.version > latest[c.step].version:
                    latest[c.step] = c
        return {step: c.location for step, c in latest.items()}

    def adopt(self, name: str, location: str, step: str | None = None) -> bool:
        """Makes existing Parquet data at ``location`` the current version of ``name``
        without copying it; returns whether there was any. Versions are never written in
        place, so the data is only read from there."""
        try:
            self.spark.read.schema(self.schemas[name]).parquet(location)
        except AnalysisException as error:
            _only_missing(error)
            return False
        self._append_log(name, location, None, step or f"adopt:{name}")
        return True

    def create_empty(self, name: str, run_id: str | None = None, step: str | None = None) -> None:
        self.create_empty_tables([name], run_id, step)

    def create_empty_tables(self, names, run_id: str | None = None, step: str | None = None) -> None:
        """Makes each of ``names`` a new, empty table (dropping what it held), in one commit
        write; an empty version needs no data files."""
        self._append_logs([(name, EMPTY, run_id, step or f"create:{name}") for name in names])

    def register_views(self, prefix: str) -> list[str]:
        """Makes the current version of every existing table queryable from SQL as the
        temporary view ``<prefix>_<name>``; returns the view names."""
        views = []
        for name in self.schemas:
            if self.exists(name):
                self.read(name).createOrReplaceTempView(f"{prefix}_{name}")
                views.append(f"{prefix}_{name}")
        return views

    def drop(self, name: str) -> bool:
        """Removes ``name`` from the current tables; returns whether it existed.

        Old versions are never shown again: a later create starts a new version in a
        new folder.
        """
        existed = self.exists(name)
        if existed:
            self._append_log(name, None, None, "drop")
        return existed

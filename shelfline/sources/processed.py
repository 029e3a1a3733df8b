"""The processed zone: cleaned datasets as gzip CSV with a header.

The dialect is chosen so that a write followed by a read gives the same rows back:
NULL is written as the ``\\0`` marker, the empty string as ``""``, quotes are
doubled, white space is never trimmed and quoted line breaks are read back whole.
Output is written as many part files; one gzip file cannot be split on read, so the
writer never coalesces to one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.sources.versioned import VersionedTables

NULL_MARKER = "\0"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**_COMMON, "compression": "gzip"}
READ_OPTIONS = {**_COMMON, "multiLine": "true", "inferSchema": "false"}


def write_processed(df: DataFrame, path: str) -> None:
    """Writes ``df`` as gzip CSV into the new folder ``path``."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_processed(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """Reads a processed dataset back with its cleaned schema.

    Fields are read as text named by the header and bound to the schema by name, so
    a file written in another column order still lands in the right columns. Text
    that does not parse in a typed column fails the read instead of becoming NULL.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if isinstance(path, list) and not path:
        return spark.createDataFrame([], schema)
    text = spark.read.options(**READ_OPTIONS).csv(path)
    if not text.columns:
        return spark.createDataFrame([], schema)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    return text.select([strict_cast(F.col(f.name), f.dataType.simpleString()).alias(f.name)
                        for f in schema.fields])


def strict_cast(c: Column, type_name: str) -> Column:
    """Casts text to ``type_name``; text that does not parse raises an error."""
    if type_name == "string":
        return c
    typed = c.try_cast(type_name)
    bad = F.raise_error(F.concat(F.lit(f"value does not parse as {type_name}: "), c))
    return F.when(c.isNull(), F.lit(None).cast(type_name)) \
        .when(typed.isNull(), bad.cast(type_name)).otherwise(typed)


class ProcessedZone:
    """The processed zone: one folder of gzip CSV per dataset version.

    Writing a dataset puts it in a new folder and then commits that folder as the
    dataset's current version, so a later write replaces what readers see without
    deleting anything, and a write that stops half-way is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = VersionedTables(spark, self.root, {})

    def write(self, name: str, df: DataFrame, run_id: str | None = None, step: str | None = None) -> str:
        location = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        write_processed(df, location)
        self.log.record(name, location, run_id, step or f"write:{name}")
        return location

    def location(self, name: str) -> str | None:
        head = self.log.head(name)
        return head.location if head else None

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        location = self.location(name)
        if location is None:
            raise LookupError(f"no processed {name}")
        return read_processed(self.spark, location, schema)

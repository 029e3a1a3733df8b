"""The three datasets of the book-ratings lake, declared once.

A dataset is described by the header it is delivered with, the column name each
header field binds to, the schema of its cleaned rows and its upsert key. Everything
else (readers, sinks, staging and warehouse tables, upserts) is generic and reads
these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Dataset:
    name: str
    # Delivered header names, in their usual file order, and the raw column each binds to.
    header: tuple[str, ...]
    raw_columns: tuple[str, ...]
    # Schema of cleaned rows, as written to the processed zone and stored in tables.
    cleaned_ddl: str
    # Upsert key in cleaned column names.
    key: tuple[str, ...]
    # Dataset whose keys the cleaned rows must reference, if any.
    parent: str | None = None

    @property
    def cleaned_schema(self) -> StructType:
        return StructType.fromDDL(self.cleaned_ddl)

    @property
    def cleaned_columns(self) -> list[str]:
        return self.cleaned_schema.fieldNames()

    def binding(self) -> dict[str, str]:
        """Lower-cased header name -> raw column name."""
        return {h.lower(): c for h, c in zip(self.header, self.raw_columns)}


# Delivered headers and the snake_case names they bind to.
BOOKS = Dataset(
    name="books",
    header=("ISBN", "Book-Title", "Book-Author", "Year-Of-Publication", "Publisher",
            "Image-URL-S", "Image-URL-M", "Image-URL-L"),
    raw_columns=("isbn", "title", "author", "pub_year", "publisher",
                 "image_url_s", "image_url_m", "image_url_l"),
    cleaned_ddl=("isbn STRING, title STRING, author STRING, pub_year INT, publisher STRING, "
                 "image_url_s STRING, image_url_m STRING, image_url_l STRING"),
    key=("isbn",),
)
USERS = Dataset(
    name="users",
    header=("User-ID", "Location", "Age"),
    raw_columns=("user_id", "location", "age"),
    cleaned_ddl="user_id INT, age INT, city STRING, state STRING, country STRING",
    key=("user_id",),
)
RATINGS = Dataset(
    name="ratings",
    header=("User-ID", "ISBN", "Book-Rating"),
    raw_columns=("user_id", "isbn", "rating"),
    cleaned_ddl="isbn STRING, user_id INT, rating INT",
    key=("user_id",),
    parent="books",
)

DATASETS: dict[str, Dataset] = {d.name: d for d in (BOOKS, USERS, RATINGS)}
# Books are cleaned before ratings, which reference them.
RUN_ORDER = ("books", "users", "ratings")

# Warehouse tables widen user ids to BIGINT; otherwise they hold the cleaned columns.
WAREHOUSE_DDL = {
    "books": BOOKS.cleaned_ddl,
    "users": "user_id BIGINT, age INT, city STRING, state STRING, country STRING",
    "ratings": "user_id BIGINT, isbn STRING, rating INT",
}


@dataclass(frozen=True)
class FileSpec:
    """One accepted delivery name of a dataset, as registered."""

    file_name: str
    dataset: str
    sep: str
    header: tuple[str, ...]
    key_columns: tuple[str, ...]
    parent: str | None


# A registry is configuration: one row per accepted delivery name. Anything larger
# than this is not a registry and is refused rather than pulled to the driver.
MAX_REGISTRY_ROWS = 10_000


def load_registry(specs: DataFrame) -> list[FileSpec]:
    """Reads the dataset registry (file_name, dataset, sep, header, key_columns, parent)."""
    rows = specs.select("file_name", "dataset", "sep", "header", "key_columns", "parent") \
        .limit(MAX_REGISTRY_ROWS + 1).collect()
    if len(rows) > MAX_REGISTRY_ROWS:
        raise ValueError(f"dataset registry holds more than {MAX_REGISTRY_ROWS} rows")
    return [FileSpec(r.file_name, r.dataset, r.sep, tuple(r.header or ()),
                     tuple(r.key_columns or ()), r.parent) for r in rows]


def registry_frame(spark: SparkSession, registry: list[FileSpec]) -> DataFrame:
    """The registry as a small DataFrame, for joins against file listings."""
    schema = "file_name STRING, dataset STRING, sep STRING, header ARRAY<STRING>"
    return spark.createDataFrame(
        [(s.file_name, s.dataset, s.sep, list(s.header)) for s in registry], schema)


def header_matches(header: F.Column, expected: tuple[str, ...]) -> F.Column:
    """True when ``header`` is, ignoring case, an ordering of ``expected``."""
    want = sorted(h.lower() for h in expected)
    got = F.array_sort(F.transform(header, lambda h: F.lower(h)))
    return F.coalesce(got == F.array(*[F.lit(w) for w in want]), F.lit(False))

"""A lake snapshot: the delivered rows, the warehouse and the registry, as tables.

Delivered rows (``book_rows``, ``user_rows``, ``rating_rows``) are what a header
scan of the delivered files returns, with ``src_file`` and ``landed_at`` naming the
delivery. ``wh_*`` hold the warehouse before this period's loads. Jobs take a
snapshot and derive everything else from it with Spark.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.skew import hot_keys
from shelfline.plans import cleaning
from shelfline.sources.tables import read_table, table_path

DELIVERY = ("src_file", "landed_at")


class Snapshot:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._hot: dict[tuple[str, str], list] = {}

    def hot(self, table: str, key: str) -> list:
        """Values of ``key`` holding a large share of ``table``'s rows (counted once)."""
        if (table, key) not in self._hot:
            self._hot[(table, key)] = hot_keys(self.table(table), key)
        return self._hot[(table, key)]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def kept_books(self, carry: Sequence[str] = ()) -> DataFrame:
        return cleaning.clean_books(self.table("book_rows"), carry)

    def cleaned_users(self, carry: Sequence[str] = ()) -> DataFrame:
        return cleaning.clean_users(self.table("user_rows"), carry)

    def kept_ratings(self, carry: Sequence[str] = ()) -> DataFrame:
        return cleaning.clean_ratings(self.table("rating_rows"), self.kept_books(), carry,
                                      self.hot("rating_rows", "isbn"))

    def hot_rater_ids(self) -> list[int]:
        """Rater ids holding a large share of the delivered ratings, as integers."""
        ids = []
        for v in self.hot("rating_rows", "user_id"):
            text = v.strip()
            if re.fullmatch(r"[+-]?[0-9]+", text) and -2 ** 31 <= int(text) < 2 ** 31:
                ids.append(int(text))
        return ids

"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int,
                    id_col: str = "doc_id", text_col: str = "text", by_class: bool = False) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, picked by a hash of the id.

    With ``by_class``, up to half of them have a label above 0 and up to half don't, so that a rare
    class is represented.

    Rows whose id or label is null are never picked."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()) \
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    classes = [known.where("label > 0"), known.where("label <= 0")] if by_class else [known]
    chosen = reduce(DataFrame.unionByName, [
        own.orderBy(F.xxhash64("_id"), "_id", "label").limit(rows // len(classes)) for own in classes])
    return docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")) \
        .select(F.col(text_col).alias("text"), "label")

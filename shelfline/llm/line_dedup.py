"""Fuzzy removal of repeated lines.

Lines are normalised and keyed by some of their word groups. Lines under one key whose
sketches don't rule it out are compared by edit distance. Where many lines share a key, neighbours
are compared first, then all pairs that this hasn't brought into one group.
Of each connected group of lines one occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.groups import block_pairs, connected_groups, saved
from shelfline.llm.line_sketches import KEY_BITS, line_sketches, may_be_similar

LEAST = 0.8
# Under a key, every line is compared with so many that follow it; the rest of a crowd comes later.
NEIGHBOURS = 32
BLOCK_ROWS = 4096
# Lines and pairs handled at once by a task.
BATCH_CHARS, BATCH_PAIRS = 1 << 21, 1 << 18
SIZE_BITS = 64 - KEY_BITS
# Bits of the filter for lines whose text is needed. Past its size it lets more lines through, but stops none that is needed.
FILTER_BITS = 1 << 24
# Longer lines are compared word by word first, and those over LONG only so.
SPELLED, LONG = 300, 5_000
KEYED = "at long, line_id long, low long, high long"


def normalised(line: Column) -> Column:
    """Lower case, with single spaces; the pattern only runs on lines that need it."""
    uneven = reduce(or_, [line.contains(c) for c in ("  ", "\t", "\r", "\f", "\v")])
    return F.lower(F.trim(F.when(uneven, F.regexp_replace(line, r"\s+", " ")).otherwise(line)))


def word_symbols(line: Column) -> Column:
    """``line`` with one character for each word, so that edits of words can be counted; a few words look alike."""
    return F.array_join(F.transform(F.split(line, " "), lambda w: F.char(F.pmod(F.xxhash64(w), F.lit(126)) + 1)), "")


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, line_no, line) of every line that isn't blank."""
    return docs.where(F.col(id_col).isNotNull()) \
        .select(F.col(id_col).cast("long").alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "raw")) \
        .select("doc", "line_no", normalised(F.col("raw")).alias("line")).where(F.col("line") != "")


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """KEYED rows of lines (line_id, line), of each different line once: a key with the line's length, and its sketch."""
    seen = set()
    for batch in batches:
        new = [i for i, x in enumerate(batch["line_id"].to_pylist()) if x not in seen and not seen.add(x)]
        batch = batch.take(pa.array(new, pa.int64()))
        ends = np.cumsum(pc.binary_length(batch["line"]).to_numpy(zero_copy_only=False)) // BATCH_CHARS
        for part in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends)) + 1):
            if len(part):
                own = batch.slice(part[0], len(part))
                line, keys, sizes, sketches = line_sketches(own["line"])
                at = keys << np.uint64(SIZE_BITS) | np.minimum(sizes, 2**SIZE_BITS - 1).astype(np.uint64)[line]
                yield pa.record_batch([at.view(np.int64), own["line_id"].to_numpy()[line], *sketches[line].view(np.int64).T.copy()],
                                      names=["at", "line_id", "low", "high"])


def _may_be_similar(rows: pd.DataFrame, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    sizes = rows["at"].to_numpy() & (2**SIZE_BITS - 1)
    return may_be_similar(sizes, rows[["low", "high"]].to_numpy().view(np.uint64), a, b, least)


def _neighbours(least: float):
    """Pairs (at null) of lines near each other under a key, and KEYED rows of those with lines further off."""
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for rows in batches:
            old = 0 if before is None else len(before)
            rows = rows if before is None else pd.concat([before, rows], ignore_index=True)
            # Copies of a line stand side by side.
            copy = (rows[["at", "line_id"]] == rows[["at", "line_id"]].shift()).all(axis=1).to_numpy()
            rows = rows[~copy].reset_index(drop=True)
            key = rows["at"].to_numpy().view(np.uint64) >> np.uint64(SIZE_BITS)
            a, b = [], []
            for step in range(1, NEIGHBOURS + 1):
                same = np.flatnonzero(key[step:] == key[:-step])
                same = same[same + step >= old]
                if not len(same):
                    break
                a.append(same)
                b.append(same + step)
            if a:
                a, b = np.concatenate(a), np.concatenate(b)
                may = _may_be_similar(rows, a, b, least)
                ids = rows["line_id"].to_numpy()
                x, y = ids[a[may]], ids[b[may]]
                yield pd.DataFrame({"at": pd.array([None] * len(x), "Int64"), "line_id": np.minimum(x, y), "low": np.maximum(x, y), "high": 0})
            far = np.flatnonzero(key[NEIGHBOURS + 1:] == key[:-NEIGHBOURS - 1])
            far = far[far + NEIGHBOURS + 1 >= old]
            yield rows.iloc[np.union1d(far, far + NEIGHBOURS + 1)].astype({"at": "Int64"})
            before = rows.iloc[-NEIGHBOURS - 1:]
    return pairs


def _apart(least: float):
    """Pairs of lines of a block, or of two, that aren't in one group yet."""
    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("own_block", ignore_index=True)
        cut = int((rows["own_block"] == rows["block_a"]).sum())
        alone = rows["block_a"].iat[0] == rows["block_b"].iat[0]
        sizes, groups, ids = rows["at"].to_numpy() & (2**SIZE_BITS - 1), rows["component"].to_numpy(), rows["line_id"].to_numpy()
        found = [np.empty((0, 2), np.int64)]
        step = max(1, BATCH_PAIRS // len(rows))
        for at in range(0, cut, step):
            own = np.arange(at, min(at + step, cut))
            others = np.arange(at, len(rows)) if alone else np.arange(cut, len(rows))
            a, b = np.nonzero((groups[own][:, None] != groups[others]) & (sizes[own][:, None] * least <= sizes[others] + 1e-9))
            a, b = own[a], others[b]
            a, b = (a[a < b], b[a < b])
            may = _may_be_similar(rows, a, b, least)
            found.append(np.sort(np.stack([ids[a[may]], ids[b[may]]], axis=1), axis=1))
        found = np.concatenate(found)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})
    return pairs


def _similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The (a, b) of ``pairs`` whose lines have an edit similarity of ``least``.

    Lines of over ``SPELLED`` characters that differ in more than half of their words are ruled out before."""
    a, b = (texts.select(F.col("line_id").alias(i), F.col("line").alias(f"line_{i}"), F.col("words").alias(f"words_{i}")) for i in "ab")
    length = F.greatest(F.length("line_a"), F.length("line_b"))
    words = F.greatest(F.length("words_a"), F.length("words_b"))
    share = F.when(length > LONG, 1 - least).otherwise(0.5)
    with_text = pairs.join(a, "a").join(b, "b").withColumn("most", F.floor(words * share + 1e-9).cast("int")) \
        .where((length <= SPELLED) | F.expr("levenshtein(words_a, words_b, most) >= 0")) \
        .select("a", "b", *[F.when(length <= LONG, F.col(f"line_{i}")).alias(f"line_{i}") for i in "ab"])
    # Few rows and much work for each: written in many parts, so that many tasks share them.
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Most similar lines differ little, which a narrow search finds out much sooner.
    return saved(with_text.repartition(parts), "line-pairs") \
        .withColumn("most", F.floor(length * (1 - least) + 1e-9).cast("int")) \
        .where(F.expr("line_a is null or levenshtein(line_a, line_b, most div 8) >= 0 "
                       "or levenshtein(line_a, line_b, most div 3) >= 0 or levenshtein(line_a, line_b, most) >= 0")) \
        .select("a", "b")


def _texts(pairs: DataFrame, distinct: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(line_id, line, words) of the lines in ``pairs``, each read from its first occurrence."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    places = saved(distinct.join(needed, "line_id").select("line_id", "first.doc", "first.line_no"), "line-places")

    def bit(doc: str, line_no: str) -> Column:
        return F.pmod(F.xxhash64(F.col(doc).cast("long"), F.col(line_no)), F.lit(FILTER_BITS)).cast("int")

    # Texts are large and few are needed: most others are stopped before they are sent to other tasks.
    bits = places.select(bit("doc", "line_no").alias("bit")) \
        .groupBy(F.shiftright("bit", 6).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, bit & 63)")).alias("set"))
    lines = _lines(docs, id_col, text_col).withColumn("bit", bit("doc", "line_no"))
    passed = lines.join(F.broadcast(bits), F.shiftright("bit", 6) == F.col("slot")) \
        .where(F.getbit("set", F.col("bit").bitwiseAND(63)) == 1).select("doc", "line_no", "line")
    found = passed.join(places, ["doc", "line_no"]).select("line_id", "line", word_symbols(F.col("line")).alias("words"))
    # A line is taken from one place, so it comes up twice only if its document does.
    repeated = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").limit(1).count()
    return saved(found.dropDuplicates(["line_id"]) if repeated else found, "line-texts")


def line_groups(distinct: DataFrame, docs: DataFrame, id_col: str, text_col: str, least: float) -> DataFrame:
    """(node, component): connected groups of the similar lines among ``distinct`` (line_id, first).

    All lines that share a key are compared, unless their sketches rule it out or other links already
    connect them. So variants of a template, which share keys by the thousand, cost few comparisons.
    """
    lines = _lines(docs, id_col, text_col).select(F.xxhash64("line").alias("line_id"), "line")
    key = F.shiftrightunsigned("at", SIZE_BITS)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = saved(lines.mapInArrow(_keyed, KEYED).repartition(parts, key).sortWithinPartitions(key, "at", "line_id")
                .mapInPandas(_neighbours(least), KEYED), "line-keys")

    def linked(pairs: DataFrame) -> DataFrame:
        return _similar(pairs, _texts(pairs, distinct, docs, id_col, text_col), least)

    near = saved(met.where("at is null").select(F.col("line_id").alias("a"), F.col("low").alias("b")).distinct(), "line-pairs")
    # One pair for each line connects most groups. Others are only compared if they could still connect two.
    groups = saved(connected_groups(linked(saved(near.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "line-pairs"))), "line-groups")
    a, b = (groups.select(F.col("node").alias(i), F.col("component").alias(f"group_{i}")) for i in "ab")
    rest = near.join(a, "a", "left").join(b, "b", "left") \
        .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    crowds = met.where("at is not null").dropDuplicates(["at", "line_id"]).withColumn("key", key)
    placed = saved(crowds.join(groups, F.col("line_id") == F.col("node"), "left")
                   .select("key", "at", "line_id", "low", "high", F.coalesce("component", "line_id").alias("component")), "line-keys")
    # Crowds that are one group by now have nothing left to compare.
    several = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("key")
    apart = block_pairs(saved(placed.join(several, "key"), "line-keys"), ["key"], F.col("line_id"), BLOCK_ROWS) \
        .groupBy("key", "block_a", "block_b").applyInPandas(_apart(least), "a long, b long")
    more = linked(saved(rest.unionByName(apart).distinct(), "line-pairs"))
    return connected_groups(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST) -> DataFrame:
    """(doc, line_no): every line that repeats an earlier one, exactly or nearly.

    Lines are compared in lower case with white space collapsed. Two lines are linked when
    at most ``1 - least`` of the longer one's characters would have to change; of two lines of over
    5,000 characters, when as many of its words would. Not all pairs are compared: see
    :func:`line_groups`. Of each connected group the occurrence with the
    smallest document id, then line number, isn't returned. Blank lines never are.

    Equal lines are known by a 64-bit hash; a billion different lines hold one false pair
    with a chance of about 3 percent.
    """
    occurrences = saved(_lines(docs, id_col, text_col).select("doc", "line_no", F.xxhash64("line").alias("line_id")), "lines")
    distinct = saved(occurrences.groupBy("line_id").agg(F.min(F.struct("doc", "line_no")).alias("first"), F.count(F.lit(1)).alias("n")), "lines")
    groups = line_groups(distinct, docs, id_col, text_col, least)
    placed = distinct.select("line_id", "first", "n").join(groups, F.col("line_id") == F.col("node"), "left")
    alone = placed.where(F.col("component").isNull() & (F.col("n") > 1)).select("line_id", "first")
    tied = placed.where(F.col("component").isNotNull())
    firsts = tied.groupBy("component").agg(F.min("first").alias("earliest"))
    kept = saved(tied.join(firsts, "component").select("line_id", F.col("earliest").alias("first"))
                 .unionByName(alone), "lines")
    return occurrences.join(kept, "line_id") \
        .where((F.col("doc") != F.col("first.doc")) | (F.col("line_no") != F.col("first.line_no"))) \
        .select("doc", "line_no")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least: float = LEAST) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds; every row and column stays.

    A document made of repeats only keeps an empty text; null texts stay null. Rows without
    an id are left as they are and don't count as earlier. Repeated rows are one document
    and stay alike. An empty table gives an empty result.
    """
    gone = repeated_lines(docs, id_col, text_col, least) \
        .groupBy("doc").agg(F.collect_set("line_no").alias("_gone")).withColumnRenamed("doc", "_doc")
    lines = F.split(text_col, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)) \
        .otherwise(F.array_join(F.transform(left, lambda i: lines[i]), "\n"))
    return docs.join(gone, F.col(id_col) == F.col("_doc"), "left").withColumn(text_col, text).select(*docs.columns)

"""Near-copies of documents by SimHash: word shingles, bit-sliced distances, connected groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.fingerprints import BITS, meeting_keys
from shelfline.llm.groups import block_pairs, connected_groups, link, saved

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEED = 42
PER_KEY = 2048
BLOCK_ROWS = 8192
FULL = np.uint64(2**64 - 1)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased and words are what ASCII white space separates. Repeated shingles
    count each time; a text with fewer words than a shingle is one shingle; one without
    words has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(line)]
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 1 << 15):
        part = slice(at, at + (1 << 15))
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED)
                           for a, b in zip(starts[part].tolist(), ends[part].tolist())], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Fingerprints stored vertically: row b holds bit b of 64 fingerprints per word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int,
                rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of uint64 fingerprints that differ in at most ``radius`` bits.

    One word operation moves 64 distances on by one bit plane. The distances are carry-save
    counters, one word per binary digit, that start so high that they overflow just when the
    radius is exceeded. Words whose 64 distances have all overflowed are abandoned."""
    planes, digits = bit_planes(right), max(1, radius.bit_length())
    start = (1 << digits) - 1 - radius
    padding = np.zeros(planes.shape[1], np.uint64)
    if len(right) % 64:
        padding[-1] = FULL << np.uint64(len(right) % 64)
    for at in range(0, len(left), rows):
        own = left[at:at + rows]
        flip = np.where(own[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1), FULL, np.uint64(0))
        shape = (len(own), planes.shape[1])
        row, word = (x.ravel() for x in np.indices(shape))
        over = np.broadcast_to(padding, shape).ravel().copy()
        counts = [np.full(len(over), FULL if start >> d & 1 else 0, np.uint64) for d in range(digits)]
        whole = True
        for b in range(BITS):
            carry = (planes[b] ^ flip[:, b, None]).ravel() if whole else planes[b][word] ^ flip[row, b]
            for count in counts:
                both = count & carry
                count ^= carry
                carry = both
            over |= carry
            if b >= 15 and b % 8 == 7:
                live = np.flatnonzero(over != FULL)
                if len(live) < 0.7 * len(over):
                    row, word, over, whole = row[live], word[live], over[live], False
                    counts = [c[live] for c in counts]
        if len(over):
            near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            found, lane = np.nonzero(near)
            yield at + row[found], 64 * word[found] + lane


def _links(radius: int):
    def within(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["own_block", "first_id"])
        prints, ids = group["print"].to_numpy().view(np.uint64), group["first_id"].to_numpy()
        # A group of two blocks compares one with the other; a block alone with itself.
        cut = int((group["own_block"] == group["block_a"]).sum())
        alone = cut == len(group) and group["block_a"].iat[0] == group["block_b"].iat[0]
        root = np.arange(len(group))
        for i, j in close_pairs(prints[:cut], prints if alone else prints[cut:], radius):
            link(root, i, j if alone else j + cut)
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": ids[tied], "b": ids[root[tied]]})
    return within


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 5, radius: int = 3) -> DataFrame:
    """(``id_col``, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own included.

    Equal fingerprints are merged before any comparison, so exact copies cost one row.
    Distinct fingerprints meet under keys that no close pair can miss; crowded keys are cut
    into pairs of blocks. A task returns one link per fingerprint to the smallest of its
    group, never all pairs.

    Null and blank texts have fingerprint zero and are linked like any other; a null id is
    dropped, since nothing could name it; repeated rows come back as often as they came;
    an empty table gives an empty result. Other columns aren't read.
    """
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    found = saved(docs.where(F.col(id_col).isNotNull())
                  .select(F.col(id_col).cast("long").alias("id"), prints(F.col(text_col)).alias("print")), "prints")
    distinct = saved(found.groupBy("print").agg(F.min("id").alias("first_id")), "prints")
    near = block_pairs(
        distinct.withColumn("at", F.explode(meeting_keys(F.col("print"), radius, distinct.count(), PER_KEY)))
        .select("print", "first_id", "at.part", "at.key"), ["part", "key"], F.col("print"), BLOCK_ROWS)
    links = near.groupBy("part", "key", "block_a", "block_b").applyInPandas(_links(radius), "a long, b long")
    groups = connected_groups(links)
    named = saved(distinct.join(groups, distinct["first_id"] == groups["node"], "left")
                  .select("print", F.coalesce("component", "first_id").alias("component_id")), "prints")
    return found.join(named, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 5, radius: int = 3) -> DataFrame:
    """The documents without near-copies: of each group the one with the smallest id stays.

    Rows without an id can't be compared and stay."""
    groups = simhash_groups(docs, id_col, text_col, shingle_words, radius)
    extra = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_extra"))
    return docs.join(extra, F.col(id_col) == F.col("_extra"), "left_anti")

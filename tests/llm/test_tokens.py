"""Tokenising and packing, against the public tokenizer libraries."""

import base64
import hashlib
import os
import zlib

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfline.llm import byte_bpe, jobs, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up to meet every branch of the pattern.
PARTS = ["'", "'s", "'re", "'ve", "'ll", " ", "  ", "\n", "\t", "a", "st", "B", "12", "½", "!", "…", "é", "　", "日本",
         "😀", "́", "\x1c", "\0", " ", "<|endoftext|>"]


def public_encoding():
    with open(byte_bpe.rank_file(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


PUBLIC, OWN = public_encoding(), byte_bpe.vocabulary_of(byte_bpe.rank_file())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), min_size=1, max_size=4))
def test_encoding_equals_the_public_library(texts):
    for text, ids in zip(texts, OWN.encode(texts)):
        assert ids.tolist() == PUBLIC.encode_ordinary(text)
        assert OWN.decode(ids) == text.encode()


def test_character_classes_equal_the_public_library():
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((byte_bpe.LETTER, r"\p{L}"), (byte_bpe.NUMBER, r"\p{N}"), (byte_bpe.INNER, r"\s")):
        single = tiktoken.Encoding("x", pat_str=pattern, special_tokens={},
                                   mergeable_ranks={bytes([i]): i for i in range(256)})
        found = bytes(single.encode_ordinary(every)).decode()
        assert found == "".join(c for c in every if byte_bpe.code_classes()[ord(c)] == kind)


def test_digests_of_whole_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = jobs.byte_tokens_job(spark, small).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = PUBLIC.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_offsets_trace_tokens_to_bytes(spark):
    docs = spark.createDataFrame([(1, "Über 12 'tis", 0), (None, None, 0), (2, "", 0)], "doc_id long, text string, ids int")
    rows = {r["doc_id"]: r for r in byte_bpe.encode_texts(docs).collect()}
    data, row = "Über 12 'tis".encode(), rows[1]
    ends = [*row["offsets"][1:], len(data)]
    assert [OWN.decode(np.array([i])) for i in row["ids"]] == [data[a:b] for a, b in zip(row["offsets"], ends)]
    assert rows[None]["ids"] == rows[2]["ids"] == []


def check_packing(rows, texts, capacity):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
    assert pieces.keys() == texts.keys()
    for doc, own in pieces.items():
        ids = np.array(tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [1], "<u4")
        own.sort(key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (i, at, len(ids[at:at + capacity]), zlib.crc32(ids[at:at + capacity].tobytes()))
            for i, at in enumerate(range(0, len(ids), capacity))]
    filled = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= capacity
    return len(filled), -(-sum(filled.values()) // capacity)


def test_documents_are_packed_whole_and_tightly(spark, small):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    used, least = check_packing(jobs.packing_job(spark, small).collect(), texts, 4096)
    assert used <= least + 1


def test_packing_of_odd_rows(spark):
    texts = {1: None, 2: "", 3: "a\tb  c\x1cd e " * 9, 4: "<|endoftext|> x<|ENDOFTEXT|>", 5: "ΑΣ İ é ' 's don't 12"}
    docs = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, length int")
    check_packing(packing.pack_documents(docs, capacity=16).collect(), texts, 16)
    assert packing.pack_documents(docs.limit(0), capacity=16).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=120))
def test_best_two_fit_places_every_piece_once(lengths):
    sequence, offset = packing.best_two_fit(np.array(lengths), 50)
    for number in range(sequence.max() + 1):
        own = sorted((int(offset[i]), lengths[i]) for i in np.flatnonzero(sequence == number))
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert 0 < sum(n for _, n in own) <= 50

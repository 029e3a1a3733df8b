"""Near-copies of documents, lines and vectors, against brute force."""

import numpy as np
import pyarrow as pa
import xxhash

from shelfline.llm import line_dedup, simhash_dedup, vector_dedup
from shelfline.llm.groups import connected_groups
from shelfline.llm.line_sketches import line_sketches, may_be_similar


def components(n, linked):
    root = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def edit_distance(a, b):
    row = np.arange(len(b) + 1)
    for i, c in enumerate(a, 1):
        step = np.minimum(row[1:] + 1, row[:-1] + (np.frombuffer(b.encode("utf-32-le"), np.uint32) != ord(c)))
        row = np.minimum.accumulate(np.r_[i, step] - np.arange(len(b) + 1)) + np.arange(len(b) + 1)
    return row[-1]


def plain_fingerprint(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    parts = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts(rng, n):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words, rng.integers(1, 80))) for _ in range(n)]
    for i in range(n // 2, n):  # near and exact copies of earlier ones
        own = texts[i - n // 2].split()
        own[rng.integers(len(own))] = "other" if i % 3 else own[0]
        texts[i] = " ".join(own)
    return [*texts, None, "", " \n ", "One two", "one TWO", texts[0], "word " * 30_000]


def test_simhash_groups_match_brute_force(spark):
    texts = made_up_texts(np.random.default_rng(1), 120)
    docs = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    got = {r["doc_id"]: r for r in simhash_dedup.simhash_groups(docs, shingle_words=4, radius=4).collect()}
    prints = [plain_fingerprint(t, 4) for t in texts]
    want = components(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(got) == len(texts)
    assert [got[i + 5]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i + 5]["component_id"] for i in range(len(texts))] == [w + 5 for w in want]
    left = simhash_dedup.drop_near_copies(docs, shingle_words=4, radius=4)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({w + 5 for w in want})


def test_close_pairs_find_every_pair_within_the_radius():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**63, 500, dtype=np.uint64)
    prints[250:] = prints[:250] ^ (np.uint64(1) << rng.integers(0, 64, 250, dtype=np.uint64))
    for radius in (0, 1, 4, 7, 25):
        found = {(i, j) for a, b in simhash_dedup.close_pairs(prints, prints, radius) for i, j in zip(a, b)}
        want = np.bitwise_count(prints[:, None] ^ prints[None]) <= radius
        assert found == set(zip(*np.nonzero(want)))


def test_crowded_keys_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BLOCK_ROWS", 20)
    texts = [f"same words in every one of these texts but {i}" for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [plain_fingerprint(t, 4) for t in texts]
    want = components(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 12)
    got = simhash_dedup.simhash_groups(docs, shingle_words=4, radius=12).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == want


def test_connected_groups_of_long_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(7, i) for i in range(200, 260)] + [(259, 3), (5, 5)]
    links = spark.createDataFrame(chain + hub + hub, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_groups(links).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 3 for i in [3, 7, *range(200, 260)]}}


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(150, 16))
    x[60:120] = x[:60] + rng.normal(size=(60, 16)) * 0.05 * (np.arange(60) % 4)[:, None]
    x[120:] *= 100
    labels = [None if i % 29 == 28 else i % 2 for i in range(150)]
    rows = [(i, [float(v) for v in x[i]], labels[i], 1) for i in range(150)]
    odd = [(900, None, 0, 1), (901, [0.0] * 16, 0, 1), (902, [float("nan")] + [1.0] * 15, 0, 1),
           (903, [None] + [1.0] * 15, 0, 1), rows[3]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, n_links int")
    got = {r["vec_id"]: r for r in vector_dedup.vector_groups(vectors).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    cosine = unit @ unit.T

    def linked(a, b):
        return a != b and labels[a] is not None and labels[a] == labels[b] and cosine[a, b] >= 0.98

    want = components(150, linked)
    assert len(got) == 154
    assert [got[i]["component_id"] for i in range(150)] == want
    assert [got[i]["n_links"] for i in range(150)] == [sum(linked(i, j) for j in range(150)) for i in range(150)]
    assert all(got[i]["kept"] and got[i]["n_links"] == 0 for i in (900, 901, 902, 903))
    assert vector_dedup.vector_groups(vectors.limit(0)).count() == 0


def test_repeated_lines_leave_one_occurrence(spark):
    long = " ".join(f"word{i}" for i in range(400))
    near = long.replace("word30", "word31")
    docs = spark.createDataFrame([
        (1, f"{long}\nonly here", "a"), (2, f"  {near.upper()} \n\nonly  HERE\nsecond text", "a"), (3, long, "b"),
        (4, None, "c"), (5, "", "c"), (6, "tail\ntail\nanother tail", "d"), (None, "tail", "e"),
        (6, "tail\ntail\nanother tail", "d")], "doc_id long, text string, line string")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    rows = sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str)
    assert rows == sorted([(1, f"{long}\nonly here"), (2, "\nsecond text"), (3, ""), (4, None), (5, ""),
                           (6, "tail\nanother tail"), (6, "tail\nanother tail"), (None, "tail")], key=str)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_with_a_few_changed_words_are_repeats(spark):
    """Made-up lines of several lengths, each with a copy in which up to a tenth of the words differ."""
    rng, lines = np.random.default_rng(6), []
    for size in [5, 10, 20, 27, 40] * 8:
        words = [f"word{i}" for i in rng.integers(10000, 99999, size)]
        lines.append(" ".join(words))
        for at in rng.choice(size, max(1, size // 10), replace=False):
            words[at] = f"work{rng.integers(10000, 99999)}"
        lines.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r["doc"] for r in line_dedup.repeated_lines(docs).collect()} == set(range(1, len(lines), 2))


def test_lines_connected_by_similar_pairs_form_one_group(spark):
    """Variants of one line: anchors must not lose or add a link that comparing all pairs finds."""
    rng = np.random.default_rng(4)
    base = [f"{w}{i}" for i, w in enumerate(["tree", "stone", "river"] * 20)]
    lines = []
    for i in range(60):
        own = list(base)
        for at in rng.integers(0, len(own), i % 14):
            own[at] = f"changed{rng.integers(1000)}"
        lines.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")

    def linked(a, b):
        return edit_distance(lines[a], lines[b]) <= 0.2 * max(len(lines[a]), len(lines[b]))

    want = components(len(lines), linked)
    gone = {r["doc"] for r in line_dedup.repeated_lines(docs).collect()}
    assert gone == {i for i, r in enumerate(want) if r != i}


def test_similar_lines_are_found_whatever_changed(spark):
    """Made-up lines with a word replaced, added or dropped, or with typing errors in a third of the words."""
    rng = np.random.default_rng(8)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    vocabulary = ["".join(rng.choice(letters, rng.integers(2, 10))) for _ in range(4000)]
    lines = []
    for i in range(320):
        size = [6, 8, 12, 13, 20, 27, 47, 90][i % 8]
        words = [str(w) for w in rng.choice(vocabulary, size)]
        other, at, kind = list(words), rng.integers(size), i // 8 % 4
        if kind == 0:
            other[at] = words[at][::-1]
        elif kind == 1:
            other.insert(at, "new")
        elif kind == 2:
            other.remove(min(words, key=len))
        else:
            for j in rng.choice(size, size // 3, replace=False):
                other[j] = other[j][:-1] + str(rng.choice(letters))
        lines += [" ".join(words), " ".join(other)]
    near = {i + 1 for i in range(0, len(lines), 2)
            if edit_distance(lines[i], lines[i + 1]) <= 0.2 * max(len(lines[i]), len(lines[i + 1]))}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    gone = {r["doc"] for r in line_dedup.repeated_lines(docs).collect()}
    assert len(near) > 300 and gone <= near | {i + 1 for i in range(0, len(lines), 2) if lines[i] == lines[i + 1]}
    assert len(gone & near) >= 0.95 * len(near)


def test_unlike_lines_of_one_template_make_few_pairs(spark, monkeypatch):
    rng = np.random.default_rng(9)
    names = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 11)) for _ in range(2000)]
    counts, compare = [], line_dedup._similar
    monkeypatch.setattr(line_dedup, "_similar", lambda pairs, *rest: counts.append(pairs.count()) or compare(pairs, *rest))
    docs = spark.createDataFrame([(i, f"posted by {n}") for i, n in enumerate(names)], "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).count() == 0
    assert counts[0] < 40_000


def test_very_long_lines_are_compared_word_by_word(spark):
    words = [f"item{i * i}" for i in range(3000)]
    changed = ["other" if i % 10 == 0 else w for i, w in enumerate(words)]
    unlike = ["other" if i % 3 == 0 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([words, changed, unlike])], "doc_id long, text string")
    assert [r["doc"] for r in line_dedup.repeated_lines(docs).collect()] == [1]


def test_similar_lines_are_found_in_crowds(spark):
    """Made-up lines of ten phrases: each of their word groups is in many lines, few of which are similar."""
    rng = np.random.default_rng(11)
    phrases = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) + f" {i}{i} item" for i in range(10)]
    rows = rng.integers(0, 10, (1200, 8))
    copies = rows[:60].copy()
    copies[:, 4] = (copies[:, 4] + 1) % 10
    lines = [" ".join(phrases[p] for p in row) for row in np.concatenate([rows, copies])]
    near = {1200 + i for i in range(60) if edit_distance(lines[i], lines[1200 + i]) <= 0.2 * max(len(lines[i]), len(lines[1200 + i]))}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert len(near) == 60 and near <= {r["doc"] for r in line_dedup.repeated_lines(docs).collect()}


def test_sketches_rule_out_no_similar_short_lines():
    rng = np.random.default_rng(12)
    lines = ["".join(rng.choice(list("abcdeé"), rng.integers(1, 12))) for _ in range(150)]
    _, _, sizes, sketches = line_sketches(pa.array(lines))
    assert sizes.tolist() == [len(line) for line in lines]
    a, b = np.triu_indices(len(lines), 1)
    may = may_be_similar(sizes, sketches, a, b, 0.8)
    similar = np.array([edit_distance(lines[i], lines[j]) <= 0.2 * max(len(lines[i]), len(lines[j])) for i, j in zip(a, b)])
    assert similar.any() and may[similar].all() and not may.all()

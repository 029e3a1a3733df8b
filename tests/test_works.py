"""Works and their ratings, against plain Python."""

import re
from collections import defaultdict

import pytest

from shelfline.plans import works
from shelfline.plans.snapshot import Snapshot
from tests.conftest import data_dir


def form(isbn):
    bare = re.sub(r"[\s-]", "", isbn, flags=re.A).upper()
    return bare.rjust(10, "0")


def plain_works(books):
    """Least ISBN of each ISBN's work, by merging groups until none share a key."""
    keys = defaultdict(set)
    for isbn, title, author in books:
        title, author = (" ".join((t or "").lower().split()) for t in (title, author))
        keys[form(isbn)].add(isbn)
        if title and author:
            keys[title, author].add(isbn)
    work = {isbn: isbn for isbn, _, _ in books}
    changed = True
    while changed:
        changed = False
        for group in keys.values():
            least = min(work[i] for i in group)
            for isbn in group:
                changed |= work[isbn] != least
                work[isbn] = least
    return work


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rated_works(spark, scale):
    snap = Snapshot(spark, data_dir(scale))
    books = [(r.isbn, r.title, r.author) for r in snap.kept_books().collect() if r.isbn is not None]
    work = plain_works(books)
    by_form, want = {form(isbn): w for isbn, w in work.items()}, {w: [0, 0, 0, 0] for w in work.values()}
    for w in work.values():
        want[w][0] += 1
    for r in snap.table("rating_rows").collect():
        own = want.get(by_form.get(form(r.isbn))) if r.isbn is not None else None
        if own:
            own[1] += 1
            if re.fullmatch(r"[+-]?\d+", (r.rating or "").strip()) and 1 <= int(r.rating) <= 10:
                own[2] += 1
                own[3] += int(r.rating)
    got = {r.work_isbn: r for r in works.rated_works_job(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys()
    for w, (isbns, ratings, explicit, score) in want.items():
        assert tuple(got[w])[1:4] == (isbns, ratings, explicit)
        assert got[w].mean_explicit == (pytest.approx(score / explicit) if explicit else None)


def test_links_chain(spark):
    books = spark.createDataFrame([
        ("3", "A  tale", "Ann"), ("2", "a TALE ", "ann"), ("000-2", "Other", "Bo"), ("9", "other", "bo"), ("8", "", "Bo"),
        ("7", None, "Bo"), ("6", "", "Bo"), (None, "other", "bo")], "isbn string, title string, author string")
    got = {r.isbn: r.work_isbn for r in works.isbn_works(books).collect()}
    assert got == {"3": "000-2", "2": "000-2", "000-2": "000-2", "9": "000-2", "8": "8", "7": "7", "6": "6"}

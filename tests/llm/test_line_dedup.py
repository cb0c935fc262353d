"""Shared lines against brute force. All texts are made up."""

from __future__ import annotations

import random
import string

import pytest

from churnlens.llm import line_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS = [None, "", "\n\n", "Menu\n a\nmenu\t\nb", "MENU", "É\nmenu", "é\nÉ ", "x\v\nX", "no \nno", "Kelvin\nkelvin", "menu", "menu"]


def key(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def expected(rows, min_documents, min_length, keep_first):
    """The kept text of each row, which is (id, text)."""
    documents = {(i, t or "") for i, t in rows}
    order = sorted(documents, key=lambda d: (d[0] is None, d[0] or 0))
    holders, first = {}, {}
    for doc in order:
        for place, line in enumerate(doc[1].split("\n")):
            holders.setdefault(key(line), set()).add(doc)
            first.setdefault(key(line), (doc, place))
    shared = {k for k, docs in holders.items() if len(docs) >= min_documents and len(k) >= min_length}
    kept = []
    for i, text in rows:
        lines = enumerate((text or "").split("\n"))
        kept.append("\n".join(x for place, x in lines if key(x) not in shared
                              or keep_first and first[key(x)] == ((i, text or ""), place)))
    return kept


@pytest.mark.parametrize("min_documents,min_length,keep_first", [(2, 1, False), (2, 1, True), (3, 2, True), (1, 0, False)])
def test_kept_lines(spark, min_documents, min_length, keep_first):
    """Among the rows are a repeated one and one without an id; other columns have the names used inside."""
    rng = random.Random(2)
    texts = TEXTS + ["\n".join(rng.choices(["menu", "Menu ", "é", "É", "foot", ""] + [str(n) for n in range(40)], k=rng.randint(1, 150)))
                     for _ in range(40)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "menu\nfoot")]
    docs = spark.createDataFrame([(i, t, 1, "h") for i, t in rows], "doc_id long, text string, keep int, text_hash string")
    bitmaps = line_dedup.keep_bitmaps(docs, min_documents, min_length, keep_first)
    found = line_dedup.with_bitmaps(docs, bitmaps)
    got = found.select("doc_id", "text", line_dedup.kept_text(found.text, found.keep).alias("kept")).collect()
    wanted = [(i, t or "", k) for (i, t), k in zip(rows, expected(rows, min_documents, min_length, keep_first), strict=True)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, wanted))


def test_bitmaps_hold_runs(spark):
    docs = spark.createDataFrame([(1, "a\nb\nmenu\nmenu\nc\nmenu"), (2, "menu")], "doc_id long, text string")
    rows = {r.doc_id: [tuple(run) for run in r.keep] for r in line_dedup.keep_bitmaps(docs, 2).collect()}
    assert rows == {1: [(0, 2), (4, 1)], 2: []}
    assert line_dedup.keep_bitmaps(docs.limit(0), 2).collect() == []

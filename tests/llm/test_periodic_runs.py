"""Periodic runs against a comparison at every lag. All texts are made up."""

from __future__ import annotations

import random

import pytest

from churnlens.llm.periodic_runs import collapse_runs, find_runs


def runs_by_brute_force(words, min_words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def stuck_words(rng, size, vocabulary):
    words = [b"%d" % rng.randrange(vocabulary) for _ in range(size)]
    at = rng.randrange(size + 1)
    period = rng.randint(1, max(1, (size - at) // 3))
    return [words[i if i < at else at + (i - at) % period] for i in range(size)]


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_all_runs_are_found(min_words):
    rng = random.Random(min_words)
    for _ in range(300):
        texts = [stuck_words(rng, rng.randint(0, 80), rng.choice([1, 2, 3, 10, 30])) for _ in range(3)]
        owner, runs = find_runs(texts, min_words)
        for i, words in enumerate(texts):
            assert [tuple(r) for r in runs[owner == i].tolist()] == runs_by_brute_force(words, min_words)


def test_collapsed_texts(spark):
    texts = [None, "", " \n", "a " * 12, "one  two\n" * 7 + "three", "x " * 11, "\xa0" * 3, "a " * 200_000]
    docs = spark.createDataFrame([(i, t, "r") for i, t in [*enumerate(texts), (3, texts[3]), (None, "b")]],
                                 "doc_id long, text string, runs string")
    rows = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()), key=repr)
    assert rows == sorted([
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [(0, 12, 1)], "a"), (3, [(0, 12, 1)], "a"), (None, [], "b"),
        (4, [(0, 14, 2)], "one two three"), (5, [], " ".join("x" * 11)), (6, [], "\xa0" * 3),
        (7, [(0, 200_000, 1)], "a")], key=repr)
    assert collapse_runs(docs.limit(0)).collect() == []

"""Whole-table queries against plain Python, row by row. All texts, addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest
import xxhash

from churnlens.llm import queries

WORDS = ["river", "Stone", "ÉTÉ", "zed@example.org", "a.b+c@mail.example.com", "10.0.0.25", "300.1.1.1", "1.2.3.4.5", "@", "x@y",
         "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+49 30 1234", "0000000000000000", "\x85", "日本", "👩‍👧", "+", "12"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(9)
    texts = [None, "", " \t\n", "a", "a b", "A  B"] + [
        "".join(rng.choice(WORDS) + rng.choice([" ", "  ", "\n", "", ","]) for _ in range(rng.randint(1, 25))) for _ in range(400)]
    texts += rng.choices(texts, k=40)
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder, {i: t or "" for i, t in enumerate(texts)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fingerprint(text):
    """More than half of the hashes of three-word shingles decide each bit."""
    lower = "".join(c.lower() if c.isascii() else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, corpus):
    folder, texts = corpus
    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            low = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3)
            changed |= low < group[i]
            group[i] = min(low, group[i])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.simhash_groups(spark, folder).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits_of(found):
    return re.sub("[^0-9]", "", found)


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(p) <= 255 for p in found.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 12 <= len(digits_of(found)) <= 19 and luhn(digits_of(found))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(digits_of(found)) <= 15),
}


def test_base_spans(spark, corpus):
    folder, texts = corpus
    names = list(KINDS)
    rows = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        spans = sorted((m.start(), names.index(name), m.end()) for name, (pattern, valid) in KINDS.items()
                       for m in re.finditer(pattern, text) if valid(m[0]))
        assert rows[i].base_sha256 == sha(",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans))
        assert [rows[i][f"n_{n}"] for n in names] == [sum(names[k] == n for _, k, _ in spans) for n in names]
        assert {f"{names[k]}:{a}:{b}" for a, k, b in spans} <= set(rows[i].spans.split(","))


def test_shards_hold_every_row_once(spark, corpus):
    folder, texts = corpus
    rows = queries.shuffled_shards(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()}
    places = sorted((r.shard, r.slot) for r in rows)
    assert places == [(s, k) for s in range(queries.SHARDS) for k in range(sum(p[0] == s for p in places))]


def test_exact_copies_have_one_digest(spark, corpus):
    folder, texts = corpus
    rows = {r.doc_id: r for r in queries.exact_copies(spark, folder).collect()}
    assert {i: rows[i].text_sha256 for i in texts} == {i: sha(re.sub(r"[\x20\x09-\x0D]", "", t)) for i, t in texts.items()}


def test_round_trip_digests(spark, corpus):
    folder, texts = corpus
    rows = {r.doc_id: r.decoded_sha256 for r in queries.piece_round_trip(spark, folder).collect()}
    assert rows == {i: sha(t) for i, t in texts.items()}

"""Deduplication, filtering, sanitising and sharding against brute force. All rows are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm import (
    columns,
    embedding_dedup,
    exact_dedup,
    feistel_shards,
    language_profiles,
    sanitising,
    simhash_dedup,
    toxicity,
)
from churnlens.llm.bk_tree import BkTree
from churnlens.llm.components import connected_components

DOCS = "doc_id long, text string, hash string, kept int"


def documents(spark, texts):
    """Documents with columns whose names clash with those that operators use."""
    return spark.createDataFrame([(i, t, "h", 7) for i, t in enumerate(texts)], DOCS)


def smallest_reachable(nodes, pairs):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(spark, weak):
    """With a hash of one value all texts collide, and only their bytes tell them apart."""
    texts = [None, "", " \n", "a b", "ab", "a  b", "b a", "ab ", "c", "é", "a b"]
    hash_text = (lambda t: F.substring(F.md5(t), 1, 0)) if weak else exact_dedup.content_hash
    rows = {r.doc_id: r for r in exact_dedup.duplicate_groups(documents(spark, texts), hash_text=hash_text).collect()}
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for i, text in enumerate(bare):
        same = [j for j, other in enumerate(bare) if other == text]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (keep, len(same), i == keep)
    kept = exact_dedup.drop_exact_copies(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "hash", "kept"] and kept.count() == len(set(bare))


def test_tree_finds_what_a_scan_finds():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    prints = np.unique(base[rng.integers(0, 20, 600)] ^ (np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64)))
    found = {(node, int(q)) for node, near in BkTree(prints).within(prints, 2) for q in near}
    distance = np.bitwise_count(prints[:, None] ^ prints)
    assert found == {(int(a), int(b)) for a, b in np.argwhere(distance <= 2)}


@pytest.mark.parametrize("tree_size", [8192, 7])
def test_near_fingerprints_are_connected(spark, tree_size):
    """Small trees cut every shard into parts that have to meet."""
    rng = random.Random(4)
    prints = {0}
    for _ in range(12):
        here = rng.getrandbits(64)
        for _ in range(15):
            for bit in rng.sample(range(64), 2):
                here ^= 1 << bit
            prints.add(here)
    nodes = list(enumerate(sorted(prints)))
    classes = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in nodes], "fingerprint long, first_id long")
    links = simhash_dedup.links_between(classes, 3, tree_size)
    found = {r.node: r.component for r in connected_components(links).collect()}
    pairs = [(i, j) for i, p in nodes for j, q in nodes if i < j and (p ^ q).bit_count() <= 3]
    expected = smallest_reachable(range(len(nodes)), pairs)
    assert {i: found.get(i, i) for i, _ in nodes} == expected


def test_near_duplicates_of_odd_texts(spark):
    rows = {r.doc_id: r for r in simhash_dedup.near_duplicates(documents(spark, [None, " ", "A b", "a  B", "a b c d e"])).collect()}
    assert [rows[i].component_id for i in range(5)] == [0, 0, 2, 2, 4] and rows[0].fingerprint == 0
    assert simhash_dedup.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_is_complete(size):
    assert sorted(feistel_shards.permute(np.arange(size), size, 3).tolist()) == list(range(size))


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(1003).repartition(5).withColumnRenamed("id", "doc_id")
    places = [(r.shard, r.slot) for r in feistel_shards.shuffle_into_shards(rows, 10).collect()]
    assert sorted(places) == sorted((i % 10, i // 10) for i in range(1003))
    assert feistel_shards.shuffle_into_shards(rows.limit(0), 10).count() == 0


def test_cosine_links(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    vectors = [(base[i % 30] + rng.normal(scale=0.12, size=16)).tolist() for i in range(300)] + [base[0].tolist()] * 4
    rows = [(i, i % 2, v) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(1000 + i, 0, v) for i, v in enumerate(odd)] + [(2000, None, vectors[0]), (2001, 0, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(table, 0.93).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = [(int(a), int(b)) for a, b in np.argwhere(unit @ unit.T >= 0.93) if a != b and a % 2 == b % 2]
    expected = smallest_reachable(range(len(vectors)), pairs)
    assert len(pairs) > 300
    for i in range(len(vectors)):
        assert (found[i].n_links, found[i].component_id) == (sum(a == i for a, _ in pairs), expected[i])
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 1000)


def test_language_by_rank(spark):
    rows = [("en", "the cat and the dog"), ("de", "der hund und die katze"), (None, "zzz"), ("en", None)]
    profiles = language_profiles.learn_profiles(spark.createDataFrame(rows, "lang string, text string"))
    texts = documents(spark, ["the dog", "die katze", "123 !", None, "", "the " * 400_000])
    found = texts.select("doc_id", language_profiles.language_of("text", profiles).alias("f")).collect()
    assert [r.f.lang_pred for r in sorted(found)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.f.score <= 1 for r in found)
    assert texts.select(language_profiles.language_of("text", {}).alias("f")).first().f.lang_pred == "und"


def test_toxicity_learns_inflected_words(spark):
    """``blarg`` stands for an insult."""
    rng = random.Random(6)
    words = ["river", "stone", "light", "garden", "winter", "music", "paper", "window", "market", "silver"]

    def text(toxic):
        return " ".join(rng.choice(words) for _ in range(40)) + (f" blarg{rng.choice(['', 's', 'ing'])} " if toxic else "")

    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    docs = documents(spark, [text(i % 4 == 0) for i in range(400)])
    model = toxicity.learn_model(docs, labels)
    new = documents(spark, [text(True), text(False), None, ""])
    scores = [r[1] for r in sorted(toxicity.toxicity_scores(new.select("doc_id", "text"), model).collect())]
    assert scores[0] >= 0.5 > max(scores[1:])
    assert toxicity.learn_model(docs, labels.where("toxic = 0")) is None


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    """Each made-up insult stands in one document only, and few documents are examples for the curve."""
    rng = random.Random(7)
    plain = ["river", "stone", "light", "garden", "winter", "music", "paper", "window", "market", "silver"]
    insults = ["".join(rng.choice("bcdfghjklmnpqrstvwxz") for _ in range(9)) for _ in range(40)]
    texts = [" ".join(rng.choices(plain, k=20) + insults[i:i + 1]) for i in range(200)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < len(insults))) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn_model(docs, labels, examples=10)
    unseen = ["".join(rng.choice("bcdfghjklmnpqrstvwxz") for _ in range(9)) for _ in range(40)]
    new = documents(spark, [f"{word} river" for word in insults + unseen]).select("doc_id", "text")
    features = sorted(toxicity.text_features(new, model.grams).collect())
    assert min(r.strongest for r in features[:40]) > max(r.strongest for r in features[40:])
    monkeypatch.setattr(toxicity, "SENT_BYTES", 200)
    monkeypatch.setattr(columns, "SENT_BYTES", 0)
    assert sorted(toxicity.text_features(new, model.grams).collect()) == features


def test_toxicity_of_a_very_long_word(spark, monkeypatch):
    """The n-grams of a word of a million letters take space in proportion to it, also when they are shuffled."""
    docs = documents(spark, ["blarg river", "river stone", "blarg", "stone"])
    model = toxicity.learn_model(docs, spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(4)], "doc_id long, toxic int"))
    monkeypatch.setattr(columns, "SENT_BYTES", 0)
    letters = "acgt" * 250_000
    rows = toxicity.toxicity_scores(spark.createDataFrame([(1, letters), (2, "blarg")], "doc_id long, text string"), model).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2]


def test_toxicity_with_very_few_labels(spark):
    """Only labels without a document fall into the curve's quarter; clean texts stay and the made-up insult goes."""
    in_quarter = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) == 0
    ids = spark.range(100).withColumnRenamed("id", "doc_id")
    present = sorted(r.doc_id for r in ids.where(~in_quarter).collect())[:10]
    rows = [(i, "blarg you blarg" if i in present[:2] else "a quiet river and a stone") for i in present]
    labels = [(i, int(i in present[:2])) for i in present] + [(r.doc_id, r.doc_id % 2) for r in ids.where(in_quarter).collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.learn_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert sorted(r.doc_id for r in toxicity.drop_toxic(docs, model).collect()) == present[2:]


def test_personal_data_and_revealing_terms(spark):
    """Addresses and numbers here belong to nobody; the nickname only stands beside one of them."""
    mail = "zed@example.org"
    texts = [f"{w} Quorlander wrote from {mail} {w} again" for w in ("Monday", "Tuesday", "Friday", "Sunday")]
    texts += ["only quorlander here", "call +1 (555) 010-9999 or 4111 1111 1111 1111", "10.0.0.256 10.0.0.25", None, "plain text"]
    texts += ["filler words that occur everywhere from again wrote"] * 60
    docs = documents(spark, texts)
    clean = {r.doc_id: r.text for r in sanitising.sanitise(docs).collect()}
    assert clean[0] == "Monday [TERM] wrote from [EMAIL] Monday again" and clean[4] == "only [TERM] here"
    assert clean[5] == "call [PHONE] or [CARD]" and clean[6] == "10.0.0.256 [IP]"
    assert clean[7] is None and clean[8] == "plain text"
    spans = {r.doc_id: r.s for r in sanitising.find_personal_data(docs).select(
        "doc_id", sanitising.described(F.col("spans")).alias("s")).collect()}
    assert spans[0] == "term:7:17,email:29:44" and spans[8] == ""


def test_revealing_terms_of_any_length(spark):
    """A made-up three-letter nickname and a two-character name, each beside one invented address only."""
    texts = [f"{w} again Qux wrote from zed@example.org {w} again" for w in ("Monday", "Tuesday", "Friday", "Sunday")]
    texts += [f"{w} again 李雷 wrote from kim@example.org {w} again" for w in ("May", "June", "July")]
    docs = documents(spark, [*texts, "only qux here", "only 李雷 here", *["filler words that occur everywhere from again wrote"] * 60])
    clean = {r.doc_id: r.text for r in sanitising.sanitise(docs).collect()}
    assert clean[7] == clean[8] == "only [TERM] here"


def test_revealing_terms_at_the_edges_of_texts(spark):
    """Made-up names that start or end a text, each beside one invented address only."""
    days = ("Monday", "Tuesday", "Friday", "Sunday")
    texts = [f"Quorlander wrote from zed@example.org {w} again" for w in days]
    texts += [f"{w} again wrote from kim@example.org Vexomir" for w in days]
    docs = documents(spark, [*texts, "only quorlander here", "only vexomir here",
                             *["filler words that occur everywhere from again wrote"] * 60])
    clean = {r.doc_id: r.text for r in sanitising.sanitise(docs).collect()}
    assert clean[8] == clean[9] == "only [TERM] here"


def test_pipeline_runs_on_an_empty_table(spark, tmp_path):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(spark, ["x"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0

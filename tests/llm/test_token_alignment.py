"""Aligned tokens against the two libraries, text by text. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from churnlens.llm import token_alignment
from churnlens.llm.chunk_tokens import _byte_alphabet
from churnlens.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_file

BITS = [" ", "  ", "\n", "a", "b's", "é", "1", "!", "▁", "\t", "\xa0", "ab", "_", "½", "日本", "👩‍👩‍👧", "<|endoftext|>", "</s>", "<0x41>", "\x00"]


@pytest.mark.parametrize("steps", [1, 3, 256])
def test_common_ends_of_any_piece_size(steps):
    rng = np.random.default_rng(steps)
    for _ in range(100):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        i, j = token_alignment.common_ends(a, b, steps)
        both = np.intersect1d(a, b)
        assert i.tolist() == (np.searchsorted(a, both) + 1).tolist() and j.tolist() == (np.searchsorted(b, both) + 1).tolist()


def groups_by_libraries(texts):
    a, b = Tokenizer.from_str(tokenizer_file(BYTE_TOKENIZER).decode()), sentencepiece.SentencePieceProcessor(
        model_proto=tokenizer_file(PIECE_MODEL))
    a.encode_special_tokens = True
    byte_of = {char: byte for byte, char in _byte_alphabet().items()}
    for text in texts:
        ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        parts = ([bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                  for i in ids[1]])
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            yield []
            continue
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        starts, groups = (0, 0), []
        for end in sorted(set(ends[0]) & set(ends[1])):
            stops = tuple(e.index(end) + 1 for e in ends)
            groups.append(tuple(x[s:e] for x, s, e in zip(ids, starts, stops, strict=True)))
            starts = stops
        yield groups


@pytest.mark.parametrize("sent", [1_000_000, 0])
def test_alignment_and_counts(spark, monkeypatch, sent):
    """Also with the pairs joined by shuffle."""
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", sent)
    rng = random.Random(3)
    texts = [None, "", " ", "<|endoftext|>", "日本語テキスト" * 50, "word " * 3000, "a" * 5000]
    texts += ["".join(rng.choice(BITS) for _ in range(rng.randint(0, 14))) for _ in range(300)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "a b")]
    groups = list(groups_by_libraries([t for _, t in rows]))
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    documents, highest = Counter(pair for found in links for pair in found), defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    expected = [(i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(found.values()),
                 ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in g),
                 sum(n for p, n in found.items() if documents[p] == highest[p[0]]), sum(n * documents[p] for p, n in found.items()))
                for (i, _), g, found in zip(rows, groups, links, strict=True)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, pairs int")
    aligned = token_alignment.align_texts(docs, tokenizer_file(BYTE_TOKENIZER).decode(), tokenizer_file(PIECE_MODEL))
    got = [tuple(r) for r in token_alignment.with_link_counts(aligned).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert token_alignment.with_link_counts(aligned.limit(0)).collect() == []


def test_large_groups_are_paired_like_small_ones(monkeypatch):
    aligner = token_alignment.Aligner(tokenizer_file(BYTE_TOKENIZER).decode(), tokenizer_file(PIECE_MODEL))
    found = aligner.align(token_alignment.pa.array(["日本語 text " * 9, "", "étés ½ 1234567 👩‍👩‍👧"]))
    small = [x.tolist() for x in token_alignment.linked_pairs(found, 32000)]
    monkeypatch.setattr(token_alignment, "SMALL_GROUP", 0)
    assert [x.tolist() for x in token_alignment.linked_pairs(found, 32000)] == small

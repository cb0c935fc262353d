"""Tokenising, token files and packing against the libraries and exact round trips. All texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from churnlens.llm import length_buckets, sentencepiece_codec, token_files
from churnlens.llm.chunk_tokens import ByteLevelTokenizer, PieceTokenizer
from churnlens.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_file

BITS = [" ", "  ", "\n", "a", "b's", "é", "1", "!", "▁", "\t", "\xa0", "\x1c", "ab", "'ll", "_", "½", "日本", "👩‍👩‍👧"]
TEXTS = ["", " ", "  ", " a", "a ", "a  b", "a \n b", "it's  I'll 'tis", "<|endoftext|> x<|endoftext|>  y", "x" * 5000]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    return TEXTS + ["".join(rng.choice(BITS) for _ in range(rng.randint(0, 14))) for _ in range(3000)]


def split(tokens) -> list[list[int]]:
    return [tokens.ids[a:b].tolist() for a, b in zip(tokens.offsets, tokens.offsets[1:], strict=False)]


def test_words_apart_give_the_ids_of_whole_texts(texts):
    model = tokenizer_file(PIECE_MODEL)
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert split(PieceTokenizer(model).encode(pa.array(texts))) == [whole.encode(t, add_eos=True) for t in texts]


def test_byte_level_words_apart_give_the_ids_of_whole_texts(texts):
    definition = tokenizer_file(BYTE_TOKENIZER).decode()
    whole = Tokenizer.from_str(definition)
    expected = [e.ids + [2] for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert split(ByteLevelTokenizer(definition, 2).encode(pa.array(texts))) == expected


def test_decoding_returns_the_text(spark, texts):
    model = tokenizer_file(PIECE_MODEL)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([None, *texts[:300]])], "doc_id long, text string, ids string")
    rows = sentencepiece_codec.decode_ids(sentencepiece_codec.encode_texts(docs, model), model).collect()
    assert {r.doc_id: r.text for r in rows} == {i: (t or "").replace("▁", " ") for i, t in enumerate([None, *texts[:300]])}


@pytest.mark.parametrize("values", [[0], [0, 0, 5], [3, 3, 3, 900], list(range(0, 70_000, 7)), [1 << 40], [], [0, 5, (1 << 64) - 1]])
def test_boundaries_round_trip_and_select(values):
    coded = token_files.Ascending.encode(np.array(values, dtype=np.uint64))
    assert coded.all().tolist() == values
    assert [coded.select(i) for i in range(0, len(values), 97)] == values[::97]


def test_token_files_keep_order_and_ids(spark, tmp_path, texts):
    definition = tokenizer_file(BYTE_TOKENIZER).decode()
    rows = list(enumerate([None, *texts[:400]]))
    random.Random(2).shuffle(rows)
    path = os.path.join(tmp_path, "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, definition, 2)
    whole, at = Tokenizer.from_str(definition), 0
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_documents(spark, path).collect()}
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[i] == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_single_documents_are_read_from_their_blocks(spark, tmp_path, texts):
    """Identifiers that are missing, repeated, negative and as far apart as 64 bits allow."""
    definition = tokenizer_file(BYTE_TOKENIZER).decode()
    doc_ids = [None, None, -(1 << 63), -7, -7, *range(0, 900, 3), (1 << 63) - 1]
    rows = list(zip(doc_ids, texts[5:], strict=False))
    path = os.path.join(tmp_path, "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, definition, 2)
    whole = Tokenizer.from_str(definition)
    asked = [-(1 << 63), -8, -7, 0, 1, 450, 897, (1 << 63) - 1]
    expected = sorted((d, whole.encode(t, add_special_tokens=False).ids + [2]) for d, t in rows if d in asked)
    assert sorted((r.doc_id, r.ids) for r in token_files.read_tokens(spark, path, asked).collect()) == expected
    assert token_files.read_tokens(spark, path, []).isEmpty()
    found = [r.doc_id for r in token_files.read_documents(spark, path).orderBy("start").collect()]
    assert found == doc_ids


def test_no_other_buckets_pad_less():
    rng = random.Random(3)
    for _ in range(30):
        lengths = sorted(rng.sample(range(40), 8))
        counts = [rng.randint(1, 9) for _ in lengths]

        def padding(tops, lengths=lengths, counts=counts):
            return sum(n * (min(t for t in tops if t >= x) - x) for x, n in zip(lengths, counts, strict=True))

        best = min(padding([*some, lengths[-1]]) for some in combinations(lengths[:-1], 2))
        assert padding(length_buckets.best_bucket_lengths(lengths, counts, 3)) == best


def test_every_token_has_one_place(spark):
    lengths = [None, 0, 1, 5, 5, 5, 9, 10, 11, 25]
    docs = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n_tokens long")
    rows = length_buckets.pack_batches(docs, max_length=10, buckets=3, token_budget=20).collect()
    for i, n in enumerate(lengths):
        pieces = sorted((r.start, r.length) for r in rows if r.doc_id == i)
        assert sum(x for _, x in pieces) == (n or 0) and [s for s, _ in pieces] == [10 * k for k in range(len(pieces))]
    assert len({(r.batch_id, r.slot) for r in rows}) == len(rows)
    assert all(r.length <= r.bucket_length and (r.slot + 1) * r.bucket_length <= 20 for r in rows)
    assert length_buckets.pack_batches(docs.limit(0)).collect() == []

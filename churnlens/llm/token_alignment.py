"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Wherever both end a token at the same byte, the text
before and after can be told apart in both, so these places cut the tokens into groups.
Tokens of one group are linked, and pairs of ids that are linked in many documents
translate into each other.

The common ends come from merging two ascending lists, the ends of the A tokens and those
of the B tokens. The merge path makes the pieces of this work equal however long the
documents are: the place where a diagonal crosses the path is found by binary search, and
what lies between two diagonals is merged by itself. All pieces take their steps side by
side. A group that goes on in the next piece is put together afterwards.

Documents keep each pair of ids once, with its number of links. The counts over the corpus
are added up from these, and looked up for them again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.chunk_tokens import ByteLevelTokenizer, PieceTokenizer, TokenLists
from churnlens.llm.columns import id_and_text, text_slices
from churnlens.workspace import new_run_path

#: Text handled at once.
SLICE_BYTES = 4 << 20
#: Steps of a merge that one piece takes.
PIECE_STEPS = 256
#: Pairs of one group up to which all groups are paired at once; larger groups take turns.
SMALL_GROUP = 64
#: Pairs of ids sent to all tasks at most; a larger table of pairs is joined by shuffle.
BROADCAST_PAIRS = 1_000_000


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``d`` numbers of the merged lists come from ``a``, for each diagonal ``d``.

    Equal numbers of ``a`` come before those of ``b``.
    """
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        other = diagonals - middle - 1
        taken = np.zeros(len(diagonals), dtype=bool)
        taken[searching] = a[middle[searching]] <= b[other[searching]]
        low = np.where(searching & taken, middle + 1, low)
        high = np.where(searching & ~taken, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """For each number that both ascending lists hold: how many numbers of ``a`` and of ``b`` go up to it."""
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    diagonals = np.arange(0, total, steps)
    i = merge_path(a, b, diagonals)
    j = diagonals - i
    # A number behind each list, larger than all, ends the last piece.
    last = max(int(a[-1]), int(b[-1])) + 1
    a, b = np.append(a, last), np.append(b, last + 1)
    found = []
    for step in range(min(steps, total)):
        if diagonals[-1] + step >= total:
            diagonals, i, j = diagonals[:-1], i[:-1], j[:-1]
        x, y = a[i], b[j]
        from_a = x <= y
        met = np.flatnonzero(x == y)
        found.append(np.column_stack([i[met], j[met]]))
        i, j = i + from_a, j + ~from_a
    both = np.concatenate(found) + 1
    both = both[np.argsort(both[:, 0])]
    return both[:, 0], both[:, 1]


class TokenBytes:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, pieces: list[bytes]):
        self.lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.data[np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(int(lengths.sum()))]


def byte_level_bytes(tokenizer: ByteLevelTokenizer) -> TokenBytes:
    bytes_of = {char: byte for byte, char in tokenizer.alphabet.items()}
    vocabulary = tokenizer.whole.get_vocab(with_added_tokens=False)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = bytes(bytes_of[c] for c in piece) if all(c in bytes_of for c in piece) else piece.encode()
    return TokenBytes(pieces)


def piece_bytes(tokenizer: PieceTokenizer) -> TokenBytes:
    model = tokenizer.processor
    return TokenBytes([bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
                       else model.id_to_piece(i).replace(tokenizer.MARKER, " ").encode()
                       for i in range(model.get_piece_size())])


@dataclass
class Aligned:
    """The tokens of several texts in groups. Group g has the A tokens from ``a_starts[g]`` to the next start.

    Text i has the groups from ``groups[i]`` to ``groups[i + 1]``, and the tokens from ``a.offsets[i]`` on.
    """

    a: TokenLists
    b: TokenLists
    a_starts: np.ndarray
    b_starts: np.ndarray
    groups: np.ndarray

    def links(self) -> np.ndarray:
        """Linked pairs of tokens in each text."""
        each = np.diff(self.a_starts) * np.diff(self.b_starts)
        return np.diff(np.concatenate([[0], np.cumsum(each)])[self.groups])


def _without(tokens: TokenLists, dropped: np.ndarray) -> TokenLists:
    lengths = np.diff(tokens.offsets)
    ids = tokens.ids[np.repeat(~dropped, lengths)]
    return TokenLists(ids, np.concatenate([[0], np.cumsum(np.where(dropped, 0, lengths))]))


class Aligner:
    """Cuts texts with both tokenizers. A gets a space in front of the text, as B adds one by itself."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = ByteLevelTokenizer(definition, end_id=None, plain_specials=True), PieceTokenizer(model)
        self.a_bytes, self.b_bytes = byte_level_bytes(self.a), piece_bytes(self.b)

    def align(self, texts: pa.Array) -> Aligned:
        """Texts that are empty, or whose bytes either tokenizer changes, get no tokens."""
        padded = pa.array([b" " + t.as_buffer().to_pybytes() for t in texts], pa.binary())
        a = self.a.encode(padded.cast(pa.string()))
        b = self.b.encode(texts, ended=False)
        lengths = np.array([len(t.as_buffer()) for t in padded], dtype=np.int64)
        changed = lengths == 1
        wanted = np.frombuffer(b"".join(padded.to_pylist()), np.uint8)
        starts = np.cumsum(lengths) - lengths
        for tokens, vocabulary in ((a, self.a_bytes), (b, self.b_bytes)):
            sizes = np.diff(np.concatenate([[0], np.cumsum(vocabulary.lengths[tokens.ids])])[tokens.offsets])
            changed |= sizes != lengths
            # Texts of the right size are compared byte by byte.
            same = _without(tokens, changed)
            at = np.flatnonzero(np.repeat(~changed, lengths))
            different = at[vocabulary.joined(same.ids) != wanted[at]]
            changed[np.searchsorted(starts, different, side="right") - 1] = True
        a, b = _without(a, changed), _without(b, changed)
        ends = [np.cumsum(vocabulary.lengths[tokens.ids]) for tokens, vocabulary in ((a, self.a_bytes), (b, self.b_bytes))]
        a_starts, b_starts = (np.concatenate([[0], cuts]) for cuts in common_ends(*ends))
        return Aligned(a, b, a_starts, b_starts, np.searchsorted(a_starts, a.offsets))


def linked_pairs(aligned: Aligned, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of ids linked in a text: the text, ``a * width + b``, and how many links it has there."""
    a_sizes, b_sizes = np.diff(aligned.a_starts), np.diff(aligned.b_starts)
    text = np.repeat(np.arange(len(aligned.groups) - 1), np.diff(aligned.groups)) << 41
    sizes = a_sizes * b_sizes
    small = np.flatnonzero(sizes <= SMALL_GROUP)
    each = sizes[small]
    group = np.repeat(small, each)
    place = np.arange(len(group)) - np.repeat(np.cumsum(each) - each, each)
    i = aligned.a_starts[group] + place // b_sizes[group]
    j = aligned.b_starts[group] + place % b_sizes[group]
    keys, links = np.unique(text[group] + aligned.a.ids[i].astype(np.int64) * width + aligned.b.ids[j], return_counts=True)
    keys, links = [keys], [links]
    for g in np.flatnonzero(sizes > SMALL_GROUP).tolist():
        (x, many_x), (y, many_y) = (np.unique(side.ids[s[g]:s[g + 1]], return_counts=True) for side, s in (
            (aligned.a, aligned.a_starts), (aligned.b, aligned.b_starts)))
        keys.append((text[g] + x.astype(np.int64)[:, None] * width + y).ravel())
        links.append(np.outer(many_x, many_y).ravel())
    if len(keys) > 1:
        found, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(found), dtype=np.int64)
        np.add.at(total, which, np.concatenate(links))
        keys, links = [found], [total]
    return keys[0] >> 41, keys[0] & (1 << 41) - 1, links[0]


class GroupText:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3`` for the A ids and B ids of two groups."""

    AFTER = (",", "|", ";", "")

    def __init__(self, size: int):
        self.size = size
        self.pieces = np.array([f"{i}{after}".encode() for after in self.AFTER for i in range(size)])

    def of(self, aligned: Aligned) -> pa.Array:
        a_sizes, b_sizes = np.diff(aligned.a_starts), np.diff(aligned.b_starts)
        pieces = np.empty(len(aligned.a.ids) + len(aligned.b.ids), dtype=np.int64)
        a_after, b_after = np.zeros(len(aligned.a.ids), np.int64), np.zeros(len(aligned.b.ids), np.int64)
        a_after[aligned.a_starts[1:] - 1] = 1
        b_after[aligned.b_starts[1:] - 1] = 2
        ends = aligned.b.offsets[1:][np.diff(aligned.b.offsets) > 0]
        b_after[ends - 1] = 3
        # The A tokens of a group stand behind the B tokens of the groups before, and the other way round.
        pieces[np.arange(len(a_after)) + np.repeat(aligned.b_starts[:-1], a_sizes)] = aligned.a.ids + a_after * self.size
        pieces[np.arange(len(b_after)) + np.repeat(aligned.a_starts[1:], b_sizes)] = aligned.b.ids + b_after * self.size
        signs = self.pieces[pieces].view(np.uint8)
        written = signs != 0
        sizes = np.concatenate([[0], np.cumsum(written.reshape(len(pieces), -1).sum(axis=1))]) if len(pieces) else np.zeros(1)
        offsets = sizes[aligned.a.offsets + aligned.b.offsets].astype(np.int32)
        return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(signs[written]))


def align_texts(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, groups, pairs)``: both tokenizers' tokens of every whole text.

    ``definition`` is a byte-level BPE of the tokenizers library (A), which gets a space in
    front of the text; ``model`` is a sentencepiece model (B), which adds one by itself.
    Strings of special tokens are plain text. ``groups`` lists the ids (see ``GroupText``).
    All A and B tokens of a group are linked. ``pairs`` holds each linked pair of ids once,
    as ``a << 32 | b``, with its number of links. Texts that are null or empty, or whose bytes
    a tokenizer changes, have no tokens. Each row is aligned by itself, repeated ones too.
    """
    source = id_and_text(docs, id_col, text_col)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definition, model)
        width = len(aligner.b_bytes.lengths)
        written = GroupText(max(width, len(aligner.a_bytes.lengths)))
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                found = aligner.align(part.column("text"))
                text, pair, links = linked_pairs(found, width)
                pairs = pa.StructArray.from_arrays([pa.array(pair // width << 32 | pair % width), pa.array(links)],
                                                   ["pair", "links"])
                ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                columns = {"doc_id": part.column("doc_id"), "n_a": pa.array(np.diff(found.a.offsets)),
                           "n_b": pa.array(np.diff(found.b.offsets)), "n_groups": pa.array(np.diff(found.groups)),
                           "n_links": pa.array(found.links()), "groups": written.of(found),
                           "pairs": pa.ListArray.from_arrays(pa.array(ends), pairs)}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return source.mapInArrow(align, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, "
                                    "n_groups long, n_links long, groups string, pairs array<struct<pair:long,links:long>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, documents, best)``: how many rows of ``aligned`` link a pair, and whether no pair of its A id has more."""
    counts = aligned.select(F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = counts.withColumn("a", F.shiftright("pair", 32)).checkpoint()
    # One row for each id of the A vocabulary.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("highest")))
    return counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """The rows of ``aligned`` with ``n_best`` and ``count_sum`` in place of ``pairs``.

    ``count_sum`` adds up, over the links of a document, how many documents link the same
    pair of ids; ``n_best`` counts the links whose pair is the most common one of its A id.
    """
    path = new_run_path(aligned.sparkSession, "token_alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = aligned.sparkSession.read.parquet(path)
    counts = pair_counts(stored).checkpoint()
    counts = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    sums = (stored.select("_row", F.inline("pairs")).join(counts, "pair").groupBy("_row")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("links") * F.col("documents")).alias("count_sum")))
    return stored.drop("pairs").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])

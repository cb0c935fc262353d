"""Tokenising by distinct chunks.

Texts repeat their words. Where a vocabulary has no piece that crosses from a
word into the following space, the words of a text can be segmented apart from
each other. So each distinct word of a batch is segmented once, and the ids of
a text are gathered from that table by the positions of its words.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GATHER_CHUNKS = 500_000


@dataclass
class ChunkTable:
    """The ids of numbered chunks, one after the other."""

    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(id_lists: list[list[int]]) -> ChunkTable:
        lengths = np.fromiter(map(len, id_lists), dtype=np.int64, count=len(id_lists))
        ids = np.fromiter(chain.from_iterable(id_lists), dtype=np.int32, count=int(lengths.sum()))
        return ChunkTable(ids, np.cumsum(lengths) - lengths, lengths)

    def gather(self, chunks: np.ndarray) -> np.ndarray:
        """The ids of a sequence of chunks, in blocks that bound the index arrays."""
        out = np.empty(int(self.lengths[chunks].sum()), dtype=np.int32)
        at = 0
        for k in range(0, len(chunks), GATHER_CHUNKS):
            part = chunks[k:k + GATHER_CHUNKS]
            lengths = self.lengths[part]
            ends = np.cumsum(lengths)
            total = int(ends[-1])
            index = np.repeat(self.starts[part] - (ends - lengths), lengths)
            index += np.arange(total)
            out[at:at + total] = self.ids[index]
            at += total
        return out


@dataclass
class TokenLists:
    """Token ids of several texts: text i has ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    def arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets.astype(np.int32)), pa.array(self.ids))


@dataclass
class Chunked:
    """Texts as numbered chunks: text i has ``codes[offsets[i]:offsets[i + 1]]``."""

    codes: np.ndarray
    offsets: np.ndarray

    def token_counts(self, table: ChunkTable) -> np.ndarray:
        ends = np.concatenate([[0], np.cumsum(table.lengths[self.codes])])
        return np.diff(ends[self.offsets])

    def tokens(self, table: ChunkTable) -> TokenLists:
        offsets = np.concatenate([[0], np.cumsum(self.token_counts(table))])
        return TokenLists(table.gather(self.codes), offsets)

    def ended_by(self, code: int) -> Chunked:
        """The same texts, each followed by the chunk ``code``."""
        codes = np.insert(self.codes, self.offsets[1:], code)
        return Chunked(codes, self.offsets + np.arange(len(self.offsets)))


def split_at_spaces(texts: pa.Array) -> tuple[Chunked, list[str]]:
    """Texts cut at every space, as codes into the list of distinct parts."""
    parts = pc.split_pattern(texts, " ")
    coded = parts.flatten().dictionary_encode()
    return (Chunked(coded.indices.to_numpy(), parts.offsets.to_numpy().astype(np.int64)),
            coded.dictionary.to_pylist())


class PieceTokenizer:
    """A sentencepiece BPE model whose pieces never run from a word into a space marker.

    Such a model writes a space as a marker in front of the word, adds one marker
    before the text, and keeps runs of spaces. Other models are refused.
    """

    MARKER = "▁"

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(re.search(f"[^{self.MARKER}]{self.MARKER}", p) for p in pieces):
            raise ValueError("a piece of this model crosses a space marker")
        if self.processor.encode("a  b ") == self.processor.encode("a b"):
            raise ValueError("this model removes spaces, so words can't be encoded apart")
        self.end_id = self.processor.eos_id()
        self.marker_id = self.processor.piece_to_id(self.MARKER)

    def chunk(self, texts: pa.Array, ended: bool = True) -> tuple[Chunked, ChunkTable]:
        """Each text as marked words, with the end id behind them if ``ended``, and the words' ids."""
        texts = pc.replace_substring(texts, self.MARKER, " ")
        parts, words = split_at_spaces(texts)
        codes, offsets, markers = parts.codes.astype(np.int64), parts.offsets, None
        if "" in words:
            codes, offsets, markers = self._join_runs(codes, offsets, words.index(""), texts)
        if markers is None:
            strings, codes = words, codes.astype(np.int32)
        else:
            pairs, codes = np.unique(codes | markers << 32, return_inverse=True)
            strings = [" " * ((p >> 32) - 1) + words[p & 0xFFFFFFFF] for p in pairs.tolist()]
        ids = self.processor.encode(strings, num_threads=1)
        if "" in strings:
            ids[strings.index("")] = [self.marker_id]
        ids.append([self.end_id] if ended else [])
        return Chunked(codes, offsets).ended_by(len(ids) - 1), ChunkTable.of(ids)

    @staticmethod
    def _join_runs(codes, offsets, empty, texts):
        """Turn the empty parts between two spaces into more markers on the next word.

        Spaces at the end of a text make a word of markers alone; an empty text has none.
        """
        at = np.arange(len(codes))
        first = np.repeat(offsets[:-1], np.diff(offsets))
        filled = codes != empty
        last_filled = np.maximum.accumulate(np.where(filled, at, -1))
        before = np.concatenate([[-1], last_filled[:-1]])
        markers = at - np.maximum(before, first - 1)
        keep = filled.copy()
        keep[offsets[1:] - 1] = True
        keep[offsets[:-1][pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)]] = False
        kept_before = np.concatenate([[0], np.cumsum(keep)])
        return codes[keep], kept_before[offsets], markers[keep]

    def encode(self, texts: pa.Array, ended: bool = True) -> TokenLists:
        chunks, table = self.chunk(texts, ended)
        return chunks.tokens(table)

    def count(self, texts: pa.Array) -> np.ndarray:
        chunks, table = self.chunk(texts)
        return chunks.token_counts(table)


def _byte_alphabet() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte.

    Visible Latin-1 characters stand for themselves, the others take the next
    characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + k) for k, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """A byte-level BPE of the tokenizers library, applied word by word.

    Text that is cut in front of a space behind a visible character is cut where
    the vocabulary's own word rule cuts too. Texts in which white space stands
    before a space, or that hold a special token, go through the library whole.
    """

    SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

    def __init__(self, definition: str, end_id: int | None, plain_specials: bool = False):
        """``end_id`` follows each text, if given; with ``plain_specials`` the strings of special tokens are plain text."""
        from tokenizers import Tokenizer

        settings = json.loads(definition)
        rule = settings.get("pre_tokenizer") or {}
        plain = (rule.get("type") == "ByteLevel" and not rule.get("add_prefix_space")
                 and rule.get("use_regex", True) and not settings.get("normalizer"))
        if not plain:
            raise ValueError("only plain byte-level BPE definitions can be applied word by word")
        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = plain_specials
        self.specials = [] if plain_specials else [t["content"] for t in settings.get("added_tokens", [])]
        self.model, self.cut = self.whole.model, self.whole.pre_tokenizer
        self.alphabet = _byte_alphabet()
        self.end = [] if end_id is None else [end_id]

    def _word_ids(self, parts: list[str]) -> list[list[int]]:
        """Ids of each text part, each distinct word in the parts segmented once."""
        known: dict[str, list[int]] = {}
        tokenize, alphabet = self.model.tokenize, self.alphabet
        out = []
        for part in parts:
            if part[1:].isalpha() and (part[0] == " " or part[0].isalpha()):
                words = (part,)
            elif part.isascii() or ASCII.sub("", part).isalpha():
                words = WORDS.findall(part)
            else:
                out.append(self.whole.encode(part, add_special_tokens=False).ids)
                continue
            ids: list[int] = []
            for word in words:
                found = known.get(word)
                if found is None:
                    mapped = word.encode().decode("latin-1").translate(alphabet)
                    found = known[word] = [t.id for t in tokenize(mapped)]
                ids = ids + found if ids else found
            out.append(ids)
        return out

    def encode(self, texts: pa.Array) -> TokenLists:
        """Ids of each text, with the end id behind them if there is one."""
        odd = pc.match_substring_regex(texts, f"[{self.SPACE}] ")
        for special in self.specials:
            odd = pc.or_(odd, pc.match_substring(texts, special))
        odd = odd.to_numpy(zero_copy_only=False)
        if not odd.any():
            return self._by_parts(texts)
        plain = self._by_parts(texts.filter(pa.array(~odd)))
        whole = [self.whole.encode(t, add_special_tokens=False).ids + self.end
                 for t in texts.filter(pa.array(odd)).to_pylist()]
        lengths = np.empty(len(odd), dtype=np.int64)
        lengths[~odd] = np.diff(plain.offsets)
        lengths[odd] = [len(x) for x in whole]
        from_whole = np.repeat(odd, lengths)
        ids = np.empty(len(from_whole), dtype=np.int32)
        ids[~from_whole] = plain.ids
        ids[from_whole] = ChunkTable.of(whole).ids
        return TokenLists(ids, np.concatenate([[0], np.cumsum(lengths)]))

    def _by_parts(self, texts: pa.Array) -> TokenLists:
        """The first part of a text has no space in front, so it gets an entry of its own."""
        parts, words = split_at_spaces(texts)
        codes, starts = parts.codes.astype(np.int32), parts.offsets[:-1]
        firsts, first_codes = np.unique(codes[starts], return_inverse=True)
        table = [*map(" ".__add__, words), *(words[i] for i in firsts.tolist())]
        codes[starts] = first_codes + len(words)
        ids = self._word_ids(table)
        ids.append(self.end)
        return Chunked(codes, parts.offsets).ended_by(len(ids) - 1).tokens(ChunkTable.of(ids))


ASCII = re.compile(r"[\x00-\x7f]+")
#: The word rule of byte-level BPE for text whose signs beyond ASCII are all letters: English
#: endings, letters, digits, other signs, white space.
WORDS = re.compile(
    r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\w\t-\r ]|_)+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")

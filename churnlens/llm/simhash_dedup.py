"""Near-duplicate documents by SimHash, found with BK-trees over shards of the fingerprints.

Fingerprints with at most three different bits agree on at least two of five bit
ranges. So each fingerprint joins ten shards, one for each pair of ranges, and two
near ones meet in at least one of them. Each shard gets a BK-tree of its own,
which travels with the shuffle: a broadcast of all trees would grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.bk_tree import BkTree
from churnlens.llm.columns import id_and_text
from churnlens.llm.components import LocalGroups, connected_components

HASH_SEED = 42
#: Shingles whose bits are counted at once.
BIT_ROWS = 1 << 16
#: Fingerprints that one tree holds at most; larger shards are cut into parts that meet pair by pair.
TREE_SIZE = 8192


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash over the word shingles of a text, each as often as it occurs.

    Words are runs of anything but ASCII white space, ASCII letters lower-cased. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hash_of = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    hashes = np.fromiter(map(hash_of, map(b" ".join, runs)), dtype="<u8",
                         count=max(1, len(words) - shingle_words + 1))
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), BIT_ROWS):
        bits = np.unpackbits(hashes[k:k + BIT_ROWS].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def bit_ranges(max_distance: int) -> list[int]:
    """Masks of which any two fingerprints within the distance agree on one at least.

    There are two more ranges than bits that may differ, so two ranges hold no difference.
    """
    edges = np.linspace(0, 64, max_distance + 3).astype(int).tolist()
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(masks, 2)]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each document.

    Documents are linked when their fingerprints differ in ``max_distance`` bits or
    fewer; ``component_id`` is the smallest id that links lead to, its own included.
    ``fingerprint`` is a signed 64-bit number. Null texts count as empty; documents
    without words share the fingerprint 0, which links like any other. Null ids are
    linked to nothing and have a null component.
    """
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    marked = (id_and_text(docs, id_col, text_col)
              .select("doc_id", prints("text").alias("fingerprint")).checkpoint())
    classes = (marked.where("doc_id is not null").groupBy("fingerprint")
               .agg(F.min("doc_id").cast("long").alias("first_id")).checkpoint())
    linked = connected_components(links_between(classes, max_distance))
    components = (classes.join(linked, classes.first_id == linked.node, "left")
                  .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return (marked.join(components, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
                    .alias("component_id")))


def links_between(classes: DataFrame, max_distance: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``(a, b)`` between first ids that hold near fingerprints together.

    ``classes`` has a row for each distinct fingerprint. Within a tree, links are given
    as a star around the smallest id of each connected group, not as all pairs.
    """
    masks = bit_ranges(max_distance)
    shards = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(_signed(m)) for m in masks)))
    dealt = classes.select("fingerprint", "first_id", shards.alias("mask", "shard"))
    sizes = (dealt.groupBy("mask", "shard").count().where("count > 1")
             .select("mask", "shard", F.ceil(F.col("count") / tree_size).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (dealt.join(sizes, ["mask", "shard"]).withColumn("part", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("mask", "shard", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     (F.col("part") > F.col("other")).alias("asks"), "fingerprint", "first_id"))
    key = ["mask", "shard", "low", "high"]
    search = partial(_linked_groups, max_distance=max_distance)
    return cells.repartition(*key).sortWithinPartitions(*key).mapInArrow(search, "a long, b long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _linked_groups(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Search each cell of a sorted partition; a cell may go on in the next batch."""
    rest: list[np.ndarray] | None = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(x) for x in zip(rest, columns, strict=True)]
        new = np.zeros(len(columns[0]), dtype=bool)
        for c in columns[:4]:
            new[1:] |= c[1:] != c[:-1]
        starts = [0, *np.flatnonzero(new).tolist()]
        yield _links([[c[a:b] for c in columns[2:]] for a, b in zip(starts, starts[1:], strict=False)], max_distance)
        rest = [c[starts[-1]:] for c in columns]
    if rest is not None and len(rest[0]):
        yield _links([rest[2:]], max_distance)


def _links(cells: list[list[np.ndarray]], max_distance: int) -> pa.RecordBatch:
    pairs = [_star(*cell, max_distance) for cell in cells]
    a, b = (np.concatenate([p[i] for p in pairs]) if pairs else np.empty(0, np.int64) for i in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _star(low, high, asks, fingerprints, ids, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id that near fingerprints connect to a smaller one, with the smallest of its group."""
    prints = fingerprints.view(np.uint64)
    if len(prints) == 2:
        near = int(np.bitwise_count(prints[0] ^ prints[1])) <= max_distance
        return (ids[:1], ids[1:]) if near else (ids[:0], ids[:0])
    across = low[0] != high[0]
    held = np.flatnonzero(~asks) if across else np.arange(len(ids))
    asking = np.flatnonzero(asks) if across else held
    groups = LocalGroups(ids)
    for node, near in BkTree(prints[held]).within(prints[asking], max_distance):
        groups.join(np.append(asking[near], held[node]))
    moved = groups.group != ids
    return ids[moved], groups.group[moved]


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all its columns."""
    dropped = (near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
               .where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)))
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)

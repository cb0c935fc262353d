"""Near-duplicate vectors by cosine, compared tile by tile along principal components.

Principal components hold most of a product in its first terms. Two tiles of
vectors are compared on these first; what the remaining terms can add is at most the
product of the remaining lengths. Vectors drop out as soon as none of their pairs can
reach the threshold, and a tile pair ends when all have. Tiles follow the first
component, so pairs of tiles that lie too far apart on it are never formed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import LocalGroups, connected_components

TILE_ROWS = 2048
#: Vectors from which the components are fitted. Any rotation gives the same links.
SAMPLE = 10_000
#: Terms of the product that are added at once.
STEP = 8
#: Bounds are this much wider than rounding errors of a product.
SLACK = 1e-9


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, threshold: float, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row for each vector.

    Vectors of one label and length are linked when their cosine in double precision is
    ``threshold`` or more. ``n_links`` counts the other vectors linked to one, copies
    included; ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the vector with that id. Vectors that are null or zero, hold a null or a value that
    isn't finite, or have no label are linked to nothing. Ids must be numbers.

    Equal vectors are compared once, as one class.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    classes = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"),
                                                    F.count("*").alias("copies")).checkpoint()
    rotation = _rotation(classes)
    found = _compare_tiles(_tiles(classes, rotation), threshold, rotation).checkpoint()
    joined = connected_components(found.where("first_id <> lowest").select(F.col("first_id").alias("a"),
                                                                           F.col("lowest").alias("b")))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    known = (classes.join(links, "first_id", "left").join(joined, F.col("first_id") == F.col("node"), "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(known, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; scaling first keeps squares of extreme values finite."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _rotation(classes: DataFrame) -> np.ndarray | None:
    """Principal components of a bounded sample, for the most common length of its vectors."""
    sample = [r["vector"] for r in classes.orderBy(F.xxhash64("first_id")).limit(SAMPLE).select("vector").collect()]
    if not sample:
        return None
    sizes = [len(v) for v in sample]
    common = max(set(sizes), key=sizes.count)
    rows = _unit(np.array([v for v in sample if len(v) == common]))
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def _rotated(unit: np.ndarray, rotation: np.ndarray | None) -> np.ndarray:
    return unit @ rotation if rotation is not None and len(rotation) == unit.shape[1] else unit


def _tiles(classes: DataFrame, rotation: np.ndarray | None) -> DataFrame:
    """Classes of one label and length, up to ``TILE_ROWS`` neighbours on the first component in a row."""
    def first_component(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [float(_rotated(_unit(np.array([v])), rotation)[0, 0]) for v in batch.column("vector").to_pylist()]
            yield batch.append_column("place", pa.array(places, pa.float64()))

    placed = classes.mapInArrow(first_component, classes.schema.simpleString()[7:-1] + ",place double") \
        .withColumn("size", F.size("vector"))
    order = ["label", "size", "place"]
    kind = classes.schema["label"].dataType.simpleString()
    return (placed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_cut, f"tile long, label {kind}, size int, low double, high double, "
                              "ids array<long>, copies array<long>, vectors binary").checkpoint())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        labels, sizes = batch.column("label").to_pylist(), batch.column("size").to_pylist()
        start = 0
        for stop in range(1, len(labels) + 1):
            if stop < len(labels) and stop - start < TILE_ROWS and (labels[stop], sizes[stop]) == (labels[start], sizes[start]):
                continue
            rows = batch.slice(start, stop - start)
            place = rows.column("place")
            values = rows.column("vector").flatten().to_numpy().astype("<f8").tobytes()
            arrays = [pa.array([number], pa.int64()), rows.column("label").slice(0, 1), pa.array([sizes[start]], pa.int32()),
                      pa.array([place[0].as_py()]), pa.array([place[-1].as_py()]),
                      pa.array([rows.column("first_id").to_pylist()], pa.list_(pa.int64())),
                      pa.array([rows.column("copies").to_pylist()], pa.list_(pa.int64())), pa.array([values], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["tile", "label", "size", "low", "high", "ids", "copies", "vectors"])
            number, start = number + 1, stop


def _compare_tiles(tiles: DataFrame, threshold: float, rotation: np.ndarray | None) -> DataFrame:
    """``(first_id, links, lowest)`` for each class with links in a pair of tiles.

    Unit vectors with that cosine are no further apart than ``reach``, also on one axis.
    """
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK
    ends = tiles.select("tile", "label", "size", "low", "high")
    other = ends.select(F.col("tile").alias("other"), "label", "size", F.col("low").alias("other_low"),
                        F.col("high").alias("other_high"))
    pairs = (ends.join(other, ["label", "size"])
             .where((F.col("tile") <= F.col("other")) & (F.col("other_low") - F.col("high") <= reach)
                    & (F.col("low") - F.col("other_high") <= reach)).select("tile", "other", "size"))
    content = tiles.select("tile", "ids", "copies", "vectors")
    second = content.select(*(F.col(c).alias(d) for c, d in zip(
        content.columns, ("other", "other_ids", "other_copies", "other_vectors"), strict=True)))
    compare = partial(_compare, threshold=threshold, rotation=rotation)
    return pairs.join(content, "tile").join(second, "other").mapInArrow(compare, "first_id long, links long, lowest long")


def _compare(batches: Iterator[pa.RecordBatch], threshold: float, rotation: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            value = {name: batch.column(name)[row] for name in batch.schema.names}
            same = value["tile"].as_py() == value["other"].as_py()
            ids, copies = (np.concatenate([value[a].values.to_numpy(), value[b].values.to_numpy()])
                           for a, b in (("ids", "other_ids"), ("copies", "other_copies")))
            left, right = (_unit(np.frombuffer(value[c].as_py(), "<f8").reshape(-1, value["size"].as_py()))
                           for c in ("vectors", "other_vectors"))
            groups, links = LocalGroups(ids), np.zeros(len(ids), dtype=np.int64)
            rows, columns, linked = linked_pairs(left, right, threshold, rotation)
            if same:
                linked &= rows[:, None] != columns
            columns = columns + len(left)
            links[rows] += linked @ copies[columns]
            if same:
                columns = columns - len(left)
            else:
                links[columns] += copies[rows] @ linked
            for i in np.flatnonzero(linked.any(axis=1)):
                groups.join(np.append(columns[linked[i]], rows[i]))
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, groups.group)],
                                             ["first_id", "links", "lowest"])


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float,
                 rotation: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of both sides that may have links, and which of their pairs reach the threshold."""
    x, y = _rotated(left, rotation), _rotated(right, rotation)
    rest_x, rest_y = (np.sqrt(np.maximum(0, np.cumsum((z * z)[:, ::-1], axis=1)[:, ::-1])) for z in (x, y))
    rows, columns = np.arange(len(x)), np.arange(len(y))
    so_far = np.zeros((len(x), len(y)))
    for k in range(0, x.shape[1] - STEP, STEP):
        so_far += x[rows, k:k + STEP] @ y[columns, k:k + STEP].T
        possible = so_far + np.outer(rest_x[rows, k + STEP], rest_y[columns, k + STEP]) >= threshold - SLACK
        some_rows, some_columns = possible.any(axis=1), possible.any(axis=0)
        rows, columns, so_far = rows[some_rows], columns[some_columns], so_far[np.ix_(some_rows, some_columns)]
        if not len(rows):
            break
    return rows, columns, left[rows] @ right[columns].T >= threshold

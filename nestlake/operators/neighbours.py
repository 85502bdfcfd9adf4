"""Nearest neighbours of many points, exactly and without comparing all pairs.

Space is split into cells by a tree of medians, each holding about as many
points as any other.  Every point first searches its own cell; the k-th distance
found there bounds how far the others can be, so only cells whose nearest
corner lies within it are searched as well.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestlake.session import fresh_dir, ship_with_tasks
from nestlake.sources.tables import write_and_read

#: Points that the tree is built from at most, and points of a cell, about.
SAMPLE, CELL = 100_000, 4096
#: Searches of one cell that a task does together, about.
SEARCHES = 1 << 15
#: Distances that a task holds at a time.
BLOCK = 1 << 21


def build_tree(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each inner node of a binary tree, the axis and the greatest value of its left side.

    A node splits at the median of its widest axis.  The children of node i are 2i + 1 and 2i + 2.
    """
    axes, limits = np.zeros((1 << depth) - 1, np.int64), np.zeros((1 << depth) - 1)
    members = {0: points}
    for node in range(len(axes)):
        here = members.pop(node)
        if len(here):
            axes[node] = np.ptp(here, axis=0).argmax()
            limits[node] = np.sort(here[:, axes[node]])[(len(here) - 1) // 2]
        left = here[:, axes[node]] <= limits[node]
        members[2 * node + 1], members[2 * node + 2] = here[left], here[~left]
    return axes, limits


def find_cells(points: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The cell that each point is in, counted from 0."""
    axes, limits = tree
    node = np.zeros(len(points), np.int64)
    rows = np.arange(len(points))
    while len(axes) and len(node) and node[0] < len(axes):
        node = 2 * node + 1 + (points[rows, axes[node]] > limits[node])
    return node - len(axes)


def nearest(queries: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` nearest points of each query, as ``(query, point, squared distance)``; ties go to the earlier point."""
    out = []
    step = max(1, BLOCK // max(len(points), 1))
    for at in range(0, len(queries), step):
        part = queries[at : at + step]
        d = np.zeros((len(part), len(points)))
        for axis in range(points.shape[1]):
            d += (part[:, axis, None] - points[:, axis]) ** 2
        limit = np.partition(d, k - 1, axis=1)[:, k - 1, None] if len(points) > k else np.inf
        query, point = np.nonzero(d <= limit)
        found = d[query, point]
        order = np.lexsort((point, found, query))
        query, point, found = query[order], point[order], found[order]
        first = np.searchsorted(query, np.arange(len(part)))
        kept = np.arange(len(query)) - first[query] < k
        out.append((query[kept] + at, point[kept], found[kept]))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*out))


def _matrix(batch: pa.RecordBatch | pa.Table | pd.DataFrame, axes: Sequence[str]) -> np.ndarray:
    return np.stack([np.asarray(batch[a], np.float64) for a in axes], axis=1)


def _search(visits: DataFrame, members: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    """``(place, found)``: for each visit of a cell, the up to ``k`` nearest of its members as ``(d, id)``.

    A cell that many points visit is copied, so that each task has a bounded number of visits.
    """
    shares = visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / SEARCHES).cast("int").alias("shares"))
    visits = visits.join(shares, "cell").withColumn("share", F.pmod(F.xxhash64("place"), F.col("shares")).cast("int"))
    copies = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    # Aliases tell these columns from those of the visits, which may come from the same table.
    members = members.join(shares, "cell").select(*(F.col(c).alias(c) for c in members.columns), copies)

    def run(asking: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("id")
        query, point, d = nearest(_matrix(asking, axes), _matrix(cell, axes), k)
        return pd.DataFrame({"place": asking["place"].to_numpy()[query], "d": d, "id": cell["id"].to_numpy()[point]})

    found = visits.groupBy("cell", "share").cogroup(members.groupBy("cell", "share")).applyInPandas(run, "place long, d double, id long")
    return found.groupBy("place").agg(F.collect_list(F.struct("d", "id")).alias("found"))


def _first(found: Column, k: int) -> Column:
    return F.slice(F.array_sort(found), 1, k)


def nearest_neighbours(places: DataFrame, axes: Sequence[str], k: int, cell: int = CELL) -> DataFrame:
    """The ``k`` members nearest to each place, as ``(place, found)`` with ``found`` an array of ``(d, id)``.

    ``places`` has one row for each different point: its number ``place``, its
    coordinates ``axes`` and ``ids``, the members there, of which the ``k``
    smallest are enough.  ``d`` is the squared distance.  The array is sorted by
    ``d`` and then ``id``, has the place's own members as well, and is shorter
    only if there are fewer members.
    """
    spark, axes = places.sparkSession, list(axes)
    n = places.count()
    lot = F.pmod(F.xxhash64(*axes), F.lit(1_000_000))
    sample = places.where(lot < int(1_000_000 * min(1.0, SAMPLE / max(n, 1))) + 1).select(*axes).toArrow()
    depth = max(0, int(np.ceil(np.log2(max(min(n / cell, SAMPLE / 8), 1)))))
    tree = build_tree(_matrix(sample, axes), depth)

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(find_cells(_matrix(batch, axes), tree)))

    schema = T.StructType([*places.schema.fields, T.StructField("cell", T.LongType())])
    placed = write_and_read(places.mapInArrow(put, schema), fresh_dir(spark, "cells"))
    members = placed.select("cell", *axes, F.explode("ids").alias("id"))
    near = _search(placed.select("cell", "place", *axes), members, axes, k)
    near = near.select("place", _first(F.col("found"), k).alias("found"))
    near = write_and_read(near, fresh_dir(spark, "near"))

    boxes = placed.groupBy("cell").agg(*(f(a).alias(f"{f.__name__}_{a}") for f in (F.min, F.max) for a in axes)).toArrow()
    cells = boxes["cell"].to_numpy()
    low, high = (_matrix(boxes, [f"{f}_{a}" for a in axes]) for f in ("min", "max"))

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, step := max(1, BLOCK // max(len(cells), 1))):
                batch = whole.slice(at, step)
                points, bound = _matrix(batch, axes), batch.column("radius").to_numpy(zero_copy_only=False)
                d = np.zeros((len(points), len(cells)))
                for axis in range(len(axes)):
                    x = points[:, axis, None]
                    d += np.maximum(np.maximum(low[:, axis] - x, x - high[:, axis]), 0) ** 2
                near_by = (d <= bound[:, None]) & (cells != batch.column("cell").to_numpy()[:, None])
                row, which = np.nonzero(near_by)
                columns = [batch.column(c).take(pa.array(row)) for c in ("place", *axes)]
                yield pa.RecordBatch.from_arrays([pa.array(cells[which]), *columns], names=["cell", "place", *axes])

    # A place that found too few members in its own cell searches all others.
    radius = F.when(F.size("found") < k, F.lit(float("inf"))).otherwise(F.col("found")[k - 1]["d"])
    asking = placed.select("cell", "place", *axes).join(near.select("place", radius.alias("radius")), "place")
    asking = asking.select("cell", "place", *axes, "radius")
    kinds = ", ".join(f"{a} {places.schema[a].dataType.simpleString()}" for a in axes)
    visits = write_and_read(asking.mapInArrow(look_around, f"cell long, place long, {kinds}"), fresh_dir(spark, "visits"))
    both = near.unionByName(_search(visits, members, axes, k))
    return both.groupBy("place").agg(F.flatten(F.collect_list("found")).alias("found")).select("place", _first(F.col("found"), k).alias("found"))


ship_with_tasks(__name__)

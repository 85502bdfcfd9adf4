"""Co-occurrence counts of item pairs without emitting pairs per basket.

For baskets (e.g. the set of moves a creature can learn) the number of
baskets containing both ``a`` and ``b`` is the entry ``(a, b)`` of ``AᵀA``,
where ``A`` is the basket-by-item incidence matrix.  Each Spark partition
holds whole baskets (one row per basket, its distinct items as an array) and
multiplies its block of ``A`` with numpy; only the non-zero upper-triangle
entries of its partial ``AᵀA`` leave the task, and a final aggregate sums the
partials.  The per-task state is a matrix over the items seen in that
partition (bounded by the item catalogue, not by the number of baskets), and
a hot basket contributes one row, never a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from nestlake.session import ship_with_tasks

# Baskets multiplied at once inside a task; bounds the dense block in memory.
BLOCK_ROWS = 4096


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[tuple, int] = {}
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            chunk = batch["items"].iloc[start:start + BLOCK_ROWS]
            lists = [list(x) for x in chunk if x is not None and len(x) > 1]
            if not lists:
                continue
            flat = [v for x in lists for v in x]
            values = np.array(flat, dtype=str) if isinstance(flat[0], str) else np.array(flat, dtype=np.int64)
            vocab, codes = np.unique(values, return_inverse=True)
            rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            a = np.zeros((len(lists), len(vocab)), dtype=np.float32)
            a[rows, codes] = 1.0
            prod = a.T @ a
            i, j = np.nonzero(np.triu(prod, k=1))
            for x, y, c in zip(vocab[i].tolist(), vocab[j].tolist(), prod[i, j].tolist()):
                key = (x, y)
                totals[key] = totals.get(key, 0) + int(round(c))
    if totals:
        keys = list(totals)
        yield pd.DataFrame(
            {"item_a": [k[0] for k in keys], "item_b": [k[1] for k in keys], "n": list(totals.values())}
        )


def cooccurrence_counts(baskets: DataFrame, items: str = "items") -> DataFrame:
    """``(item_a, item_b, n)`` with ``item_a < item_b``: baskets holding both.

    ``baskets`` has one row per basket and an array column of its distinct
    items (strings or integers, no nulls).
    """
    item_type = baskets.schema[items].dataType.elementType
    out_type = StringType() if isinstance(item_type, StringType) else LongType()
    schema = StructType(
        [StructField("item_a", out_type), StructField("item_b", out_type), StructField("n", LongType())]
    )
    partial = baskets.select(F.col(items).alias("items")).mapInPandas(_partial_counts, schema)
    return partial.groupBy("item_a", "item_b").agg(F.sum("n").cast("bigint").alias("n"))


ship_with_tasks(__name__)

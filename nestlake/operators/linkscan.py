"""Every resource link inside nested documents, with its field path.

The schema is walked once to list the paths of all links at any depth.  Each
path then reads its own leaves only and unnests its arrays one after another.

Paths use ``.`` between fields and ``[]`` after arrays, e.g.
``moves[].version_group_details[].version_group``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from nestlake.schemas import LINK


def link_paths(dtype: DataType, path: str = "") -> Iterator[str]:
    """The paths of all links within a type."""
    if isinstance(dtype, ArrayType):
        yield from link_paths(dtype.elementType, f"{path}[]")
    elif isinstance(dtype, StructType):
        if [(f.name, f.dataType) for f in dtype.fields] == [(f.name, f.dataType) for f in LINK.fields]:
            yield path
        else:
            for f in dtype.fields:
                yield from link_paths(f.dataType, f"{path}.{f.name}" if path else f.name)


def links_at(df: DataFrame, path: str) -> DataFrame:
    """``(path, name, url)`` for each non-null link at one path."""
    top, *nested = path.split("[]")
    df = df.select(F.col(top).alias("x"))
    for below in nested:
        fields = [name for name in below.split(".") if name]
        df = df.select(F.explode(reduce(lambda value, name: value.getField(name), fields, F.col("x"))).alias("x"))
    return df.where(F.col("x").isNotNull()).select(F.lit(path).alias("path"), "x.name", "x.url")


def link_occurrences(df: DataFrame, wanted: Callable[[str], bool] | None = None) -> DataFrame:
    """``(path, name, url)`` for each non-null link anywhere in ``df`` at the ``wanted`` paths or all."""
    frames = [links_at(df, path) for path in link_paths(df.schema) if wanted is None or wanted(path)]
    if not frames:
        return df.sparkSession.createDataFrame([], "path string, name string, url string")
    return reduce(DataFrame.unionByName, frames)

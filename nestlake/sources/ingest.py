"""Raw ingest: landed document lines -> raw nested Parquet tables.

Bodies are parsed JVM-side with ``from_json`` and the declared schema of their
kind: field names match exactly (case matters), missing keys and JSON nulls
become nulls, unknown keys are ignored, arrays keep their order.  One load
stamp is put on every row of a run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlake.functions.scalars import stamp_column
from nestlake.schemas import DOC_SCHEMAS


def parse_documents(landed: DataFrame, kind: str, stamp: F.Column | None = None) -> DataFrame:
    """Typed raw rows of one kind from landed lines; ``stamp`` defaults to the run stamp."""
    schema = DOC_SCHEMAS[kind]
    docs = landed.where(F.col("kind") == kind).select(
        F.from_json("body", schema, {"mode": "PERMISSIVE"}).alias("doc"),
        *( [stamp.alias("dtinsert")] if stamp is not None else [] ),
    )
    cols = [F.col("doc").getField(f.name).alias(f.name) for f in schema.fields]
    if stamp is None:
        return docs.select(*cols)
    return docs.select(*cols, "dtinsert")


def raw_rows(landed: DataFrame, kind: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Raw table rows for ``kind``: parsed documents plus one run stamp."""
    return parse_documents(landed, kind, stamp_column(run_ts))

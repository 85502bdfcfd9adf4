"""Removal of lines that many documents share: menus, notices, licence headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.llm.columns import SPACES, ascii_lower, let
from nestlake.session import fresh_dir
from nestlake.sources.tables import read_table, write_and_read


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def shared_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """``(doc, positions)``: which lines of each document to drop, counted from 0.

    Lines are compared without outer white space and with A-Z lower-cased.  A
    line of at least ``min_chars`` characters that ``min_docs`` or more
    documents hold is dropped from all but the one with the largest key.
    Rows with the same key count as one document.

    Lines travel as 128-bit digests.  They are written once, so that counting
    and joining read them back; a digest found everywhere then only makes a
    skewed join, which adaptive execution splits.
    """
    spark = docs.sparkSession
    found = (
        docs.select(F.col(key).alias("doc"), F.posexplode(_lines(F.col(text))).alias("pos", "line"))
        .select("doc", "pos", ascii_lower(F.btrim("line", F.lit(SPACES))).alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc", "pos", F.unhex(F.md5("line")).alias("digest"))
    )
    found = write_and_read(found, fresh_dir(spark, "lines"))
    common = (
        found.groupBy("digest")
        .agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("digest", "keeper")
    )
    common = write_and_read(common, fresh_dir(spark, "common-lines"))
    return (
        found.join(common, "digest")
        .where(F.col("doc") < F.col("keeper"))
        .groupBy("doc")
        .agg(F.collect_set("pos").alias("positions"))
    )


def _without(lines: Column, positions: Column) -> Column:
    """``lines`` without those at ``positions``, by one merge of both in order of position."""
    marks = F.transform(positions, lambda p: F.struct(p.alias("i"), F.lit(0).alias("is_line"), F.lit("").alias("line")))
    rows = F.transform(lines, lambda x, i: F.struct(i.alias("i"), F.lit(1).alias("is_line"), x.alias("line")))

    def kept(merged: Column) -> Column:
        return F.filter(
            merged,
            lambda x, j: (x["is_line"] == 1) & ~F.coalesce(F.get(merged, j - 1)["is_line"] == 0, F.lit(False)),
        )

    return F.transform(let(F.sort_array(F.concat(marks, rows)), kept), lambda x: x["line"])


def drop_shared_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """``docs`` with shared lines taken out of the text, as ``(document, n_lines, n_dropped)``.

    ``document`` is a struct of all columns of ``docs``, so extra columns of any
    name pass through.  A document without shared lines keeps its text as it is
    (null stays null); one that loses all its lines has an empty text.
    ``n_lines`` counts lines before dropping; a null or empty text is one line.
    """
    drops = shared_lines(docs, key, text, min_chars, min_docs)
    whole = docs.select(F.struct("*").alias("document"), F.col(key).alias("_doc"))
    old = F.col("document")[text]
    new = F.when(F.col("positions").isNull(), old).otherwise(F.array_join(_without(_lines(old), F.col("positions")), "\n"))
    return whole.join(drops, F.col("_doc") == F.col("doc"), "left").select(
        F.struct(*(new.alias(c) if c == text else F.col("document")[c].alias(c) for c in docs.columns)).alias("document"),
        F.size(_lines(old)).cast("long").alias("n_lines"),
        F.when(F.col("positions").isNull(), 0).otherwise(F.size("positions")).cast("long").alias("n_dropped"),
    )


def document_lines(spark, root: str) -> DataFrame:
    """Per document: lines, dropped lines and the digest of the text that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("document.text", F.lit("")), 256).alias("kept_sha256"),
    )

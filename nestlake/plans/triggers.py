"""Jobs over localised evolution-trigger labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.sources.tables import read_table

DEFAULT_LANGUAGES = ("en", "fr", "de", "es", "ja")


def trim_space(col: Column) -> Column:
    """Strip outer white space, Unicode spaces included (``F.trim`` strips only ASCII spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def labels(trigger_raw: DataFrame) -> DataFrame:
    n = trigger_raw.select("id", F.explode("names").alias("n"))
    return n.select("id", F.col("n.language.name").alias("language"), F.col("n.name").alias("label"))


def trigger_label_pivot(spark: SparkSession, root: str, languages: tuple[str, ...] = DEFAULT_LANGUAGES) -> DataFrame:
    """One row per trigger with one label column per language."""
    raw = read_table(spark, root, "trigger_raw")
    names = raw.groupBy(F.col("id").alias("evol_trigger_id")).agg(F.min("name").alias("name"))
    lab = labels(raw).where(F.col("language").isin(list(languages)) & F.col("label").isNotNull())
    pivot = lab.groupBy(F.col("id").alias("evol_trigger_id")).pivot("language", list(languages)).agg(
        F.min(trim_space(F.col("label")))
    )
    out = names.join(pivot, "evol_trigger_id", "left")
    return out.select(
        "evol_trigger_id", "name", *[F.col(f"`{lang}`").alias("label_" + lang.replace("-", "_")) for lang in languages]
    )


def missing_translations(spark: SparkSession, root: str) -> DataFrame:
    """Triggers lacking a non-blank label in a language that some trigger has."""
    raw = read_table(spark, root, "trigger_raw")
    lab = labels(raw)
    languages = lab.where(F.col("language").isNotNull()).select("language").distinct()
    triggers = raw.select(F.col("id").alias("evol_trigger_id")).distinct()
    present = lab.where(F.length(trim_space(F.col("label"))) > 0).select(
        F.col("id").alias("evol_trigger_id"), "language"
    ).distinct()
    # Every combination of a trigger and a language is a candidate for the result.
    wanted = triggers.crossJoin(languages)
    return wanted.join(present, ["evol_trigger_id", "language"], "left_anti")

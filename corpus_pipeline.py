"""From crawled documents to training tokens, in five stages.

Each stage reads what its predecessor kept as Parquet, so a failed stage starts
again from files and not from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.llm import decontamination, line_dedup, pieces, quality_classifier, similarity_join
from nestlake.session import fresh_dir
from nestlake.sources.tables import read_table, write_and_read


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_classifier.fit_quality(docs, quality_classifier.training_labels(spark, sf_dir))
    score = "_" * max(map(len, docs.columns)) + "score"  # a name that no column has
    scored = quality_classifier.score_quality(docs, model, score=score)
    return scored.where(F.col(score) >= quality_classifier.THRESHOLD).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    out = line_dedup.drop_shared_lines(docs).select("document.*")
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    first = similarity_join.near_duplicates(docs).where(F.col("doc_id") == F.col("class_id"))
    return docs.join(first.select("doc_id"), "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into piece ids."""
    table = pieces.load_pieces(pieces.tokenizer_path())
    return pieces.encode_texts(docs, table).select("doc_id", "lang", "source", "pieces")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents that all stages keep."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), fresh_dir(spark, name.replace(" ", "-")))
    return docs

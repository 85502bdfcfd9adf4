"""Near-duplicate texts: pairs whose sets of word n-grams overlap by a Jaccard similarity.

MinHash bands propose candidates, whole n-gram sets confirm them.  Texts with
the same set form one class and are compared once.  Classes that share bands are
brought together in blocks, and a block counts links without listing pairs, so a
crowd of copies costs no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.llm.textarrays import SpanHashes, find_words, mix, ngram_hashes, slices, text_bytes
from nestlake.operators.graph import connected_components
from nestlake.session import fresh_dir, ship_with_tasks
from nestlake.sources.tables import read_table, write_and_read

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.995
MOST_HASHES = 128
#: Classes that are compared in one task at a time, about.
BLOCK = 400


def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band that find a pair of the given similarity with probability ``recall``.

    More rows propose fewer wrong pairs but need more bands; the most rows that
    ``most_hashes`` allow are taken.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        agree = similarity**rows
        bands = 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - agree))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("no bands reach this recall with so few hashes")
    return best


def ngram_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as sorted hashes, and where each text's begin (one entry more).

    A text of fewer than ``size`` words has one n-gram, all its words; one
    without words has none.
    """
    data, bounds = text_bytes(column)
    starts, stops, first = find_words(data, bounds)
    words = SpanHashes(data).of(starts, stops)
    grams, begin = ngram_hashes(words, first, size)
    text = np.repeat(np.arange(len(column)), np.diff(begin))
    counts = np.diff(first)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            at = first[short]
            total = np.full(len(short), n, np.uint64)
            for k in range(n):
                total = mix(total + words[at + k])
            grams, text = np.append(grams, total), np.append(text, short)
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def sketch_texts(docs: DataFrame, key: str, text: str, size: int, bands: int, rows: int) -> DataFrame:
    """``(id, low, high, bands)`` per text with a word: a 128-bit digest of its n-gram set, and a hash for each band."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            grams, begin = ngram_sets(part.column(text), size)
            some = np.flatnonzero(np.diff(begin))
            if not len(some):
                continue
            at = begin[some]
            low, high = np.add.reduceat(mix(grams + np.uint64(1)), at), np.add.reduceat(mix(grams + np.uint64(2)), at)
            hashes = np.zeros((len(some), bands), np.uint64)
            for b in range(bands):
                for r in range(rows):
                    hashes[:, b] = mix(hashes[:, b] + np.minimum.reduceat(grams * factors[b * rows + r], at))
            offsets = np.arange(len(some) + 1, dtype=np.int32) * bands
            yield pa.RecordBatch.from_arrays(
                [part.column(key).take(pa.array(some)), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.ravel().view(np.int64)))],
                names=["id", "low", "high", "bands"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"id {kind}, low long, high long, bands array<long>")


def similar_pairs(grams: np.ndarray, begin: np.ndarray, similarity: float, columns: int = 4096) -> np.ndarray:
    """Which texts of a block are similar, as a symmetric matrix; sizes and overlaps are exact."""
    n = len(begin) - 1
    text = np.repeat(np.arange(n), np.diff(begin))
    _, gram, uses = np.unique(grams, return_inverse=True, return_counts=True)
    shared = uses[gram] > 1
    text, gram = text[shared], np.unique(gram[shared], return_inverse=True)[1]
    order = np.argsort(gram, kind="stable")
    text, gram = text[order], gram[order]
    overlap = np.zeros((n, n), np.float32)
    for at in range(0, int(gram[-1]) + 1 if len(gram) else 0, columns):
        lo, hi = np.searchsorted(gram, [at, at + columns])
        holds = np.zeros((n, columns), np.float32)
        holds[text[lo:hi], gram[lo:hi] - at] = 1
        overlap += holds @ holds.T
    sizes = np.diff(begin)
    union = sizes[:, None] + sizes[None, :] - overlap
    out = overlap >= similarity * union - 1e-6
    np.fill_diagonal(out, False)
    return out


def _roots(links: np.ndarray) -> np.ndarray:
    """The first text that each one is connected to within a block."""
    label = np.arange(len(links))
    while True:
        near = np.where(links, label[None, :], len(links)).min(axis=1, initial=len(links))
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def place_classes(classes: DataFrame, buckets: DataFrame, groups: DataFrame, block: int) -> DataFrame:
    """Where the members of each group of candidates are compared: ``(vertex, copies, band, bands, block, part, parts)``.

    ``buckets`` holds each band hash that several ``classes`` share, with its
    ``first`` class and their number ``n``; ``groups`` are the classes that
    buckets chain together.  What needs more than one block is cut into parts, of
    which every two meet.

    A group is compared as a whole (``band`` is -1) or bucket by bucket,
    whichever sends fewer texts.  A crowd of near-copies shares most of its
    buckets and stays whole; a long chain, whose members only resemble their
    neighbours, is compared in its buckets, so that its cost grows with its length.
    """
    parts = F.ceil(F.col("n") / block)
    by_bucket = (
        buckets.join(groups, F.col("first") == F.col("vertex"))
        .groupBy("component")
        .agg(F.sum(F.col("n") * parts).alias("sent"))
    )
    plans = (
        groups.groupBy("component")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(by_bucket, "component")
        .select("component", parts.alias("parts"), (F.col("n") * parts > F.col("sent")).alias("chained"))
    )
    members = groups.join(plans, "component").join(classes.select(F.col("rep").alias("vertex"), "copies", "bands"), "vertex")
    n_blocks = max(1, groups.count() // block)

    def place(rows: DataFrame, unit: Column) -> DataFrame:
        """Small units share a block."""
        several = F.col("parts") > 1
        return rows.select(
            "vertex", "copies", "band", "bands",
            F.concat_ws(
                ":", "band", F.when(several, unit.cast("string")).otherwise(F.concat(F.lit("#"), F.pmod(F.xxhash64(unit), F.lit(n_blocks))))
            ).alias("block"),
            F.when(several, F.pmod(F.xxhash64("vertex"), F.col("parts"))).otherwise(0).alias("part"),
            "parts",
        )

    whole = members.where(~F.col("chained")).withColumn("band", F.lit(-1)).withColumn("bands", F.lit(None).cast("array<long>"))
    chained = members.where("chained").drop("parts").select("*", F.posexplode("bands").alias("band", "hash"))
    chained = chained.join(buckets.select("band", "hash", parts.alias("parts")), ["band", "hash"])
    return place(whole, F.col("component")).unionByName(place(chained, F.col("hash")))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = NGRAM, similarity: float = SIMILARITY,
    recall: float = RECALL, block: int = BLOCK,
) -> DataFrame:
    """``(key, class_id, n_links)`` for each document.

    ``n_links`` counts the other documents whose n-gram sets have at least the
    given Jaccard similarity with this one's; ``class_id`` is the least key that
    a chain of links leads to.  Documents without a word link to nothing.  A
    repeated row gets a row again but counts once; a key must not stand for
    different texts.

    A pair at the similarity itself is found with probability ``recall``, closer
    pairs more surely, and none below it is reported.
    """
    spark = docs.sparkSession
    bands, rows = choose_bands(similarity, recall)
    sketches = write_and_read(sketch_texts(docs, key, text, size, bands, rows), fresh_dir(spark, "sketches"))
    classes = write_and_read(
        sketches.groupBy("low", "high").agg(F.min("id").alias("rep"), F.count_distinct("id").alias("copies"), F.first("bands").alias("bands")),
        fresh_dir(spark, "classes"),
    )

    # A bucket ties its classes to the first of them, so its size adds no pairs.
    buckets = classes.select("rep", F.posexplode("bands").alias("band", "hash"))
    full = buckets.groupBy("band", "hash").agg(F.min("rep").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    full = write_and_read(full, fresh_dir(spark, "buckets"))
    ties = buckets.join(full, ["band", "hash"]).where(F.col("rep") != F.col("first")).select("rep", "first").distinct()
    groups = write_and_read(connected_components(ties, "rep", "first"), fresh_dir(spark, "groups"))

    placed = write_and_read(place_classes(classes, full, groups, block), fresh_dir(spark, "placed"))

    def compare(table: pa.Table) -> pa.Table:
        once = np.unique(table.column("vertex").to_numpy(), return_index=True)[1]
        table = table.take(pa.array(once)).combine_chunks()
        sets = ngram_sets(table.column("text").combine_chunks(), size)
        links = similar_pairs(*sets, similarity)
        parts = table.column("part").to_numpy()
        if table.column("a")[0].as_py() != table.column("b")[0].as_py():
            links &= parts[:, None] != parts[None, :]
        band = table.column("band")[0].as_py()
        if band >= 0:  # a pair counts in the first band that it shares
            hashes = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            links &= hashes[:, None, band] == hashes[None, :, band]
            for earlier in range(band):
                links &= hashes[:, None, earlier] != hashes[None, :, earlier]
        ids = table.column("vertex")
        return pa.table(
            {"vertex": ids, "links": (links @ table.column("copies").to_numpy()).astype(np.int64), "root": ids.take(pa.array(_roots(links)))}
        )

    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    kind = docs.schema[key].dataType.simpleString()
    found = (
        docs.select(F.col(key).alias("vertex"), F.col(text).alias("text"))
        .join(placed, "vertex")
        .withColumn("other", meets)
        .select("block", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "part", "vertex", "copies", "band", "bands", "text")
        .groupBy("block", "a", "b")
        .applyInArrow(compare, f"vertex {kind}, links long, root {kind}")
    )
    found = write_and_read(found, fresh_dir(spark, "links"))
    chains = connected_components(found.where(F.col("vertex") != F.col("root")).select("vertex", "root").distinct(), "vertex", "root")
    linked = found.groupBy("vertex").agg(F.sum("links").alias("links")).withColumnRenamed("vertex", "rep")
    known = (
        classes.drop("bands")
        .join(linked, "rep", "left")
        .join(chains.withColumnRenamed("vertex", "rep"), "rep", "left")
        .select(
            "low", "high", F.coalesce("component", "rep").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    known = write_and_read(known, fresh_dir(spark, "known"))
    wordless = docs.select(F.col(key).alias("id")).join(sketches.select("id"), "id", "left_anti")
    return (
        sketches.select("id", "low", "high")
        .join(known, ["low", "high"])
        .select(F.col("id").alias(key), "class_id", "n_links")
        .unionByName(wordless.select(F.col("id").alias(key), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
    )


def document_duplicates(spark, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, root, "documents"))


ship_with_tasks(__name__)

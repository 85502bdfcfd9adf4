"""How far the sources of each language differ in their words, and by which words.

Word frequencies of two sources, or of a source and its whole language, are
compared term by term with the triangular discrimination (p - q)^2 / (p + q),
in whole numbers, so that results are exact and the same however the work is
split.

The words that set a source apart most are found without sorting all of them:
a term can't be among the first k if k others have a count at least as high in
the source, one at most as high in the language, and come earlier in the
alphabet.  Tasks keep only the terms with fewer such rivals (their skyband);
these are merged, thinned once more, and only then valued and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestlake.llm.textarrays import lower_bytes, slices, text_bytes
from nestlake.session import fresh_dir, ship_with_tasks
from nestlake.sources.tables import read_table, write_and_read

#: Documents of a language that must hold a term for it to count.
LEAST_DOCS = 10
#: Words listed for each source.
TOP = 10
#: A frequency of one, as a whole number.
SCALE = 1_000_000_000
#: Terms that a task compares at a time, and rows of one source that it gathers before it thins them.
BLOCK, GATHERED = 1 << 9, 1 << 13


def _find_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The terms of some texts, A-Z lower-cased, and the number of the text that each is in.

    Terms are runs of ASCII letters and of characters beyond ASCII.
    """
    data = lower_bytes(data)
    inside = ((data >= 97) & (data <= 122)) | (data >= 128)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (~np.append(False, inside)[:-1] | edge[:-1]))
    stops = np.flatnonzero(inside & (~np.append(inside, False)[1:] | edge[1:])) + 1
    sizes = stops - starts
    ends = np.concatenate([[0], np.cumsum(sizes)])
    letters = data[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
    terms = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters)])
    return terms, np.searchsorted(bounds, starts, "right") - 1


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: how often a term occurs, and in how many documents, for ``(lang, source, text)`` rows."""
    names = ["lang", "source", "term", "n", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            terms, doc = _find_terms(*text_bytes(part.column("text")))
            terms = terms.dictionary_encode()
            kinds = max(len(terms.dictionary), 1)
            held, n = np.unique(doc * kinds + terms.indices.to_numpy(), return_counts=True)
            doc, term = np.divmod(held, kinds)
            langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            rows, which = np.unique(group[doc] * kinds + term, return_inverse=True)
            group, term = np.divmod(rows, kinds)
            lang, source = np.divmod(group, max(len(sources.dictionary), 1))
            columns = [x.dictionary.take(pa.array(at)) for x, at in ((langs, lang), (sources, source), (terms, term))]
            n, held = np.bincount(which, n, len(rows)).astype(np.int64), np.bincount(which, minlength=len(rows))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n), pa.array(held.astype(np.int64))], names=names)

    counted = docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _scaled(count: np.ndarray, whole: int) -> np.ndarray:
    """1 + floor(SCALE * count / whole), digit by digit so that no product overflows."""
    out, rest = np.divmod(count, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + more
    return out + 1


def _frequency(count: str, total: str, kinds: str) -> Column:
    """A term's smoothed frequency: what ``_scaled`` gives, with decimals."""
    return F.expr(
        f"1 + (cast({SCALE} as decimal(10, 0)) * cast({count} + 2 as decimal(19, 0))) div cast({total} + 2 * {kinds} as decimal(19, 0))"
    )


def _sum_divergences(kept: DataFrame, groups: dict[str, list[tuple[str, int, int]]]) -> DataFrame:
    """``(lang, one, other, value)``: the divergence of every two sources of a language, summed over its terms.

    ``one`` and ``other`` are places in ``groups``, the sources of each language
    with their total and the number of terms.  Each task sends one sum for each pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(x), len(x)), np.int64) for lang, x in groups.items()}
        places = {lang: {source: i for i, (source, *_) in enumerate(x)} for lang, x in groups.items()}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = np.flatnonzero(langs.indices.to_numpy() == code)
                members = groups[lang]
                step = max(1, (1 << 20) // len(members))
                for at in range(0, len(rows), step):
                    lists = batch.column("sources").take(pa.array(rows[at : at + step]))
                    found = lists.flatten()
                    column = found.field("source").dictionary_encode()
                    column = np.array([places[lang][s] for s in column.dictionary.to_pylist()], np.int64)[column.indices.to_numpy()]
                    counts = np.zeros((len(members), len(lists)), np.int64)
                    counts[column, np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())] = found.field("n").to_numpy()
                    p = np.stack([_scaled(c + 2, total + 2 * kinds) for c, (_, total, kinds) in zip(counts, members)])
                    for i in range(len(members) - 1):
                        sums[lang][i, i + 1 :] += ((p[i] - p[i + 1 :]) ** 2 // (p[i] + p[i + 1 :])).sum(axis=1)
        for lang, matrix in sums.items():
            one, other = np.nonzero(matrix)
            columns = [pa.array([lang] * len(one), pa.string()), *(pa.array(x) for x in (one, other, matrix[one, other]))]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "one", "other", "value"])

    sums = kept.select("lang", "sources").mapInArrow(run, "lang string, one long, other long, value long")
    return sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))


def skyband(high: np.ndarray, low: np.ndarray, k: int) -> np.ndarray:
    """Which rows have fewer than ``k`` rows before them with ``high`` at least and ``low`` at most their own.

    Rivals are counted among the rows kept so far: if ``k`` rows come before one,
    so do ``k`` of those that are kept.
    """
    kept = np.zeros(0, np.int64)
    before = np.triu(np.ones((BLOCK, BLOCK), bool), 1)
    for at in range(0, len(high), BLOCK):
        h, l = high[at : at + BLOCK], low[at : at + BLOCK]
        rivals = ((h[:, None] >= h) & (l[:, None] <= l) & before[: len(h), : len(h)]).sum(axis=0)
        for k_at in range(0, len(kept), 1 << 13):
            some = kept[k_at : k_at + (1 << 13)]
            rivals += ((high[some, None] >= h) & (low[some, None] <= l)).sum(axis=0)
        kept = np.concatenate([kept, at + np.flatnonzero(rivals < k)])
    return kept


def _keep_skybands(rows: DataFrame, k: int) -> DataFrame:
    """Of ``(lang, source, term, n, lang_n)`` rows, those that each partition can't rule out of a source's first ``k``."""
    schema = rows.schema

    def thin(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        table = table.take(pc.sort_indices(table.column("term")))
        kept = skyband(table.column("n").to_numpy(), table.column("lang_n").to_numpy(), k)
        return table.take(pa.array(kept)).combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[tuple[str, str], list[pa.RecordBatch]] = {}
        limits: dict[tuple[str, str], int] = {}
        for batch in batches:
            langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            codes = langs.indices.to_numpy().astype(np.int64) * max(len(sources.dictionary), 1) + sources.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            cuts = np.flatnonzero(np.append(True, np.diff(codes[order]) > 0)) if len(order) else order
            for a, b in zip(cuts, np.append(cuts[1:], len(order))):
                part = batch.take(pa.array(order[a:b]))
                group = part.column("lang")[0].as_py(), part.column("source")[0].as_py()
                gathered.setdefault(group, []).append(part)
                if sum(x.num_rows for x in gathered[group]) >= limits.get(group, GATHERED):
                    gathered[group] = [thin(gathered[group])]
                    limits[group] = 2 * gathered[group][0].num_rows + GATHERED
        for parts in gathered.values():
            yield thin(parts)

    return rows.mapInArrow(run, schema)


def audit_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = LEAST_DOCS, top: int = TOP
) -> DataFrame:
    """Compare the words of all sources within each language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part ``pair`` the item is another source of the language, and the value
    the divergence of the two over all terms.  In part ``term`` it is a word
    that is more frequent in the source than in the language, with its share of
    the divergence between them; only the first ``top`` are listed.  Ranks go
    by value, the greatest first, then by item.

    Terms are those that at least ``least_docs`` documents of the language hold.
    Null texts, languages and sources are read as empty text.  A source without
    any term is compared like the others; where the language has none, values
    are 0.  A source that is alone in its language has no pairs.  Repeated
    rows count as often as they occur, and other columns are ignored.

    The list of sources goes to every task; the result has one row for every two of them.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = count_terms(docs)
    kept = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    kept = write_and_read(kept.where(F.col("docs") >= least_docs).drop("docs"), fresh_dir(spark, "terms"))
    rows = kept.select("lang", F.explode("sources").alias("s"), "term", "lang_n").select("lang", "s.source", "term", "s.n", "lang_n")

    kinds = kept.groupBy("lang").agg(F.count("term").alias("kinds"), F.sum("lang_n").alias("lang_total"))
    totals = rows.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kinds, "lang", "left")
    groups = groups.select("lang", "source", *(F.coalesce(c, zero).alias(c) for c in ("total", "kinds", "lang_total")))
    members: dict[str, list[tuple[str, int, int]]] = {}
    listed = [tuple(r) for r in groups.orderBy("lang", "source").collect()]
    for name, member, total, n_kinds, _ in listed:
        members.setdefault(name, []).append((member, total, n_kinds))
    places = [(name, member, i) for name, x in members.items() for i, (member, *_) in enumerate(x)]
    places = spark.createDataFrame(places, "lang string, source string, place long")

    sums = _sum_divergences(kept, members)
    both = sums.select("lang", F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))).alias("p"), "value")
    others = places.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = places.withColumnRenamed("place", "one").join(others, "lang").where(F.col("one") != F.col("other"))
    pairs = pairs.join(both.select("lang", "p.*", "value"), ["lang", "one", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", zero).alias("value"))

    merged = _keep_skybands(_keep_skybands(rows, top).repartition("lang", "source"), top)
    groups = spark.createDataFrame(listed, groups.schema)
    p, q = _frequency("n", "total", "kinds"), _frequency("lang_n", "lang_total", "kinds")
    terms = merged.join(groups, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q")).where("p > q")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(terms).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_sources(spark, root: str) -> DataFrame:
    """How far the sources of all documents differ within each language, and by which words."""
    return audit_sources(read_table(spark, root, "documents"))


ship_with_tasks(__name__)

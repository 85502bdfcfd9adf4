"""Documents that hold benchmark items, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed slots.  Windows
of template words that a document and an item share are found by hash.  A match
counts only if the slots agree: wherever the item has one value, the document
must have one value too.

Whether a capitalised word is a name can't be told where a sentence begins, and
where one begins depends on what stands before.  So texts are compared in three
readings: such words are names except at the beginning, everywhere, or nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlake.llm.textarrays import SpanHashes, find_words, ngram_hashes, slices, text_bytes
from nestlake.session import fresh_dir, ship_with_tasks
from nestlake.sources.tables import read_table, write_and_read

WINDOW = 8
#: A window needs this many words that aren't slots.
LEAST_LITERALS = 4
#: The share of an item's windows that a document must hold.
LEAST_SHARE = 0.5
#: Windows of documents are first looked up in a bitmap of this many bits, as a power of two.
BITMAP_BITS = 22

#: Where capitalised words are names.
INSIDE, EVERYWHERE, NOWHERE = READINGS = range(3)
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
#: Words that name a unit when they follow a number.
UNITS = """
    mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg gram grams kilogram kilograms oz ounce
    ounces lb lbs pound pounds ton tons tonne tonnes ml l litre litres liter liters gallon gallons s sec second seconds
    min minute minutes h hour hours day days week weeks month months year years cent cents dollar dollars euro euros
    usd eur gbp percent % degree degrees c f v volt volts w watt watts kw j joule joules hz n pa kph mph
""".split()
_NUMBER_BYTES = np.isin(np.arange(256), list(b"0123456789.,:/%-+"))
_WORD_BYTES = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), ord("%")])


@dataclass(frozen=True)
class Template:
    """The words of some texts with slots replaced, and what stood in each slot (0 for other words)."""

    words: np.ndarray
    values: np.ndarray
    first: np.ndarray


def templates_of(column: pa.Array) -> list[Template]:
    """The template of each reading.

    Words are compared without outer punctuation and without regard to the case of A-Z and À-Þ.

    A number has digits and signs only.  A name begins with a capital and
    goes on in small letters; the reading says where.  A unit follows a number.
    Words of punctuation alone are left out.
    """
    data, bounds = text_bytes(column)
    starts, stops, first = find_words(data, bounds)
    real = np.concatenate([[0], np.cumsum(_WORD_BYTES[data])])
    some = real[stops] > real[starts]
    ends_sentence = np.isin(data[stops - 1], list(b".!?:")) if len(stops) else some
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    first = np.concatenate([[0], np.cumsum(some)])[first]
    begins = np.ones(len(starts), bool)
    begins[1:] = ends_sentence[:-1] | (lines[starts[1:]] > lines[stops[:-1]])
    starts, stops, begins = starts[some], stops[some], begins[some]
    begins[first[:-1][np.diff(first) > 0]] = True
    at = np.flatnonzero(_WORD_BYTES[data])
    inner = np.searchsorted(at, starts), np.searchsorted(at, stops) - 1
    starts, stops = (at[inner[0]], at[inner[1]] + 1) if len(starts) else (starts, stops)

    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    capital = latin | ((data >= 65) & (data <= 90))
    small = np.where(capital, data + np.uint8(32), data)
    words = SpanHashes(small).of(starts, stops)
    numeral = np.concatenate([[0], np.cumsum(_NUMBER_BYTES[data])])
    capitals = np.concatenate([[0], np.cumsum(capital)])
    wide = (data[starts] == 0xC3).astype(int) if len(starts) else starts
    number = numeral[stops] - numeral[starts] == stops - starts
    name = (capitals[starts + wide + 1] > capitals[starts]) & (capitals[stops] == capitals[starts] + 1) & (stops - starts > 1 + wide)
    listed, edges = text_bytes(pa.array(UNITS))
    unit = np.isin(words, SpanHashes(listed).of(edges[:-1], edges[1:]))
    unit[1:] &= number[:-1]
    unit[first[:-1][first[:-1] < len(unit)]] = False
    out = []
    for names in (name & ~begins, name, np.zeros(len(name), bool)):
        kinds = np.where(number, NUMBER, np.where(names, NAME, np.where(unit, UNIT, np.uint64(0))))
        out.append(Template(np.where(kinds > 0, kinds, words), np.where(kinds > 0, words, np.uint64(0)), first))
    return out


def _windows(part: pa.Array, lengths: list[int], bitmap: np.ndarray | None = None):
    """Per reading and length, the texts, places, hashes and slot values of windows with enough other words."""
    for reading, found in zip(READINGS, templates_of(part)):
        literal = np.concatenate([[0], np.cumsum(found.values == 0)])
        for length in lengths:
            hashes, begin = ngram_hashes(found.words, found.first, length)
            text = np.repeat(np.arange(len(part)), np.diff(begin))
            at = np.arange(len(hashes)) + (found.first[:-1] - begin[:-1])[text]
            ok = literal[at + length] - literal[at] >= LEAST_LITERALS
            if bitmap is not None:
                ok &= bitmap[hashes >> np.uint64(64 - BITMAP_BITS)]
            text, at, hashes = text[ok], at[ok], hashes[ok]
            slots = found.values[at[:, None] + np.arange(length)] if len(at) else np.zeros((0, length), np.uint64)
            yield reading, length, text, at - found.first[text], hashes, slots, np.diff(found.first)


def _window_rows(table: DataFrame, key: str, text: str, lengths: list[int], bitmap: np.ndarray | None, whole: bool) -> DataFrame:
    """``(id, reading, place, length, hash, slots)`` for windows; with ``whole``, shorter ones only where they are the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            for reading, length, owner, place, hashes, slots, sizes in _windows(part.column(text), lengths, bitmap):
                if whole and length < WINDOW:
                    ok = sizes[owner] == length
                    owner, place, hashes, slots = owner[ok], place[ok], hashes[ok], slots[ok]
                offsets = np.arange(len(owner) + 1, dtype=np.int32) * length
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(owner)), pa.array(np.full(len(owner), reading)), pa.array(place.astype(np.int64)), pa.array(np.full(len(owner), length)),
                     pa.array(hashes.view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(slots.ravel().view(np.int64)))],
                    names=["id", "reading", "place", "length", "hash", "slots"],
                )

    kind = table.schema[key].dataType.simpleString()
    return table.select(key, text).mapInArrow(run, f"id {kind}, reading long, place long, length long, hash long, slots array<long>")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text",
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """``(key, item, n_windows, share, n_changed)`` for documents that hold a benchmark item.

    ``share`` is the part of the item's windows that the document has with
    consistent slots, in the reading with the largest share, and ``n_changed`` how many slot values differ from the
    item's.  Items shorter than a window are sought as a whole; those with fewer
    than four words outside slots can't be told from other text and are never
    found.  Null texts hold nothing; rows that repeat a key count as one text.

    The bitmap that sifts document windows has a fixed size.  What passes is
    joined by hash, so its false hits cost time only.
    """
    spark = docs.sparkSession
    lengths = list(range(LEAST_LITERALS, WINDOW + 1))
    known = _window_rows(benchmark, item, text, lengths, None, whole=True).dropDuplicates(["id", "reading", "place", "length"])
    known = write_and_read(known, fresh_dir(spark, "benchmark-windows"))
    buckets = known.select(F.shiftrightunsigned("hash", 64 - BITMAP_BITS).alias("b")).distinct().toPandas()["b"].to_numpy(np.int64)
    bitmap = np.zeros(1 << BITMAP_BITS, bool)
    bitmap[buckets] = True
    used = sorted(r[0] for r in known.select("length").distinct().collect())
    hits = _window_rows(docs, key, text, used or [WINDOW], bitmap, whole=False)

    items = known.select(
        F.col("id").alias("item"), "reading", F.col("place").alias("item_place"), "length", "hash", F.col("slots").alias("item_slots")
    )
    totals = known.groupBy(F.col("id").alias("item"), "reading").agg(F.count(F.lit(1)).alias("total"))
    pairs = F.filter(
        F.zip_with("item_slots", "slots", lambda a, b: F.when(a != 0, F.struct(a.alias("item"), b.alias("doc")))), lambda x: x.isNotNull()
    )
    # Windows in line with each other belong to one copy of the item, whose slots are checked together.
    copies = (
        hits.join(items, ["hash", "length", "reading"])
        .groupBy("id", "item", "reading", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("slots"))
        .where(F.size(F.array_distinct("slots.item")) == F.size("slots"))
    )
    return (
        copies.groupBy("id", "item", "reading")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("long").alias("n_windows"),
            F.min(F.size(F.filter("slots", lambda x: x["item"] != x["doc"]))).cast("long").alias("n_changed"),
        )
        .join(totals, ["item", "reading"])
        .withColumn("share", F.col("n_windows") / F.col("total"))
        .where(F.col("share") >= least_share)
        .groupBy("id", "item")
        .agg(F.max(F.struct("share", "n_windows", (-F.col("n_changed")).alias("same"))).alias("best"))
        .select(F.col("id").alias(key), F.col("item").alias(item), "best.n_windows", "best.share", (-F.col("best.same")).alias("n_changed"))
    )


def contaminated_documents(spark, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


ship_with_tasks(__name__)

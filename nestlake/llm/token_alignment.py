"""How the tokens of two tokenizers correspond, text by text and over a whole corpus.

Both tokenizers cut the same bytes.  Offsets where a token of each ends cut a
text into groups; tokens whose bytes overlap are linked.  A link's weight is the
number of texts that have its pair of ids linked anywhere.

Most tokens have a twin in the other vocabulary with the same bytes.  Their
pairs are known from an array beforehand, and tasks count them in vectors of
the vocabulary's length.  Only the other pairs are counted by a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestlake.llm.byte_pairs import Merger, Ranks, load_ranks, ranks_path
from nestlake.llm.pieces import tokenizer_path
from nestlake.llm.sampling import frequent_from
from nestlake.llm.textarrays import add_text_columns, by_slot, find_sorted, mix, text_bytes
from nestlake.session import fresh_dir, ship_with_tasks
from nestlake.sources.tables import read_table, write_and_read

#: Bytes of text that a task aligns at a time.
SLICE_BYTES = 1 << 20
#: Pairs whose counts go to every task at most, the most frequent first; the others are joined.
FREQUENT = 1 << 19
#: Pairs that a task counts before it sends them.
COUNTED = 1 << 22
#: What may follow an id in the text form of an alignment.
MARKS = (",", "|", ";", "")


@dataclass(frozen=True)
class Vocabularies:
    """Two tokenizers, A by merge ranks and B by pieces.

    ``model`` is B's model file, and ``sizes`` has the length of each of its
    tokens' bytes, which lie in ``data``.  ``twin`` has for each id of A the id
    of B with the same bytes, or -1.  ``written`` has every id as decimal digits
    with each of the marks.
    """

    ranks: Ranks
    model: bytes
    data: np.ndarray
    bounds: np.ndarray
    twin: np.ndarray
    written: tuple[np.ndarray, np.ndarray]

    @property
    def width(self) -> int:
        """How many ids B has; a pair (a, b) has the number a * width + b."""
        return len(self.bounds) - 1

    @property
    def number(self) -> T.DataType:
        """The type that holds the number of any pair."""
        return T.IntegerType() if len(self.twin) * self.width < 1 << 31 else T.LongType()


def load_vocabularies(folder: str | None = None) -> Vocabularies:
    """The byte-level and the piece vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    import sentencepiece

    ranks = load_ranks(ranks_path(folder))
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(folder))
    tokens, ids = [], {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            tokens.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            tokens.append(b"")
        else:
            tokens.append(piece.replace("▁", " ").encode())
            ids[tokens[-1]] = i
    for i, token in enumerate(tokens):
        ids.setdefault(token, i)
    ids.pop(b"", None)
    whole = ranks.data.tobytes()
    twin = np.array([ids.get(whole[a:b], -1) for a, b in zip(ranks.bounds[:-1], ranks.bounds[1:])], np.int64)
    data, bounds = text_bytes(pa.array(tokens, pa.binary()))
    written = text_bytes(pa.array([f"{i}{mark}" for mark in MARKS for i in range(max(len(twin), len(tokens)))]))
    return Vocabularies(ranks, model.serialized_model_proto(), data, bounds, twin, written)


def _gather(data: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The named spans of ``data`` in a row, and where each begins (one entry more)."""
    sizes = np.diff(bounds)[which]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.arange(ends[-1]) + np.repeat(bounds[which] - ends[:-1], sizes)], ends


class Aligner:
    """Cuts texts with both tokenizers and finds their groups and links."""

    def __init__(self, both: Vocabularies):
        import sentencepiece

        self.both, self._merger = both, Merger(both.ranks)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=both.model)

    def align(self, column: pa.Array) -> list[pa.Array]:
        """The columns that ``align_texts`` adds, for a column of texts."""
        both, n = self.both, len(column)
        data, bounds = text_bytes(column)
        added = np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])  # a space stands before each text
        spaced = np.full(len(data) + added[-1], 32, np.uint8)
        spaced[np.arange(len(data)) + np.repeat(added[1:], np.diff(bounds))] = data
        data, bounds = spaced, bounds + added

        a, a_counts = self._merger.encode(data, bounds)
        pieces = self._model.encode(column.fill_null("").to_pylist(), num_threads=1)
        b_counts = np.array([len(x) for x in pieces], np.int64)
        b = np.fromiter(chain.from_iterable(pieces), np.int64, b_counts.sum())
        again, b_ends = _gather(both.data, both.bounds, b)
        b_first = b_ends[np.concatenate([[0], np.cumsum(b_counts)])]
        same = np.array([
            end > start and np.array_equal(data[start:end], again[at:to])
            for start, end, at, to in zip(bounds[:-1], bounds[1:], b_first[:-1], b_first[1:])
        ], bool)

        # From here on only texts that both tokenizers give back; ends are places in ``data``.
        a_kept, b_kept = np.repeat(same, a_counts), np.repeat(same, b_counts)
        a_ends = np.cumsum(np.diff(both.ranks.bounds)[a])[a_kept]
        b_ends = (b_ends[1:] + np.repeat(bounds[:-1] - b_first[:-1], b_counts))[b_kept]
        a, b, a_counts, b_counts = a[a_kept].astype(np.int64), b[b_kept], a_counts * same, b_counts * same
        common = a_ends[np.isin(a_ends, b_ends, assume_unique=True)]
        links = np.union1d(a_ends, b_ends)  # between two neighbours lies what one link has in common
        link_text = np.searchsorted(bounds, links) - 1
        numbers = a[np.searchsorted(a_ends, links)] * both.width + b[np.searchsorted(b_ends, links)]
        span = len(both.twin) * both.width
        pairs, times = np.unique(link_text * span + numbers, return_counts=True)
        text, pairs = np.divmod(pairs, span)

        def per_text(places: np.ndarray) -> np.ndarray:
            return np.bincount(places, minlength=n).astype(np.int64)

        def lists(values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_text(text))]).astype(np.int32)), pa.array(values))

        groups = per_text(np.searchsorted(bounds, common) - 1)
        kind = np.int32 if both.number == T.IntegerType() else np.int64
        return [
            *(pa.array(x) for x in (a_counts, b_counts, groups, per_text(link_text))),
            self._write(a, b, np.searchsorted(common, a_ends), np.searchsorted(common, b_ends), np.cumsum(groups), a_counts + b_counts),
            lists(pairs.astype(kind)), lists(times.astype(np.int32)),
        ]

    def _write(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, last: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``last`` has the end of each text's groups."""
        n = last[-1] if len(last) else 0
        a_before = np.concatenate([[0], np.cumsum(np.bincount(a_group, minlength=n))])
        b_before = np.concatenate([[0], np.cumsum(np.bincount(b_group, minlength=n))])
        final = np.zeros(n + 1, bool)
        final[last] = True  # the group before is the last of its text
        size = (len(self.both.written[1]) - 1) // len(MARKS)
        out = np.zeros(len(a) + len(b), np.int64)
        a_at, b_at = np.arange(len(a)), np.arange(len(b))
        out[a_at + b_before[a_group]] = a + size * (a_at + 1 == a_before[a_group + 1])
        ends = b_at + 1 == b_before[b_group + 1]
        out[b_at + a_before[b_group + 1]] = b + size * np.where(ends, np.where(final[b_group + 1], 3, 2), 0)
        data, ends = _gather(*self.both.written, out)
        ends = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def align_texts(docs: DataFrame, both: Vocabularies, text: str = "text") -> DataFrame:
    """``docs`` with the alignment of each whole text.

    Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (the
    ids of both in each group, like ``a1,a2|b1;a3|b2,b3``), and ``pairs`` and
    ``times``: the numbers of the different id pairs linked, and how often each is.
    The piece tokenizer puts a space before a text, so the other is given one.
    A text that is null or empty, or that the pieces don't give back byte by byte,
    has no tokens.  Columns of ``docs`` with the names of new ones give way to them.
    """
    aligners: list[Aligner] = []  # each task fills its own

    def compute(column: pa.Array, part: pa.RecordBatch) -> list:
        if not aligners:
            aligners.append(Aligner(both))
        return aligners[0].align(column)

    new = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    new += [T.StructField("groups", T.StringType())]
    new += [T.StructField("pairs", T.ArrayType(both.number)), T.StructField("times", T.ArrayType(T.IntegerType()))]
    return add_text_columns(docs, text, new, compute, SLICE_BYTES)


def count_pairs(aligned: DataFrame, both: Vocabularies) -> DataFrame:
    """``(pair, n)``: in how many texts each pair of ids is linked."""

    def rows(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n.astype(np.int64))], names=["pair", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twins, others, held = np.zeros(len(both.twin), np.int64), [], 0
        for batch in batches:
            pairs = batch.column("pairs").flatten().to_numpy()
            a, b = np.divmod(pairs, both.width)
            paired = both.twin[a] == b
            twins += np.bincount(a[paired], minlength=len(twins))
            others.append(pairs[~paired])
            held += len(others[-1])
            if held >= COUNTED:
                yield rows(*np.unique(np.concatenate(others), return_counts=True))
                others, held = [], 0
        if others:
            yield rows(*np.unique(np.concatenate(others), return_counts=True))
        a = np.flatnonzero(twins)
        yield rows(a * both.width + both.twin[a], twins[a])

    return aligned.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def weigh_links(aligned: DataFrame, both: Vocabularies, key: str, frequent: int = FREQUENT) -> DataFrame:
    """``(key, n_best, count_sum)`` for each row of ``align_texts``' result; ``key`` is different in every row.

    ``count_sum`` adds up, over a text's links, the number of texts that have
    the pair linked; ``n_best`` counts the links whose pair has the highest such
    number of its A id, ties included.  The numbers of the ``frequent`` most
    common pairs, and the highest of each A id, go to every task; the others
    are joined.  None of those is common, so that join has no hot key.

    ``aligned`` is read several times, so it should be a written table.
    """
    spark = aligned.sparkSession
    counts = write_and_read(count_pairs(aligned, both), fresh_dir(spark, "pair-counts"))
    highest = counts.groupBy(F.expr(f"pair div {both.width}").alias("a")).agg(F.max("n").alias("n")).toArrow()  # a row for each A id
    best = np.zeros(len(both.twin), np.int64)
    best[highest["a"].to_numpy()] = highest["n"].to_numpy()
    least = frequent_from(counts, frequent)
    top = counts.where(F.col("n") >= least).toArrow()
    hashes = mix(top["pair"].to_numpy().view(np.uint64))
    order = np.argsort(hashes)
    hashes, numbers = hashes[order], top["n"].to_numpy()[order]

    def look_up(batches: Iterator[pa.RecordBatch]):
        slots = by_slot(hashes)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                part = whole.slice(at, 1000)
                pairs = part.column("pairs").flatten().to_numpy().astype(np.int64)
                times = part.column("times").flatten().to_numpy().astype(np.int64)
                sizes = part.column("pairs").value_lengths().to_numpy()
                yield part.column(key), sizes, pairs, times, *find_sorted(mix(pairs.view(np.uint64)), hashes, slots)

    def add_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sizes, pairs, times, which, place in look_up(batches):
            n = np.zeros((2, len(pairs) + 1), np.int64)
            n[0, which + 1] = times[which] * (numbers[place] == best[pairs[which] // both.width])
            n[1, which + 1] = times[which] * numbers[place]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            sums = np.diff(np.cumsum(n, axis=1)[:, ends], axis=1)
            yield pa.RecordBatch.from_arrays([keys, *(pa.array(x) for x in sums)], names=[key, "n_best", "count_sum"])

    def send_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sizes, pairs, times, which, _ in look_up(batches):
            left = np.ones(len(pairs), bool)
            left[which] = False
            row = np.repeat(np.arange(len(sizes)), sizes)[left]
            columns = [keys.take(pa.array(row)), *(pa.array(x) for x in (pairs[left], times[left], best[pairs[left] // both.width]))]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "pair", "times", "best"])

    kind = aligned.schema[key].dataType.simpleString()
    links = aligned.select(key, "pairs", "times")
    known = links.mapInArrow(add_known, f"{key} {kind}, n_best long, count_sum long")
    rest = links.mapInArrow(send_rest, f"{key} {kind}, pair long, times long, best long").join(counts.where(F.col("n") < least), "pair")
    rest = rest.select(key, F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("n") * F.col("times")).alias("count_sum"))
    rest = rest.groupBy(key).agg(F.sum("n_best").alias("more_best"), F.sum("count_sum").alias("more_sum"))
    zero = F.lit(0).cast("long")
    return known.join(rest, key, "left").select(
        key,
        (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", zero)).alias("count_sum"),
    )


def document_alignment(spark, root: str) -> DataFrame:
    """Every document's alignment between the two vocabularies, and a digest of its groups."""
    both = load_vocabularies()
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    # Rows are numbered as they are written, since ids may repeat.
    aligned = align_texts(docs, both).select(F.monotonically_increasing_id().alias("row"), *columns, digest, "pairs", "times")
    aligned = write_and_read(aligned, fresh_dir(spark, "alignments"))
    out = aligned.drop("pairs", "times").join(weigh_links(aligned, both, "row"), "row")
    return out.select(*columns, "n_best", "count_sum", "groups_sha256")


ship_with_tasks(__name__)

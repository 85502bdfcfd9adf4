"""Sampled segmentation of texts into the pieces of a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice.  Forward filtering sums the
weight of all paths to every node; backward sampling then draws one path from
the end.  Draws depend on the row's key and the position alone, so a row gets
the same pieces however often and wherever it is encoded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestlake.llm.textarrays import SpanHashes, add_text_columns, by_slot, find_sorted, mix, text_bytes
from nestlake.session import ship_with_tasks
from nestlake.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = 32
#: Bytes of text that a task encodes at a time; a lattice takes many times the space of its text.
SLICE_BYTES = 1 << 20
_FRACTION = 1.0 / (1 << 53)


@dataclass(frozen=True)
class PieceTable:
    """A vocabulary as arrays.

    ``data`` and ``bounds`` have the bytes of each id.  ``hashes`` has every
    beginning of an ordinary piece, sorted, with the id and log-weight of the
    piece that it is, if any.  ``characters`` has those of one character.
    Both come with an index of slots.
    ``byte_ids`` and ``byte_weight`` belong to single bytes, and ``alone`` marks
    bytes that no ordinary piece holds.
    """

    data: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    slots: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    characters: np.ndarray
    character_slots: np.ndarray
    byte_ids: np.ndarray
    byte_weight: float
    alone: np.ndarray


def load_pieces(path: str, sharpness: float = 0.3) -> PieceTable:
    """The vocabulary in the model file at ``path``, with byte pieces for what it lacks.

    A vocabulary of merges has whole numbers, its ranks, for scores; a piece of rank r then weighs
    1 / (r + 10), as frequencies fall with rank.  Otherwise scores are
    log-probabilities.  ``sharpness`` multiplies log-weights: 0 makes all paths
    equally likely, large values leave only the best.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    texts, ordinary, byte_ids = [], [], np.zeros(256, np.int32)
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            texts.append(bytes([int(piece[3:5], 16)]))
            byte_ids[texts[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace("▁", " ").encode())
            ordinary.append(i)
    if any(b" " in texts[i].lstrip(b" ") for i in ordinary):
        raise ValueError("pieces that go on after a space aren't supported")
    scores = np.array([model.get_score(i) for i in ordinary])
    if np.all(scores == np.round(scores)):
        scores = -np.log(10 + np.maximum(-scores, 0).clip(max=size))
    data, bounds = text_bytes(pa.array(texts, pa.binary()))
    ids = np.array(ordinary, np.int32)
    sizes = np.diff(bounds)[ids]
    start = np.repeat(bounds[ids], sizes)
    stop = start + 1 + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    beginnings = SpanHashes(data).of(start, stop)
    whole = beginnings[np.cumsum(sizes) - 1]
    hashes = np.unique(beginnings)
    of_hash, weights = np.full(len(hashes), -1, np.int32), np.zeros(len(hashes))
    at = np.searchsorted(hashes, whole)
    of_hash[at], weights[at] = ids, sharpness * scores
    alone = np.ones(256, bool)
    for i in ordinary:
        alone[list(texts[i])] = False
    single = np.array([len(texts[i].decode()) == 1 for i in ordinary])
    characters = np.sort(whole[single])
    return PieceTable(
        data, bounds, hashes, by_slot(hashes), of_hash, weights, characters, by_slot(characters), byte_ids,
        float(sharpness * (scores.min() - 1)), alone,
    )


@dataclass(frozen=True)
class Lattices:
    """The ways to cut some chunks into pieces.

    Nodes are numbered chunk by chunk, one for each byte boundary, from
    ``origin`` to ``last``.  The edges that end in a node lie next to each
    other from ``edges[node]`` on; ``upper`` sums their probabilities up to each.
    """

    origin: np.ndarray
    last: np.ndarray
    edges: np.ndarray
    start: np.ndarray
    piece: np.ndarray
    upper: np.ndarray

    def with_more(self, other: Lattices) -> Lattices:
        nodes, edges = len(self.edges), len(self.piece)
        pairs = (
            (self.origin, other.origin + nodes), (self.last, other.last + nodes), (self.edges, other.edges + np.int32(edges)),
            (self.start, other.start + np.int32(nodes)), (self.piece, other.piece), (self.upper, other.upper),
        )
        return Lattices(*(np.concatenate(x) for x in pairs))


def _lattices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, table: PieceTable, hashes: SpanHashes) -> Lattices:
    sizes = stops - starts
    origin = np.cumsum(sizes + 1) - sizes - 1
    n_nodes = int(origin[-1] + sizes[-1] + 1)
    node = np.arange(sizes.sum()) + np.repeat(np.arange(len(starts)), sizes)
    at = node + np.repeat(starts - origin, sizes)
    left = np.repeat(stops, sizes) - at
    lead = np.flatnonzero((data[at] & 0xC0) != 0x80)
    edges: list[tuple] = []
    k, length = lead, 0
    while len(k):  # those that some piece begins with go on to the next length
        length += 1
        k = k[left[k] >= length]
        which, found = find_sorted(hashes.of(at[k], at[k] + length), table.hashes, table.slots)
        k = k[which]
        piece = table.ids[found]
        ok = piece >= 0
        edges.append((node[k[ok]] + length, node[k[ok]], piece[ok], table.weights[found[ok]]))

    # Characters without a piece of their own go byte by byte.
    width = np.diff(np.append(lead, len(at)))
    known = np.zeros(len(lead), bool)
    known[find_sorted(hashes.of(at[lead], at[lead] + width), table.characters, table.character_slots)[0]] = True
    k = np.flatnonzero(np.repeat(~known, width))
    edges.append((node[k] + 1, node[k], table.byte_ids[data[at[k]]], np.full(len(k), table.byte_weight)))
    into, start, piece, weight = (np.concatenate(x) for x in zip(*edges, strict=True))

    # Forward filtering, all chunks at once: nodes at depth 1, then at depth 2, and so on.
    depth = np.zeros(n_nodes, np.int64)
    depth[node + 1] = node + 1 - np.repeat(origin, sizes)
    order = np.argsort(depth[into] * n_nodes + into, kind="stable")
    into, start, piece, weight = into[order], start[order], piece[order], weight[order]
    first = np.flatnonzero(np.append(True, into[1:] != into[:-1]))
    ends = np.append(first, len(into))
    turns = np.searchsorted(depth[into[first]], np.arange(1, sizes.max() + 2))
    total = np.full(n_nodes, -np.inf)
    total[origin] = 0
    for a, b in zip(turns[:-1], turns[1:], strict=True):
        if a < b:
            lo, hi = ends[a], ends[b]
            total[into[first[a:b]]] = np.logaddexp.reduceat(total[start[lo:hi]] + weight[lo:hi], first[a:b] - lo)

    share = np.exp(total[start] + weight - total[into])
    upper, later = share, first[np.diff(ends) > 1] + 1
    while len(later):  # edge by edge, so that rounding doesn't depend on other chunks
        upper[later] += upper[later - 1]
        later = later[later + 1 < len(into)] + 1
        later = later[into[later] == into[later - 1]]
    upper[ends[1:] - 1] = 2.0  # the last edge takes what rounding leaves
    edges_of = np.zeros(n_nodes, np.int32)
    edges_of[into[first]] = first
    return Lattices(origin, origin + sizes, edges_of, start.astype(np.int32), piece, upper)


class LatticeStore:
    """Lattices of the chunks met so far in a task, found by the chunk's hash.

    Texts repeat words, so most chunks of a slice are known from slices before.
    The store starts afresh when it has grown to ``most`` nodes.
    """

    def __init__(self, table: PieceTable, most: int = 3_000_000):
        self.table, self._most = table, most
        self._hashes, self._kinds, self.paths = np.zeros(0, np.uint64), np.zeros(0, np.int64), None

    def look_up(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, hashes: SpanHashes) -> np.ndarray:
        """The number in ``paths`` of each chunk's lattice."""
        kinds, sample, which = np.unique(hashes.of(starts, stops), return_index=True, return_inverse=True)
        if self.paths is not None and len(self.paths.edges) > self._most:
            self.__init__(self.table, self._most)
        at = np.searchsorted(self._hashes, kinds)
        new = np.ones(len(kinds), bool)
        inside = at < len(self._hashes)
        new[inside] = self._hashes[at[inside]] != kinds[inside]
        if new.any():
            fresh = _lattices(data, starts[sample[new]], stops[sample[new]], self.table, hashes)
            known = len(self._hashes)
            self.paths = fresh if self.paths is None else self.paths.with_more(fresh)
            self._hashes = np.insert(self._hashes, at[new], kinds[new])
            self._kinds = np.insert(self._kinds, at[new], known + np.arange(new.sum()))
            at = np.searchsorted(self._hashes, kinds)
        return self._kinds[at][which]


def encode(data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray, store: LatticeStore) -> tuple[np.ndarray, np.ndarray]:
    """Sampled pieces of all texts in a row, and how many each text has.

    Texts are cut before runs of spaces and around bytes that no piece holds;
    no piece crosses such a cut.  Equal chunks share one lattice.
    """
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(bounds) - 1, np.int64)
    space, alone = data == SPACE, store.table.alone[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
    cut[bounds] = True
    edge = np.flatnonzero(cut)
    starts, stops = edge[:-1], edge[1:]
    kind = store.look_up(data, starts, stops, SpanHashes(data))
    paths = store.paths

    text = np.searchsorted(bounds, starts, "right") - 1
    node, goal = paths.last[kind], paths.origin[kind]
    shift = starts - goal
    seed = seeds[text] - bounds[text].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    pieces = np.full(len(data), -1, np.int32)
    while len(node):
        place = (node + shift).astype(np.uint64)
        draw = (mix(seed + place * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) * _FRACTION
        edge = paths.edges[node]
        later = np.flatnonzero(draw >= paths.upper[edge])
        while len(later):
            edge[later] += 1
            later = later[draw[later] >= paths.upper[edge[later]]]
        node = paths.start[edge]
        pieces[node + shift] = paths.piece[edge]
        more = node > goal
        node, goal, shift, seed = node[more], goal[more], shift[more], seed[more]
    used = pieces >= 0
    counts = np.diff(np.concatenate([[0], np.cumsum(used)])[bounds])
    return pieces[used], counts


def decode(pieces: np.ndarray, table: PieceTable) -> np.ndarray:
    """The bytes that the pieces stand for."""
    sizes = np.diff(table.bounds)[pieces]
    ends = np.cumsum(sizes)
    return table.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(table.bounds[pieces] - ends + sizes, sizes)]


def _with_prefix(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each that isn't empty, as the vocabulary expects at word starts."""
    added = np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
    out = np.full(len(data) + added[-1], SPACE, np.uint8)
    out[np.arange(len(data)) + np.repeat(added[1:], np.diff(bounds))] = data
    return out, bounds + added


def encode_texts(docs: DataFrame, table: PieceTable, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` with ``pieces``, one sampled segmentation of each text into piece ids, and ``lossless``.

    ``lossless`` tells that decoding the pieces gave the text again.

    A null text has null pieces, an empty one none.  Rows with equal key and text
    get equal pieces; ``seed`` draws another segmentation for all.
    """
    stores: list[LatticeStore] = []  # each task fills its own

    def compute(column: pa.Array, part: pa.RecordBatch) -> list:
        if not stores:
            stores.append(LatticeStore(table))
        data, bounds = _with_prefix(*text_bytes(column))
        keyed, key_bounds = text_bytes(part.column("_key"))
        seeds = mix(SpanHashes(keyed).of(key_bounds[:-1], key_bounds[1:]) + np.uint64(seed))
        pieces, counts = encode(data, bounds, seeds, stores[0])
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        missing = column.is_null() if column.null_count else None
        again = decode(pieces, table)
        ends = np.concatenate([[0], np.cumsum(np.diff(table.bounds)[pieces])])[offsets]
        same = [np.array_equal(data[a:b], again[c:d]) for a, b, c, d in zip(bounds[:-1], bounds[1:], ends[:-1], ends[1:], strict=True)]
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(pieces), mask=missing), pa.array(same, pa.bool_())]

    keyed = docs.withColumn("_key", F.coalesce(F.col(key).cast("string"), F.lit("")))
    new = [T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("lossless", T.BooleanType())]
    return add_text_columns(keyed, text, new, compute, SLICE_BYTES).drop("_key")


def decode_texts(rows: DataFrame, table: PieceTable, pieces: str = "pieces", text: str = "decoded") -> DataFrame:
    """``rows`` with the text that each row's pieces stand for; null stays null."""
    old = [f for f in rows.schema.fields if f.name.lower() != text.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                lists = part.column(part.schema.get_field_index(pieces))
                ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                data = decode(ids, table)
                sizes = np.concatenate([[0], np.cumsum(np.diff(table.bounds)[ids])])
                bounds = sizes[np.concatenate([[0], np.cumsum(counts)])]
                texts = [data[a + 1 : b].tobytes().decode() if b > a else "" for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                texts = [None if gone else x for x, gone in zip(texts, lists.is_null().to_pylist(), strict=True)]
                kept = [part.column(part.schema.get_field_index(f.name)) for f in old]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names=[*(f.name for f in old), text])

    return rows.mapInArrow(run, T.StructType([*old, T.StructField(text, T.StringType())]))


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark, root: str) -> DataFrame:
    """Every document's sampled pieces, and whether decoding them gives the text back."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    table = load_pieces(tokenizer_path())
    encoded = encode_texts(docs, table)
    return encoded.select("doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "lossless")


ship_with_tasks(__name__)

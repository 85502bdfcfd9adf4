"""Byte-level byte-pair encoding of whole batches of texts, and decoding.

A text is first split into chunks: contractions, runs of letters, of numbers or
of other signs, each with one space before it, and white space.  Chunks that
are no tokens themselves lie as rows of token ids in padded matrices, one for
each range of lengths.  In every round each row merges its leftmost pair of
minimum rank; pairs are looked up by hash, and rows that are done leave the
matrix.  Equal chunks of a slice of text are encoded once.
"""

from __future__ import annotations

import base64
import heapq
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

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Bytes of text that a task encodes at a time.
SLICE_BYTES = 1 << 20
#: Chunks of more bytes are merged one by one with a queue: a row's rounds and its width both grow with its length.
WIDEST = 1 << 10
#: Cells of a matrix of token ids, about.
CELLS = 1 << 21
NO_RANK = np.iinfo(np.int32).max

#: Classes of characters: white space is 0.
LETTER, NUMBER, OTHER = 1, 2, 3
#: What may follow an apostrophe in a contraction.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
SPACE, APOSTROPHE = 32, 39


@dataclass(frozen=True)
class Ranks:
    """A vocabulary as arrays; a token's id is its merge rank.

    ``data`` and ``bounds`` have the bytes of each id, ``single`` the id of each
    byte.  ``tokens`` has the hashes of all tokens, sorted, and ``pairs`` those
    of all pairs of ids that together make a token; ``token_ids`` and
    ``pair_ids`` have these tokens' ids.  ``classes`` has the class of every
    character.
    """

    data: np.ndarray
    bounds: np.ndarray
    single: np.ndarray
    tokens: np.ndarray
    token_ids: np.ndarray
    pairs: np.ndarray
    pair_ids: np.ndarray
    classes: np.ndarray


def character_classes() -> np.ndarray:
    """The class of every code point, by the Unicode tables of the tokenizer library installed."""
    import tiktoken

    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", 0)):
        one = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        found = bytes(one.encode_ordinary(characters)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return classes


def load_ranks(path: str) -> Ranks:
    """The vocabulary in the rank file at ``path``: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    by_rank: list[bytes] = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_rank[rank] = token
    pairs = [
        (ranks[token[:k]], ranks[token[k:]], rank)
        for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
    ]
    left, right, made = np.array(pairs, np.int32).reshape(-1, 3).T
    data, bounds = text_bytes(pa.array(by_rank, pa.binary()))
    used = np.flatnonzero(np.diff(bounds))
    hashes, keys = SpanHashes(data).of(bounds[used], bounds[used + 1]), _pair_hashes(left, right)
    order, pair_order = np.argsort(hashes), np.argsort(keys)
    single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
    return Ranks(
        data, bounds, single, hashes[order], used[order].astype(np.int32), keys[pair_order], made[pair_order], character_classes()
    )


def _pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of ids; different pairs have different hashes."""
    return mix((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64))


def split_chunks(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of some texts begin (and the end of all), and the number of each text's first chunk.

    White space before a chunk belongs to it if it is one space.  Of longer
    white space only the last character stands before the chunk, and at the end
    of a text all of it is one chunk.
    """
    lead = (data & 0xC0) != 0x80
    lead[bounds[:-1][np.diff(bounds) > 0]] = True
    at = np.flatnonzero(lead)
    size = np.diff(np.append(at, len(data)))
    code = data[at].astype(np.int32)
    for n, mask in ((2, 0x1F), (3, 0x0F), (4, 0x07)):
        these = np.flatnonzero(size == n)
        value = code[these] & mask
        for k in range(1, n):
            value = value << 6 | data[at[these] + k] & 0x3F
        code[these] = value
    kind = classes[np.minimum(code, len(classes) - 1)]
    n = len(at)
    first = np.zeros(n + 4, bool)
    first[np.searchsorted(at, bounds)] = True
    first[n:] = True
    begins = np.ones(n + 4, bool)
    begins[1:n] = first[1:n] | (kind[1:] != kind[:-1])
    after_space = np.flatnonzero(begins[1:n] & ~first[1:n] & (kind[1:] != 0) & (kind[:-1] == 0)) + 1
    begins[after_space - 1] = True
    begins[after_space[code[after_space - 1] == SPACE]] = False
    quotes = np.flatnonzero(begins[:n] & (code == APOSTROPHE))
    code = np.append(code, np.zeros(4, code.dtype))
    for ending in ENDINGS:
        hit = np.ones(len(quotes), bool)
        for k, letter in enumerate(ending, 1):
            hit &= (code[quotes + k] == ord(letter)) & ~first[quotes + k]
        begins[quotes[hit] + 1] = False
        begins[quotes[hit] + len(ending) + 1] = True
    starts = at[begins[:n]]
    return np.append(starts, len(data)), np.searchsorted(starts, bounds)


class Merger:
    """Encodes chunks by the ranks of a vocabulary."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self._token_slots, self._pair_slots = by_slot(ranks.tokens), by_slot(ranks.pairs)
        self._known: dict[tuple[int, int], int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, NO_RANK where they make no token; an id below 0 stands for nothing."""
        out = np.full(len(left), NO_RANK, np.int32)
        real = np.flatnonzero((left >= 0) & (right >= 0))
        which, place = find_sorted(_pair_hashes(left[real], right[real]), self.ranks.pairs, self._pair_slots)
        out[real[which]] = self.ranks.pair_ids[place]
        return out

    def _merge_rows(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ids, padded with -1, after all merges, and how many ids each has left."""
        n, width = ids.shape
        done, counts = np.full((n, width), -1, np.int32), np.zeros(n, np.int64)
        rows = np.arange(n)
        rank = self._rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(n, width - 1)
        while len(rows):
            here = np.arange(len(rows))
            place = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(rows), np.int64)
            best = rank[here, place] if rank.shape[1] else np.full(len(rows), NO_RANK, np.int32)
            live = best != NO_RANK
            if not live.all():
                over = ids[~live]
                done[rows[~live], : over.shape[1]] = over
                counts[rows[~live]] = (over >= 0).sum(axis=1)
                rows, ids, rank, place, best = rows[live], ids[live], rank[live], place[live], best[live]
                here = np.arange(len(rows))
                if not len(rows):
                    break
            # The pair's left id becomes the token, and all that follows its right id moves up.
            ids[here, place] = best
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > place[:, None]), axis=1)
            columns = np.arange(rank.shape[1] - 1)
            rank = np.take_along_axis(rank, columns + (columns >= place[:, None]), axis=1)
            right = np.flatnonzero(place < rank.shape[1])
            rank[right, place[right]] = self._rank(best[right], ids[right, place[right] + 1])
            left = np.flatnonzero(place > 0)
            rank[left, place[left] - 1] = self._rank(ids[left, place[left] - 1], best[left])
        return done, counts

    def _merge_long(self, chunk: np.ndarray) -> np.ndarray:
        """The ids of one long chunk, merged in the same order with a queue of pairs."""
        known = self._known  # pairs looked up so far
        ids = self.ranks.single[chunk]
        first = self._rank(ids[:-1], ids[1:])
        queue = [(int(first[i]), int(i)) for i in np.flatnonzero(first != NO_RANK)]
        heapq.heapify(queue)
        n, ids = len(ids), ids.tolist()
        after, before, rank = list(range(1, n + 1)), list(range(-1, n - 1)), first.tolist() + [NO_RANK]

        def look(i: int) -> None:
            if i < 0:
                return
            rank[i] = NO_RANK
            if after[i] < n:
                pair = ids[i], ids[after[i]]
                if pair not in known:
                    known[pair] = int(self._rank(*(np.array([x]) for x in pair))[0])
                rank[i] = known[pair]
                if rank[i] != NO_RANK:
                    heapq.heappush(queue, (rank[i], i))

        while queue:
            best, i = heapq.heappop(queue)
            if rank[i] != best:
                continue
            gone = after[i]
            ids[i], ids[gone], rank[gone] = best, -1, NO_RANK
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            look(i)
            look(before[i])
        return np.array([x for x in ids if x >= 0], np.int32)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of some texts in a row, and how many each text has."""
        cuts, first = split_chunks(data, bounds, self.ranks.classes)
        hashes, at, kind = np.unique(SpanHashes(data).of(cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        starts, sizes = cuts[at], cuts[at + 1] - cuts[at]
        counts, parts, order = np.ones(len(hashes), np.int64), [], []
        whole, place = find_sorted(hashes, self.ranks.tokens, self._token_slots)
        parts.append(self.ranks.token_ids[place])
        order.append(whole)
        rest = np.ones(len(hashes), bool)
        rest[whole] = False
        for i in np.flatnonzero(rest & (sizes > WIDEST)):
            parts.append(self._merge_long(data[starts[i] : starts[i] + sizes[i]]))
            counts[i] = len(parts[-1])
            order.append(np.array([i]))
        width = 2
        while width <= WIDEST:
            bucket = np.flatnonzero(rest & (sizes > width // 2) & (sizes <= width))
            for these in np.array_split(bucket, -(-len(bucket) * width // CELLS)) if len(bucket) else []:
                inside = np.arange(width) < sizes[these, None]
                ids = np.full((len(these), width), -1, np.int32)
                ids[inside] = self.ranks.single[data[(starts[these, None] + np.arange(width))[inside]]]
                merged, counts[these] = self._merge_rows(ids)
                parts.append(merged[merged >= 0])
                order.append(these)
            width *= 2
        flat, order = np.concatenate(parts), np.concatenate(order)
        begin = np.zeros(len(hashes), np.int64)
        begin[order] = np.cumsum(counts[order]) - counts[order]
        per_chunk = counts[kind]
        ends = np.concatenate([[0], np.cumsum(per_chunk)])
        ids = flat[np.arange(ends[-1]) + np.repeat(begin[kind] - ends[:-1], per_chunk)]
        return ids, np.diff(ends[first])


def decode(ids: np.ndarray, ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that ids stand for, and where those of each id begin (one entry more)."""
    sizes = np.diff(ranks.bounds)[ids]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return ranks.data[np.arange(ends[-1]) + np.repeat(ranks.bounds[ids] - ends[:-1], sizes)], ends


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def encode_texts(docs: DataFrame, ranks: Ranks, text: str = "text", tokens: str = "tokens", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text; a null or empty text has none.

    With ``decoded``, a column of that name has the bytes that the ids stand
    for, worked out in the same task.  Columns of ``docs`` with the names of
    new ones give way to them.  Equal texts have equal ids, and repeated rows stay.
    """
    mergers: list[Merger] = []  # each task fills its own

    def compute(column: pa.Array, part: pa.RecordBatch) -> list:
        if not mergers:
            mergers.append(Merger(ranks))
        ids, counts = mergers[0].encode(*text_bytes(column))
        offsets = np.concatenate([[0], np.cumsum(counts)])
        out = [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))]
        if decoded:
            data, ends = decode(ids, ranks)
            out.append(_binary(data, ends[offsets]))
        return out

    new = [T.StructField(tokens, T.ArrayType(T.IntegerType()))]
    if decoded:
        new.append(T.StructField(decoded, T.BinaryType()))
    return add_text_columns(docs, text, new, compute, SLICE_BYTES)


def decode_texts(rows: DataFrame, ranks: Ranks, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that each row's token ids stand for; null ids give null."""
    old = [f for f in rows.schema.fields if f.name.lower() != decoded.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                lists = part.column(part.schema.get_field_index(tokens))
                data, ends = decode(lists.flatten().to_numpy(zero_copy_only=False), ranks)
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                column = _binary(data, ends[np.concatenate([[0], np.cumsum(counts)])])
                if lists.null_count:
                    column = pa.array([x if ok else None for x, ok in zip(column.to_pylist(), lists.is_valid().to_pylist())], pa.binary())
                kept = [part.column(part.schema.get_field_index(f.name)) for f in old]
                yield pa.RecordBatch.from_arrays([*kept, column], names=[*(f.name for f in old), decoded])

    return rows.mapInArrow(run, T.StructType([*old, T.StructField(decoded, T.BinaryType())]))


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_tokens(spark, root: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of what they decode to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, load_ranks(ranks_path()), decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


ship_with_tasks(__name__)

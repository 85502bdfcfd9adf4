"""A language model on a probabilistic suffix tree of words.

The tree's states are contexts of one or two tokens.  A context is kept only
where the distribution of its next token diverges enough from that of the
shorter context that it ends in.  A token is predicted by the longest kept
context before it; what that context has rarely or never seen is left, in
proportion, to the shorter one, and at last to the counts of single tokens.

The log-probability of a token is a sum: a weight for the token itself, one for
each kept context before it, and one for the token after that context.  So the
tree is a table of weights by hash, which grows with the text, and a text's
score is the sum of the weights that it finds there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlake.llm.sampling import frequent_from, key_remainder
from nestlake.llm.textarrays import (
    SpanHashes,
    by_slot,
    find_sorted,
    find_words,
    hash_bitmap,
    in_bitmap,
    lower_bytes,
    mix,
    slices,
    sum_by_text,
    text_bytes,
)
from nestlake.session import fresh_dir, ship_with_tasks
from nestlake.sources.tables import read_table, write_and_read

DEPTH = 2
#: Weights that go to every scoring task at most, the most frequent first; the others are joined.
FREQUENT = 1 << 20
#: Bits of a number for one of the most frequent words; those of ``DEPTH + 1`` tokens fit into 64.
RANK_BITS = 20
#: Occurrences that a next token needs to be stored, and a context to be tried, in texts of any size.
LEAST_COUNT = 3
LEAST_CONTEXT = 10 * LEAST_COUNT
#: Taken off every stored count and left to the shorter context.
DISCOUNT = 0.5
#: Grams that a task counts before it sends them, and grams per bucket, about.
GRAMS = 1 << 20
#: Bytes of text that a task hashes at a time; their hashes take many times that space.
SLICE_BYTES = 1 << 20
#: Size of the bitmaps that sift grams out, as a power of two.
SIFT_BITS = 26
#: Stands for the end of a text, and as a context for the start of one.
END = np.uint64(0x6A09E667F3BCC909)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_REST = np.uint64(0xBB67AE8584CAA73B)


def _gram(*tokens: np.ndarray) -> np.ndarray:
    """A number for tokens in a row; that of a single token is its hash."""
    total = tokens[0]
    for t in tokens[1:]:
        total = mix(total * _ODD + t)
    return total


def _rest(context: np.ndarray) -> np.ndarray:
    """The number of the weight that a context gives to the shorter one."""
    return mix(context ^ _REST)


def _to_planes(numbers: np.ndarray) -> bytes:
    """The numbers with the lowest byte of each first, then the next; high bytes differ little and compress well so."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type, n: int, at: int = 0) -> np.ndarray:
    """``n`` numbers that ``_to_planes`` has put at a place in ``data``."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8, n * size, at).reshape(size, n).T).view(kind)[:, 0]


@dataclass(frozen=True)
class Tokens:
    """Token hashes of some texts, each text's words followed by one end; ``first`` has one number more than texts."""

    hashes: np.ndarray
    first: np.ndarray

    def grams(self, size: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Which tokens have ``size - 1`` tokens before them, and those tokens and themselves, the farthest first.

        A text begins after an end, which counts as a token before it.
        """
        padded = np.concatenate([[END], self.hashes])
        place = np.arange(len(self.hashes)) - np.repeat(self.first[:-1], np.diff(self.first))
        at = np.flatnonzero(place >= size - 2)
        return at, [padded[at + 1 - k] for k in range(size - 1, -1, -1)]


def tokenise(column: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of texts with A-Z lower-cased, and the bytes, starts and stops of their words."""
    data, bounds = text_bytes(column)
    data = lower_bytes(data)
    starts, stops, begin = find_words(data, bounds)
    hashes = np.full(len(starts) + len(column), END, np.uint64)
    hashes[np.arange(len(starts)) + np.repeat(np.arange(len(column)), np.diff(begin))] = SpanHashes(data).of(starts, stops)
    return Tokens(hashes, begin + np.arange(len(begin))), data, starts, stops


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(gram, n)``: the hash of every distinct word of all texts, A-Z lower-cased, and of their ends, and its count."""

    def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, n = _sum_rows(*(np.concatenate(x) for x in zip(*parts)))
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64))], names=["gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for part in slices(batches, text, SLICE_BYTES):
            parts.append(np.unique(tokenise(part.column(text))[0].hashes, return_counts=True))
            if sum(len(x) for x, _ in parts) >= GRAMS:
                yield add_up(parts)
                parts = []
        if parts:
            yield add_up(parts)

    return docs.select(text).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _count_grams(docs: DataFrame, text: str, size: int, shorter: DataFrame, total: int, ranked: np.ndarray) -> DataFrame:
    """``(gram, context, suffix, n)`` for grams of ``size`` tokens that occur often enough.

    ``context`` is the gram without its last token and ``suffix`` without its
    first.  Bitmaps of the ``shorter`` grams sift out most whose context is too
    rare, or whose suffix is rarer than a stored gram can be, before they travel;
    what they let through by mistake is dropped later.  ``ranked`` are the hashes of
    the most frequent tokens.  A gram of these travels as their places there, any other as its hashes.
    """
    contexts = hash_bitmap(shorter.where(F.col("n") >= LEAST_CONTEXT), "gram", SIFT_BITS)
    suffixes = hash_bitmap(shorter.where(F.col("n") >= LEAST_COUNT), "gram", SIFT_BITS)
    n_buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // GRAMS))

    def rows(used: np.ndarray, **blobs: list[bytes]) -> pa.RecordBatch:
        columns = [pa.array(blobs.get(c, [None] * len(used)), pa.binary()) for c in ("ranks", "hashes")]
        return pa.RecordBatch.from_arrays([pa.array(used), *columns], names=["bucket", "ranks", "hashes"])

    def pack(ranks: list[np.ndarray], others: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        numbers, n = np.unique(np.concatenate(ranks), return_counts=True)
        order, used, cuts = _buckets(mix(numbers), n_buckets)
        numbers, n = numbers[order], n[order].astype(np.int32)
        # Numbers are sorted within a bucket, so the steps between them are small.
        blobs = [_to_planes(np.diff(numbers[a:b], prepend=np.uint64(0))) + _to_planes(n[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        yield rows(used, ranks=blobs)
        tokens = np.concatenate(others, axis=1)
        grams, at, n = np.unique(_gram(*tokens), return_index=True, return_counts=True)
        order, used, cuts = _buckets(grams, n_buckets)
        tokens, n = tokens[:, at[order]], n[order].astype(np.int32)
        yield rows(used, hashes=[tokens[:, a:b].tobytes() + n[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_hash = np.argsort(ranked)
        known, slots = ranked[by_hash], by_slot(ranked[by_hash])
        ranks, others, held = [], [], 0
        for part in slices(batches, text, SLICE_BYTES):
            tokens = np.stack(tokenise(part.column(text))[0].grams(size)[1])
            tokens = tokens[:, in_bitmap(contexts, _gram(*tokens[:-1]))]
            tokens = tokens[:, in_bitmap(suffixes, _gram(*tokens[1:]))]
            numbers, n_known = np.zeros(tokens.shape[1], np.uint64), np.zeros(tokens.shape[1], np.uint8)
            for i, row in enumerate(reversed(tokens)):
                which, at = find_sorted(row, known, slots)
                numbers[which] |= by_hash[at].astype(np.uint64) << np.uint64(RANK_BITS * i)
                n_known[which] += 1
            ranks.append(numbers[n_known == size])
            others.append(tokens[:, n_known < size])
            held += len(numbers)
            if held >= GRAMS:
                yield from pack(ranks, others)
                ranks, others, held = [], [], 0
        if held:
            yield from pack(ranks, others)

    def often(tokens: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
        columns = [_gram(*tokens), _gram(*tokens[:-1]), _gram(*tokens[1:])]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(x.view(np.int64)) for x in columns), pa.array(n.astype(np.int64))], names=["gram", "context", "suffix", "n"]
        )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, hashes = [], []
        for batch in batches:
            ranks += batch.column("ranks").drop_null().to_pylist()
            hashes += batch.column("hashes").drop_null().to_pylist()
        if ranks:
            sizes = [len(x) // 12 for x in ranks]
            numbers = np.concatenate([np.cumsum(_from_planes(x, np.uint64, k), dtype=np.uint64) for x, k in zip(ranks, sizes)])
            numbers, n = _sum_rows(numbers, np.concatenate([_from_planes(x, np.int32, k, 8 * k) for x, k in zip(ranks, sizes)]))
            numbers, n = numbers[n >= LEAST_COUNT], n[n >= LEAST_COUNT]
            places = [numbers >> np.uint64(RANK_BITS * i) & np.uint64((1 << RANK_BITS) - 1) for i in reversed(range(size))]
            yield often([ranked[x] for x in places], n)
        if hashes:
            sizes = [len(x) // (8 * size + 4) for x in hashes]
            tokens = np.concatenate([np.frombuffer(x, np.uint64, size * k).reshape(size, k) for x, k in zip(hashes, sizes)], axis=1)
            n = np.concatenate([np.frombuffer(x, np.int32, k, 8 * size * k) for x, k in zip(hashes, sizes)])
            grams, at, which = np.unique(_gram(*tokens), return_index=True, return_inverse=True)
            n = np.bincount(which, n, len(grams))
            yield often(list(tokens[:, at[n >= LEAST_COUNT]]), n[n >= LEAST_COUNT])

    sent = docs.select(text).mapInArrow(send, "bucket int, ranks binary, hashes binary")
    return sent.repartitionById(n_buckets, F.col("bucket")).mapInArrow(add_up, "gram long, context long, suffix long, n long")


def grow_tree(docs: DataFrame, text: str, words: DataFrame, total: int, kinds: int) -> list[DataFrame]:
    """The tree's weights, as tables ``(gram, context, n, seen, rest, weight)`` for each length of context.

    ``words`` are the counts of single tokens.  ``rest`` is the weight of the
    context, which occurs ``seen`` times, and ``weight`` that of its next token;
    both are natural logs and null where the tree has none.

    A next token is stored if its count diverges from what the shorter context
    expects by more than half the log of all tokens, as log-likelihood.  A
    context is kept if it gains more than that for each token that it stores.
    """
    spark, cost = docs.sparkSession, 0.5 * float(np.log(max(total, 1)))
    top = words.where(F.col("n") >= frequent_from(words, 1 << RANK_BITS)).toArrow()
    ranked = top["gram"].to_numpy().view(np.uint64)[np.argsort(-top["n"].to_numpy(), kind="stable")]
    shorter = words.select("gram", "n", (F.log(F.col("n") + 1) - float(np.log(total + kinds + 1))).alias("log_p"))
    levels = []
    for size in range(2, DEPTH + 2):
        counted = _count_grams(docs, text, size, shorter, total, ranked)
        seen = shorter.where(F.col("n") >= LEAST_CONTEXT).select(F.col("gram").alias("context"), F.col("n").alias("seen"))
        below = shorter.where(F.col("n") >= LEAST_COUNT).select(F.col("gram").alias("suffix"), F.col("log_p").alias("below"))
        expected = F.col("seen") * F.exp("below")
        logs = F.log((F.col("n") - DISCOUNT) / F.col("seen"))
        diverges = F.col("n") * F.log(F.col("n") / expected) - F.col("n") + expected > cost
        # Joined by context last, so that the states below need no further shuffle.
        rows = counted.join(below, "suffix").join(seen, "context").select("gram", "context", "n", "seen", "below", F.when(diverges, logs).alias("log"))
        # Sums over the next tokens to store; both sides of the join below come from the same shuffle.
        stored = F.col("log").isNotNull()
        left = [F.greatest(1 - F.sum(F.when(stored, F.exp(x))), F.lit(1e-6)) for x in ("log", "below")]
        states = (
            rows.groupBy("context")
            .agg(
                F.log(left[0] / left[1]).alias("rest"),
                F.sum(F.col("n") * (F.col("log") - F.col("below"))).alias("gain"),
                F.greatest(F.first("seen") - F.sum(F.when(stored, F.col("n"))), F.lit(0)).alias("others"),
                F.count(F.when(stored, F.col("gram"))).alias("stored"),
            )
            .where((F.col("stored") > 0) & (F.col("gain") + F.col("others") * F.col("rest") > cost * F.col("stored")))
            .select("context", "rest")
        )
        weight = F.col("log") - F.col("below") - F.col("rest")
        level = rows.join(states, "context", "left").select(
            "gram", "context", "n", "seen", "rest", weight.alias("weight"),
            (F.col("below") + F.coalesce("rest", F.lit(0.0)) + F.coalesce(weight, F.lit(0.0))).alias("log_p"),
        )
        shorter = write_and_read(level, fresh_dir(spark, "tree"))
        levels.append(shorter.drop("log_p"))
    return levels


def tree_weights(levels: list[DataFrame]) -> DataFrame:
    """``(feature, n, known, weight)`` of all contexts and next tokens that a tree keeps; ``known`` is 0."""

    def rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            hashes = _rest(part.column("context").to_numpy().view(np.uint64))
            yield part.set_column(0, "context", pa.array(hashes.view(np.int64)))

    none = F.lit(0).cast("long").alias("known")
    out = None
    for level in levels:
        kept = level.where(F.col("rest").isNotNull())
        states = kept.groupBy("context").agg(F.first("seen").alias("n"), F.first("rest").alias("weight"))
        states = states.mapInArrow(rests, "context long, n long, weight double").select(F.col("context").alias("feature"), "n", none, "weight")
        after = kept.where(F.col("weight").isNotNull()).select(F.col("gram").alias("feature"), "n", none, "weight")
        out = states.unionByName(after) if out is None else out.unionByName(states).unionByName(after)
    return out


def _buckets(hashes: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts hashes into their buckets, the buckets in use, and the bounds of each."""
    bucket = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))  # short numbers sort faster
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    return order, used.astype(np.int32), np.append(first, len(order))


def _sum_rows(row: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different rows, sorted, and the sums of their values."""
    row, which = np.unique(row, return_inverse=True)
    return row, *(np.bincount(which, x, len(row)) for x in values)


def score_texts(
    docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", frequent: int = FREQUENT
) -> DataFrame:
    """Log-probabilities (base 10) of all texts under a model of the training texts.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens with a count),
    ``train_tokens``, ``base_score`` (single tokens, one added to each count)
    and ``score`` (the suffix tree's), one row for each row of ``docs``.  A
    text's tokens are its words, A-Z lower-cased, and one end.  A null text is empty.

    The ``frequent`` most common weights go to every task.  For all others a
    task sends the hashes that it looks for, packed, to the bucket that has
    their weights, and each bucket sends its sums, packed as well, to the bucket
    that has the text.  None of those weights is frequent, so no bucket is hot.
    """
    spark, ln10 = docs.sparkSession, float(np.log(10))
    words = write_and_read(count_tokens(training, text), fresh_dir(spark, "word-counts"))
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    weights = words.select(F.col("gram").alias("feature"), "n", F.lit(1).cast("long").alias("known"), F.log(F.col("n") + 1).alias("weight"))
    weights = weights.unionByName(tree_weights(grow_tree(training, text, words, total, kinds)))
    weights = write_and_read(weights, fresh_dir(spark, "weights"))
    limit = frequent_from(weights, frequent)
    top = weights.where(F.col("n") >= limit).select("feature", F.col("known").cast("boolean").alias("known"), "weight").toArrow()
    features, known, logs = (top[c].to_numpy() for c in ("feature", "known", "weight"))
    order = np.argsort(features.view(np.uint64))
    features, known, logs = features.view(np.uint64)[order], known[order], logs[order]
    rare = weights.where(F.col("n") < limit)
    rare_bits = hash_bitmap(rare.where(F.col("known") == 0), "feature", SIFT_BITS)
    unseen = -float(np.log(total + kinds + 1))
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // GRAMS))
    kind = docs.schema[key].dataType.simpleString()
    # Either packed hashes, weights or sums for a bucket, or what is known of a text.
    names = ["bucket", "packed", "stored", "row", "k", "n_tokens", "n_known", "base", "model"]
    schema = f"bucket int, packed binary, stored binary, row long, k {kind}, n_tokens long, n_known long, base double, model double"

    def home(row: np.ndarray) -> np.ndarray:
        """A number for the bucket of each text; those of 256 neighbours lie together."""
        return mix(row.view(np.uint64) >> np.uint64(8))

    def rows(n: int, key_type: pa.DataType, **columns: pa.Array) -> pa.RecordBatch:
        types = [pa.int32(), pa.binary(), pa.binary(), pa.int64(), key_type, pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(n, t)) for c, t in zip(names, types)], names=names)

    def ask(parts: list[tuple[np.ndarray, np.ndarray]], k: pa.DataType) -> pa.RecordBatch:
        hashes, row = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(row, kind="stable")
        hashes, row = hashes[order], row[order]
        order, used, cuts = _buckets(hashes, n_buckets)
        # The bucket gives the remainder of each hash, and the steps between sorted rows are small.
        hashes, row = hashes[order] // np.uint64(n_buckets), row[order]
        blobs = [
            np.array([i, row[a]]).tobytes() + _to_planes(hashes[a:b]) + _to_planes(np.diff(row[a:b], prepend=row[a]).astype(np.uint32))
            for i, a, b in zip(used, cuts[:-1], cuts[1:])
        ]
        return rows(len(used), k, bucket=pa.array(used), packed=pa.array(blobs, pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, asked, held = by_slot(features), [], 0
        for part in slices(batches, text, SLICE_BYTES):
            tokens = tokenise(part.column(text))[0]
            sums = np.zeros((len(tokens.hashes), 3))
            sums[:, 1:] = unseen
            row_of = np.repeat(part.column("row").to_numpy(), np.diff(tokens.first))
            for size in range(1, DEPTH + 2):
                places, row = tokens.grams(size)
                for context in [False] if size == 1 else [True, False]:
                    hashes = _rest(_gram(*row[:-1])) if context else _gram(*row)
                    which, at = find_sorted(hashes, features, slots)
                    sums[places[which], 2] += logs[at]
                    if size == 1:
                        sums[places[which], 0] = known[at]
                        sums[places[which], 1] += logs[at]
                    left = in_bitmap(rare_bits, hashes) if size > 1 else np.ones(len(hashes), bool)
                    kept = left.copy()
                    kept[which] = True
                    left[which] = False
                    asked.append((hashes[left], row_of[places[left]]))
                    held += len(asked[-1][0])
                    if context:  # no next token is stored without it
                        places, row = places[kept], [x[kept] for x in row]
            sums = sum_by_text(sums / [1, ln10, ln10], tokens.first)
            row = part.column("row").to_numpy()
            yield rows(
                len(row), part.column(key).type, bucket=pa.array((home(row) % np.uint64(n_buckets)).astype(np.int32)),
                row=pa.array(row), k=part.column(key), n_tokens=pa.array(np.diff(tokens.first)), n_known=pa.array(sums[:, 0].astype(np.int64)),
                base=pa.array(sums[:, 1]), model=pa.array(sums[:, 2]),
            )
            if held >= 2 * GRAMS:
                yield ask(asked, part.column(key).type)
                asked, held = [], 0
        if held:
            yield ask(asked, part.column(key).type)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("feature").to_numpy().view(np.uint64)
            order, used, cuts = _buckets(hashes, n_buckets)
            columns = [hashes[order], *(batch.column(c).to_numpy()[order].astype(t) for c, t in (("weight", np.float64), ("known", np.uint8)))]
            blobs = [b"".join(x[a:b].tobytes() for x in columns) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(blobs, pa.binary())], names=["bucket", "stored"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, asked, key_type = [], [], None
        for batch in batches:
            key_type = batch.column("k").type
            stored += batch.column("stored").drop_null().to_pylist()
            asked += batch.column("packed").drop_null().to_pylist()
            yield batch.filter(batch.column("row").is_valid())
        if not stored or not asked:
            return
        sizes = [len(x) // 17 for x in stored]
        found = [np.concatenate([np.frombuffer(x, t, n, at * n) for x, n in zip(stored, sizes)]) for t, at in ((np.uint64, 0), (np.float64, 8), (np.uint8, 16))]
        order = np.argsort(found[0])
        hashes, weight, is_word = (x[order] for x in found)
        slots, parts = by_slot(hashes), []
        for blob in asked:
            n = (len(blob) - 16) // 12
            bucket, first = np.frombuffer(blob, np.int64, 2)
            row = first + np.cumsum(_from_planes(blob, np.uint32, n, 16 + 8 * n), dtype=np.int64)
            which, at = find_sorted(_from_planes(blob, np.uint64, n, 16) * np.uint64(n_buckets) + np.uint64(bucket), hashes, slots)
            parts.append(_sum_rows(row[which], is_word[at], weight[at] * is_word[at] / ln10, weight[at] * (1 - is_word[at]) / ln10))
        row, *sums = _sum_rows(*(np.concatenate(x) for x in zip(*parts)))
        order, used, cuts = _buckets(home(row), n_buckets)
        row, sums = row[order], [x[order] for x in sums]
        blobs = [_to_planes(np.diff(row[a:b], prepend=0)) + b"".join(x[a:b].tobytes() for x in sums) for a, b in zip(cuts[:-1], cuts[1:])]
        yield rows(len(used), key_type, bucket=pa.array(used), packed=pa.array(blobs, pa.binary()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, sums = [], []
        for batch in batches:
            texts.append(batch.filter(batch.column("row").is_valid()))
            for blob in batch.column("packed").drop_null().to_pylist():
                n = len(blob) // 32
                known, base, after = np.frombuffer(blob, np.float64, 3 * n, 8 * n).reshape(3, n)
                sums.append([np.cumsum(_from_planes(blob, np.int64, n)), known, base, base + after])
        for text in texts:
            sums.append([text.column(c).to_numpy() for c in ("row", "n_known", "base", "model")])
        if not sums:
            return
        row, n_known, base, model = _sum_rows(*(np.concatenate(x) for x in zip(*sums)))
        for text in texts:
            at = np.searchsorted(row, text.column("row").to_numpy())
            columns = [text.column("k"), text.column("n_tokens"), pa.array(n_known[at].astype(np.int64)), pa.array(base[at]), pa.array(model[at])]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "n_tokens", "n_known", "base_score", "score"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), key, text)
    sent = numbered.mapInArrow(run, schema)
    weights = rare.select("feature", "weight", "known").mapInArrow(store, "bucket int, stored binary")
    both = sent.unionByName(weights, allowMissingColumns=True).repartitionById(n_buckets, F.col("bucket"))
    answered = both.mapInArrow(answer, schema).drop("stored").repartitionById(n_buckets, F.col("bucket"))
    scored = answered.mapInArrow(add_up, f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(key, "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihoods(spark, root: str) -> DataFrame:
    """Log-probabilities of every document; a seventh of them is held out of the counts."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = key_remainder("doc_id", 7) == 2
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


ship_with_tasks(__name__)

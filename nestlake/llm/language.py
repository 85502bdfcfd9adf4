"""Language identification for texts that may mix languages.

A word's script first narrows the languages that it can belong to.  Each word
then gets a score per language from hashed byte trigrams, and the best path
through the words (Viterbi) with a price on every switch labels spans of one
language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestlake.llm.sampling import bounded_sample, key_remainder
from nestlake.llm.textarrays import add_text_columns, find_words, mix, slices, sum_by_text, text_bytes
from nestlake.session import ship_with_tasks
from nestlake.sources.tables import read_table

BITS = 16
#: Texts per language that a model is fitted on at most.
SAMPLE_PER_LANGUAGE = 2_000
#: What a switch of language costs, in nats.
SWITCH_PENALTY = 12.0
#: A language uses a script if at least this share of its words does.
SCRIPT_SHARE = 0.001
UNKNOWN = "und"

#: Where the code point ranges of scripts begin; a range ends where the next begins.
SCRIPTS = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Indic"),
    (0x0E00, "Thai and Lao"),
    (0x0F00, "Tibetan"),
    (0x1000, "Burmese"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "other"),
    (0x3040, "Kana"),
    (0x3100, "Han"),
    (0xAC00, "Hangul"),
    (0xD800, "other"),
    (0x20000, "Han"),
)
_SCRIPT_STARTS = np.array([s for s, _ in SCRIPTS])
_NAMES = list(dict.fromkeys(n for _, n in SCRIPTS))
_SCRIPT_NUMBERS = np.array([_NAMES.index(n) for _, n in SCRIPTS])


def _letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where letters begin in UTF-8 bytes, and their code points."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    first = data[lead].astype(np.int64)
    points = np.where(first < 0x80, first, np.where(first < 0xE0, first & 0x1F, np.where(first < 0xF0, first & 0x0F, first & 0x07)))
    for k, least in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
        more = np.flatnonzero(first >= least)
        points[more] = (points[more] << 6) | (data[lead[more] + k] & 0x3F)
    seen = np.zeros(0x110000, bool)
    seen[points] = True
    kinds = np.flatnonzero(seen)
    seen[kinds] = [chr(p).isalpha() for p in kinds]
    ok = seen[points]
    return lead[ok], points[ok]


def _word_scripts(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The script of each word's first letter, -1 for words without one."""
    at, points = _letters(data)
    out = np.full(len(starts), -1)
    if len(at):
        k = np.minimum(np.searchsorted(at, starts), len(at) - 1)
        has = (at[k] >= starts) & (at[k] < stops)
        out[has] = _SCRIPT_NUMBERS[np.searchsorted(_SCRIPT_STARTS, points[k[has]], "right") - 1]
    return out


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that end at each byte; A-Z count as a-z."""
    x = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    padded = np.concatenate([np.full(2, 32, np.uint64), x])
    return (mix((padded[:-2] << np.uint64(16)) | (padded[1:-1] << np.uint64(8)) | x) >> np.uint64(64 - BITS)).astype(np.int32)


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels (columns) of each row with the greatest sum of scores less ``penalty`` for every change."""
    rows = scores.tolist()
    best, back = rows[0], []
    for row in rows[1:]:
        top = max(best)
        winner, switched = best.index(top), top - penalty
        back.append([k if value >= switched else winner for k, value in enumerate(best)])
        best = [max(value, switched) + s for value, s in zip(best, row, strict=True)]
    path = [best.index(max(best))]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigram buckets per language, and which scripts each language uses."""

    languages: list[str]
    logs: np.ndarray
    scripts: np.ndarray

    def label_words(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The language number of each word, -1 for words without letters.

        A text in which no stretch of words gains more than one switch costs by
        leaving the text's best single language keeps that language throughout;
        only the others need the search for a path.
        """
        n, scripts = len(self.languages), _word_scripts(data, starts, stops)
        buckets = _trigrams(data)
        scores = np.empty((len(starts), n))
        for k in range(n):
            sums = np.concatenate([[0.0], np.cumsum(self.logs[k][buckets], dtype=np.float64)])
            scores[:, k] = sums[stops] - sums[starts]
        fits = self.scripts[:, scripts].T
        fits |= ~fits.any(axis=1, keepdims=True)
        scores = np.where(fits, scores - scores.max(axis=1, keepdims=True), -1e4)
        scores[scripts < 0] = 0
        if n == 1 or not len(starts):
            return np.where(scripts < 0, -1, 0)

        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        main = sum_by_text(scores, first).argmax(axis=1)
        own = scores[np.arange(len(text)), main[text]]
        others = scores.copy()
        others[np.arange(len(text)), main[text]] = -np.inf
        gain = np.cumsum(others.max(axis=1) - own)
        gain = np.concatenate([[0.0], gain])
        labels = main[text]
        apart = np.arange(len(first) - 1) * (np.ptp(gain) + 1)  # keeps the minimum of one text out of the next
        low = np.minimum.accumulate(gain[:-1] - apart[text]) + apart[text]
        leaves = np.zeros(len(first) - 1, bool)
        leaves[text[gain[1:] - low > SWITCH_PENALTY]] = True
        for t in np.flatnonzero(leaves):
            labels[first[t] : first[t + 1]] = best_path(scores[first[t] : first[t + 1]], SWITCH_PENALTY)
        return np.where(scripts < 0, -1, labels)


def fit_languages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """A model of every non-null value of ``lang``, from about ``sample_per_language`` whole texts of each."""
    known = bounded_sample(docs.where(F.col(lang).isNotNull()).select(key, text, lang), key, sample_per_language, by=lang)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches, text):
            data, bounds = text_bytes(part.column(text))
            starts, stops, first = find_words(data, bounds)
            scripts = _word_scripts(data, starts, stops)
            buckets, space = _trigrams(data), (data == 32) | ((data >= 9) & (data <= 13))
            for t, name in enumerate(part.column(lang).to_pylist()):
                total = totals.setdefault(name, np.zeros((1 << BITS) + len(_NAMES), np.int64))
                mine = slice(bounds[t], bounds[t + 1])
                total[: 1 << BITS] += np.bincount(buckets[mine][~space[mine]], minlength=1 << BITS)
                used = scripts[first[t] : first[t + 1]]
                total[1 << BITS :] += np.bincount(used[used >= 0], minlength=len(_NAMES))
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])], names=["l", "i", "n"])

    counts = known.mapInArrow(count, "l string, i long, n long").groupBy("l", "i").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["l"].unique())
    table = np.zeros((len(names), (1 << BITS) + len(_NAMES)))
    table[np.searchsorted(names, counts["l"]) if names else [], counts["i"]] = counts["n"]
    grams, scripts = table[:, : 1 << BITS] + 0.5, table[:, 1 << BITS :]
    logs = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(names, logs, scripts >= np.maximum(SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True), 1))


SPAN = T.StructType(
    [T.StructField("lang", T.StringType()), T.StructField("first_word", T.IntegerType()), T.StructField("n_words", T.IntegerType())]
)


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_spans``.

    A span is a run of words in one language; words without letters belong to no
    span and don't end one.  The prediction is the language with the most bytes
    in such words, and the score its share of them.  Null texts, texts without
    letters and all texts under an empty model are ``und`` with score 0.
    """
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def compute(column: pa.Array, _: pa.RecordBatch) -> list:
        data, bounds = text_bytes(column)
        starts, stops, first = find_words(data, bounds)
        n = len(model.languages)
        labels = model.label_words(data, starts, stops, first) if n else np.full(len(starts), -1)
        text_of = np.repeat(np.arange(len(column)), np.diff(first))
        ok = np.flatnonzero(labels >= 0)
        sizes = np.zeros((len(column), n + 1))
        np.add.at(sizes, (text_of[ok], labels[ok]), (stops - starts)[ok])
        sizes[:, n] = np.where(sizes.any(axis=1), 0, 1e-9)
        best = sizes.argmax(axis=1)
        score = np.where(best == n, 0.0, sizes.max(axis=1) / sizes.sum(axis=1))

        new = np.ones(len(ok), bool)
        new[1:] = (labels[ok][1:] != labels[ok][:-1]) | (text_of[ok][1:] != text_of[ok][:-1])
        begin, end = ok[new], ok[np.append(new[1:], True)[: len(ok)]]
        spans = pa.StructArray.from_arrays(
            [names.take(pa.array(labels[begin])),
             pa.array((begin - first[text_of[begin]]).astype(np.int32)), pa.array((end - begin + 1).astype(np.int32))],
            names=SPAN.names,
        )
        offsets = pa.array(np.searchsorted(text_of[begin], np.arange(len(column) + 1)).astype(np.int32))
        return [names.take(pa.array(best)), score, pa.ListArray.from_arrays(offsets, spans)]

    new = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("lang_spans", T.ArrayType(SPAN))]
    return add_text_columns(docs, text, new, compute)


def document_languages(spark, root: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out of the training."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(key_remainder("doc_id", 3) != 1))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (key_remainder("doc_id", 3) == 1).alias("held_out"),
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_spans"),
    )


ship_with_tasks(__name__)

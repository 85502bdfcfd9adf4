"""Quality rules whose limits adapt to each language and source.

Fixed cut-offs punish sources that are merely different.  Here every document
gets a few measures; mergeable quantile sketches of the measures per language
and source give upper limits, and documents beyond a limit of their own group
are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.llm.columns import SPACES, count_of, let, words_of
from nestlake.session import fresh_dir
from nestlake.sources.tables import read_table, write_and_read

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Measures that mark junk when they are high, with the least distance that a
#: limit keeps from the group's third quartile.  The distance keeps groups whose
#: documents are all alike from rejecting slight deviations.
SLACK = {"symbols_per_word": 0.1, "chars_per_word": 6.0, "repeated_lines": 0.5}


def repeated_window_words(words: Column, size: int = WINDOW) -> Column:
    """How many words lie in a window of ``size`` words that the text holds twice or more.

    Windows are compared by hash.  Only texts with a repeated window pay for
    sorting; covered words are counted from the gaps between window starts.
    """

    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda p, j: F.least(F.lit(size), F.coalesce(F.get(starts, j + 1) - p, F.lit(size)))
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated_starts(ordered: Column) -> Column:
        twins = F.filter(
            ordered,
            lambda x, j: F.coalesce(F.get(ordered, j + 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(ordered, j - 1)["h"] == x["h"], F.lit(False)),
        )
        return F.sort_array(F.transform(twins, lambda x: x["i"]))

    def repeats(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            let(let(ordered, repeated_starts), covered)
        )

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - size),
            lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size))),
        )

    return F.when(F.size(words) < size, F.lit(0).cast("long")).otherwise(
        let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), repeats)
    )


def measure_texts(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the measures of each document; a null text has no words and no lines.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words`` (words in windows of five that occur again).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = let(
        words_of(whole),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words")),
    )
    line_counts = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return docs.select(
        *keys,
        (F.char_length(whole) - count_of(whole, SPACES)).cast("long").alias("word_chars"),
        count_of(whole, SYMBOLS).alias("n_symbols"),
        counts.alias("_words"),
        line_counts.alias("_lines"),
    ).select(*keys, "word_chars", "n_symbols", "_words.*", "_lines.*")


def _ratios() -> dict[str, Column]:
    return {
        "symbols_per_word": F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
        "chars_per_word": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def adaptive_limits(measures: DataFrame, groups: list[str], reach: float = 3.0, weight: int = 10) -> DataFrame:
    """One row per combination of ``groups`` with an upper limit for each measure in ``SLACK``.

    A limit is the third quartile plus ``reach`` times the distance between the
    quartiles, and at least the measure's slack.  Few documents say little about
    their group, so its limit is averaged with that of its first column's value
    (the language), which counts as much as ``weight`` documents and whose sketch
    is merged from the sketches of its groups.
    """
    sketches = measures.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(x).alias(k) for k, x in _ratios().items())
    )
    wider = sketches.groupBy(F.col(groups[0]).alias("_wide")).agg(
        *(F.kll_merge_agg_double(k).alias(f"_{k}") for k in SLACK)
    )

    def limit(sketch: Column, slack: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(F.lit(slack), reach * (high - low))

    return sketches.join(wider, F.col(groups[0]).eqNullSafe(F.col("_wide"))).select(
        *groups,
        *(
            ((F.col("n") * limit(F.col(k), slack) + weight * limit(F.col(f"_{k}"), slack)) / (F.col("n") + weight)).alias(f"max_{k}")
            for k, slack in SLACK.items()
        ),
    )


def judge_quality(
    docs: DataFrame, key: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """One row per row of ``docs``: its key, measures, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts under ten words or with more than a fifth of
    their words in repeated windows.  ``kept`` is false for those and for texts
    beyond a limit of their group.  A null group value is a value like any
    other; an empty table gives an empty result.

    The measures are written once to the shared folder: the sketches and the
    join read that small table, so texts are scanned a single time.
    """
    spark = docs.sparkSession
    names = [f"_group{i}" for i in range(len(groups))]
    renamed = docs.select(
        F.col(key).alias("_key"), F.col(text).alias("_text"), *(F.col(g).alias(n) for g, n in zip(groups, names, strict=True))
    )
    measures = write_and_read(measure_texts(renamed, ["_key", *names], "_text"), fresh_dir(spark, "measures"))
    limits = write_and_read(
        adaptive_limits(measures, names).select(*(F.col(n).alias(f"{n}_") for n in names), *(f"max_{k}" for k in SLACK)),
        fresh_dir(spark, "limits"),
    )
    same_group = F.lit(True)
    for n in names:
        same_group = same_group & F.col(n).eqNullSafe(F.col(f"{n}_"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = F.lit(True)
    for k, x in _ratios().items():
        within = within & (x <= F.col(f"max_{k}"))
    return measures.join(limits, same_group, "left").select(
        F.col("_key").alias(key),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.coalesce(within, F.lit(True))).alias("kept"),
    )


def document_quality(spark, root: str) -> DataFrame:
    """Measures and verdict of every document of the lake."""
    return judge_quality(read_table(spark, root, "documents"))

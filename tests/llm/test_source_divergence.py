"""The comparison of sources against a plain count in whole numbers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from nestlake.llm import source_divergence
from nestlake.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least_docs, top):
    """All parts of the report, worked out group by group."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang, by_term in held.items():
        kept = [t for t, n in by_term.items() if n >= least_docs]
        groups = {s: {t: c[t] for t in kept} for (other, s), c in counts.items() if other == lang}
        whole = {t: sum(c[t] for c in groups.values()) for t in kept}

        def share(c, t):
            return 1 + 1_000_000_000 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept))

        def value(p, q):
            return (p - q) ** 2 // (p + q)

        shares = {s: {t: share(c, t) for t in kept} for s, c in groups.items()}
        q = {t: share(whole, t) for t in kept}
        for s, p in shares.items():
            pairs = [(sum(value(p[t], p2[t]) for t in kept), s2) for s2, p2 in shares.items() if s2 != s]
            terms = [(value(p[t], q[t]), t) for t in kept if groups[s][t] and p[t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, v, i) for i, (v, item) in enumerate(items, 1) if part == "pair" or i <= top]
    return sorted(out)


def compare(spark, rows, least_docs=2, top=3):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n int")
    found = source_divergence.audit_sources(docs, least_docs=least_docs, top=top)
    assert sorted(map(tuple, found.collect())) == plain(rows, least_docs, top)


def test_report_on_odd_rows(spark):
    # Made up for the test: nulls, no terms, one long text, repeated rows, a source alone and one group with most rows.
    draw = random.Random(3)
    words = ["Ärger", "apple", "APPLE", "漢字", "été", "b", "zeta", "a1b2", "x_y", "ÿ", "mild", "🎉"] + [f"w{c}" for c in "abcdefghijkl"]
    rows = [
        (" ".join(draw.choices(words, k=draw.randint(0, 30))), draw.choice(["en", "en", "en", None, "fr"]), draw.choice(["web", "web", "web", "news", None, "books"]))
        for _ in range(150)
    ]
    rows += [(None, "en", "web"), ("", "en", "silent"), ("123 !", "xx", "one"), ("- -", "xx", "two"), ("alone", "yy", "only")]
    rows += [("apple pie " * 20_000, "fr", "books")] + [("the same words", "en", "news")] * 4
    compare(spark, rows)
    compare(spark, rows, least_docs=1, top=1)
    empty = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.audit_sources(empty).collect() == []


def test_report_on_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert sorted(map(tuple, source_divergence.document_sources(spark, sf0001).collect())) == plain(rows, 10, 10)


def test_skyband_keeps_what_fewer_than_k_rows_rule_out():
    draw = np.random.default_rng(1)
    for n, k in ((0, 1), (1, 1), (1500, 3), (2000, 10)):
        high, low = draw.integers(0, 60, n), draw.integers(0, 60, n)
        rivals = [int(((high[:i] >= high[i]) & (low[:i] <= low[i])).sum()) for i in range(n)]
        assert source_divergence.skyband(high, low, k).tolist() == [i for i, x in enumerate(rivals) if x < k]


def test_frequencies_of_huge_counts_are_exact(spark):
    count, total, kinds = 7 * 10**14 + 12_345, 9 * 10**14 + 7, 123_456_789
    exact = 1 + 1_000_000_000 * (count + 2) // (total + 2 * kinds)
    assert source_divergence._scaled(np.array([count + 2]), total + 2 * kinds)[0] == exact
    row = spark.range(1).selectExpr(f"{count}L as n", f"{total}L as t", f"{kinds}L as v")
    assert row.select(source_divergence._frequency("n", "t", "v")).first()[0] == exact

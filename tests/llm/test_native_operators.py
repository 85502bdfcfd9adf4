"""Quality rules, line dedup and URL filters against plain Python versions of the same rules."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from nestlake.llm import line_dedup, quality_rules, url_filters
from nestlake.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\f\r"

# Texts made up for the tests: empty, repeated, very long, non-ASCII and odd white space.
TEXTS = [
    None,
    "",
    "   \n\t\n",
    "one two three four five one two three four five",
    "a b a b a b a b a b a b",
    "É è ü É è ü É è ü É è ü",
    "Terms of Use apply to all visitors\nfirst own line",
    "  terms of use apply to all visitors\t\nsecond own line\n",
    "TERMS OF USE APPLY TO ALL VISITORS\r\nterms of use apply to all visitors\nthird",
    "Terms of use apply to all visitors",
    "x" * 50_000,
    "word " * 20_000,
    "### $$$ *** && | <>" * 3,
    "Éléments partagés par plusieurs pages\nn",
    "éléments partagés par plusieurs pages\nn",
]


def frame(spark, texts):
    rows = [(i, t, None if i % 4 == 0 else "en", f"s{i % 2}", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, positions string")


def expected_measures(text):
    words = WORD.findall(text or "")
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def expected_lines(texts, min_chars=20, min_docs=3):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    norm = {i: [x.strip(SPACES).translate(lower) for x in (t or "").split("\n")] for i, t in texts.items()}
    holders = defaultdict(set)
    for i, keys in norm.items():
        for k in keys:
            if len(k) >= min_chars:
                holders[k].add(i)
    out = {}
    for i, keys in norm.items():
        lines = (texts[i] or "").split("\n")
        stay = [x for x, k in zip(lines, keys) if len(holders[k]) < min_docs or i == max(holders[k])]
        out[i] = (len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest())
    return out


def test_measures_match_plain_python(spark):
    rows = quality_rules.judge_quality(frame(spark, TEXTS)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected_measures(TEXTS[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_measures_of_whole_table(spark, lake):
    texts = {r.doc_id: r.text for r in read_table(spark, lake, "documents").collect()}
    for r in quality_rules.document_quality(spark, lake).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected_measures(texts[r.doc_id]), r.doc_id


def test_limits_adapt_to_the_group(spark):
    # Made-up sources: tables with a bar after every word are normal in one and stand out in the other.
    plain = "plain words that say something new about number {} and a few more {} things here"
    rows = [(i, plain.format(i, i * 7), "en", "prose") for i in range(100)]
    rows += [(1000 + i, plain.format(i, i * 7).replace(" ", " | "), "en", "tables") for i in range(100)]
    rows += [(5000, plain.format("x", "y").replace(" ", " | "), "en", "prose")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs).collect()}
    assert [k for k, v in kept.items() if not v] == [5000]


def test_verdicts_match_exact_quantiles(spark, lake):
    rows = {(r.doc_id, r.lang, r.source, r.text) for r in read_table(spark, lake, "documents").collect()}

    def ratios(text):
        words, chars, symbols, repeated, _, _ = expected_measures(text)
        lines = sum(bool(WORD.search(x)) for x in (text or "").split("\n"))
        return chars / max(words, 1), symbols / max(words, 1), repeated / max(lines, 1)

    groups = defaultdict(list)
    for _, lang, source, text in rows:
        groups[lang, source].append(ratios(text))
        groups[lang].append(ratios(text))

    def limit(values, k, slack, error):  # the sketch may be off by a few ranks
        values = sorted(v[k] for v in values)
        low, high = (values[min(max(round((q + e) * len(values) + (1 if e > 0 else -1)), 0), len(values) - 1)] for q, e in ((0.25, -error), (0.75, error)))
        return high + max(slack, 3 * (high - low))

    sure = 0
    kept = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols): r.kept for r in quality_rules.document_quality(spark, lake).collect()}
    for i, lang, source, text in rows:
        own, wide = groups[lang, source], groups[lang]
        verdicts = set()
        for error in (-0.03, 0.03):
            limits = [(len(own) * limit(own, k, s, error) + 10 * limit(wide, k, s, error)) / (len(own) + 10) for k, s in enumerate((6.0, 0.1, 0.5))]
            verdicts.add(all(x <= y + 1e-9 for x, y in zip(ratios(text), limits)) and not expected_measures(text)[5])
        if len(verdicts) == 1:
            sure += 1
            assert kept[i, *expected_measures(text)[:3]] in verdicts, i
    assert sure >= 0.97 * len(rows)


def test_quality_of_an_empty_table(spark):
    assert quality_rules.judge_quality(frame(spark, TEXTS).limit(0)).count() == 0


def test_shared_lines_match_plain_python(spark):
    texts = dict(enumerate(TEXTS))
    out = line_dedup.drop_shared_lines(frame(spark, TEXTS))
    assert set(out.select("document.*").columns) == {"doc_id", "text", "lang", "source", "positions"}
    got = {
        r.document.doc_id: (r.n_lines, r.n_dropped, hashlib.sha256((r.document.text or "").encode()).hexdigest())
        for r in out.collect()
    }
    assert got == expected_lines(texts)
    assert got[9][1] == 0 and got[6][1] == 1  # the last holder keeps its line


def test_shared_lines_of_whole_table(spark, lake):
    texts = {r.doc_id: r.text for r in read_table(spark, lake, "documents").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in line_dedup.document_lines(spark, lake).collect()}
    assert got == expected_lines(texts)
    assert any(r[1] for r in got.values())


def test_repeated_rows_count_as_one_document(spark):
    docs = frame(spark, ["the same long line of text here", "other"])
    assert line_dedup.drop_shared_lines(docs.union(docs).union(docs)).where("n_dropped > 0").isEmpty()


def expected_verdict(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for action, rule in (
        ("allow", "org/"),
        ("block", "example.org/es/"),
        ("block", "example.org/en/1"),
        ("allow", "com/fr/"),
        ("block", "com/de/"),
    ):
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p) and (not best or len(rule) > len(best[1])):
            best = (action, rule)
    if best:
        return host, path, best[1], best[0]
    words = (
        "pharmacy|pharma|pills|viagra|cialis|drugstore|ads|adserver|adservice|advertising|banners|popunder|tracker|trackers|tracking|telemetry"
        "|casino|casinos|bet|bets|betting|gambling|poker|jackpot|lottery|adult|porn|porno|xxx|escorts|camgirls|spam"
    )
    spam = re.search(rf"(^|[.-])({words})([.-]|$)", host)
    return host, path, None, "block" if spam else "allow"


def test_url_verdicts_match_plain_python(spark, lake):
    urls = {r.page_id: r.url for r in read_table(spark, lake, "pages").select("page_id", "url").collect()}
    got = {r.page_id: tuple(r)[1:] for r in url_filters.page_verdicts(spark, lake).collect()}
    assert got == {k: expected_verdict(u) for k, u in urls.items()}


def test_odd_urls(spark):
    # Made-up addresses with missing parts, upper case and rules that nearly fit.
    urls = [
        None, "", "no scheme", "http://", "http://org", "http://ORG/", "http://x.Example.org/en/1", "ftp://myorg/",
        "http://example.org?x=/es/", "http://a.com/fr/x#/de/", "http://a.com/DE/", "http://win.casino.net",
        "http://a.net/casino/", "http://ex://b.org/", "http://é.example.org/es/\nx",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages).collect()}
    assert got == {i: expected_verdict(u) for i, u in enumerate(urls)}
    assert url_filters.judge_urls(pages.limit(0)).count() == 0


def test_hosts_of_blocked_categories(spark):
    # Made-up hosts.
    hosts = {"buy-pills.net": "block", "ads.shop.net": "block", "my-tracker.net": "block", "poker.net": "block", "xxx.net": "block",
             "uploads.net": "allow", "alphabet.net": "allow", "pillswood.net": "allow"}
    pages = spark.createDataFrame([(h, f"http://{h}/") for h in hosts], "page_id string, url string")
    assert {r.page_id: r.verdict for r in url_filters.judge_urls(pages).collect()} == hosts


def test_rule_without_a_whole_token_is_refused():
    with pytest.raises(ValueError):
        url_filters.UrlRule("block", "x", ())

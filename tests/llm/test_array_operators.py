"""The operators that work on batches of texts, against brute force, exact round trips and held-out texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nestlake.llm import (
    decontamination,
    language,
    pieces,
    quality_classifier,
    similarity_join,
    suffix_tree_lm,
    textarrays,
)
from nestlake.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, score string, pieces string"

# Made up for the tests: missing, empty, wordless, short, long, repeated and non-Latin texts.
ODD = [
    None, "", " \n\t ", "a", "one two", "x" * 30_000, "again and " * 3_000, " ▁ tab\tand  spaces \n\r", "漢字 🎉 é ß Ж",
    *["same text here for you and me, retold by unlikely neighbours every midwinter evening"] * 2, "12 345 6.7 %",
    *["extraordinarily unpredictable segmentations notwithstanding, " * 9] * 2,
]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)


def texts_of(spark, lake):
    return {r.doc_id: r.text for r in read_table(spark, lake, "documents").select("doc_id", "text").collect()}


def test_words_and_hashes_of_spans():
    column = pa.array(ODD).slice(1)
    data, bounds = textarrays.text_bytes(column)
    starts, stops, first = textarrays.find_words(data, bounds)
    words = [data[a:b].tobytes().decode() for a, b in zip(starts, stops)]
    assert [words[a:b] for a, b in zip(first[:-1], first[1:])] == [WORD.findall(t or "") for t in ODD[1:]]
    hashes = textarrays.SpanHashes(data).of(starts, stops)
    assert len(set(hashes.tolist())) == len(set(words))


# Sampled pieces


@pytest.fixture(scope="module")
def table():
    return pieces.load_pieces(pieces.tokenizer_path())


def test_pieces_round_trip_and_agree_with_the_library(spark, table):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.tokenizer_path())
    docs = frame(spark, ODD)
    rows = pieces.decode_texts(pieces.encode_texts(docs, table), table).collect()
    assert [r.decoded for r in rows] == ODD and all(r.lossless for r in rows)
    for r in rows:
        if r.text and "▁" not in r.text:
            assert library.decode(r.pieces) == r.text
    again = {r.doc_id: r.pieces for r in pieces.encode_texts(docs.repartition(5), table).collect()}
    assert again == {r.doc_id: r.pieces for r in rows}
    other = {r.doc_id: r.pieces for r in pieces.encode_texts(docs, table, seed=1).collect()}
    assert other[6] != again[6] and other[12] != again[12] != again[13]  # rows draw for themselves
    assert pieces.encode_texts(docs.limit(0), table).count() == 0


def test_pieces_are_drawn_by_their_weight(table):
    # All segmentations of a word, weighted by hand, against how often each is drawn.
    word = b" there"
    weight = {table.data[a:b].tobytes(): 0.0 for a, b in zip(table.bounds[:-1], table.bounds[1:])}
    known = dict(zip(table.hashes.tolist(), zip(table.ids.tolist(), table.weights.tolist())))
    data = np.frombuffer(word, np.uint8)
    spans = textarrays.SpanHashes(data)

    def paths(at):
        if at == len(word):
            yield (), 0.0
        for end in range(at + 1, len(word) + 1):
            piece, w = known.get(int(spans.of(np.array([at]), np.array([end]))[0]), (-1, 0.0))
            if piece >= 0:
                for rest, more in paths(end):
                    yield (piece, *rest), w + more

    chances = {p: math.exp(w) for p, w in paths(0)}
    total = sum(chances.values())
    n = 20_000
    texts = np.tile(data, n)
    ids, counts = pieces.encode(texts, np.arange(n + 1) * len(word), textarrays.mix(np.arange(n, dtype=np.uint64)), pieces.LatticeStore(table))
    ends = np.cumsum(counts)
    drawn = Counter(tuple(ids[b - c : b].tolist()) for b, c in zip(ends, counts))
    assert set(drawn) <= set(chances) and word in weight
    for path, chance in chances.items():
        assert abs(drawn[path] / n - chance / total) < 0.015


# Quality classifier


def test_classifier_on_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in read_table(spark, sf001, "labels").collect()}
    rows = quality_classifier.document_scores(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(a == b for a, b in held) >= 0.95 * len(held) > 0


def test_classifier_scores_odd_texts(spark):
    docs = frame(spark, ODD)
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, None), (99, 1)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, labels)).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    untrained = quality_classifier.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score_quality(docs, untrained).collect()} == {0.5}


# Languages


def test_language_of_held_out_documents(spark, lake):
    truth = {r.doc_id: r for r in read_table(spark, lake, "documents").select("doc_id", "lang", "text").collect()}
    rows = language.document_languages(spark, lake).collect()
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", truth[r.doc_id].text or "")) for r in rows)
    held = [r.lang_pred == truth[r.doc_id].lang for r in rows if r.held_out and r.lang_pred != "und" and truth[r.doc_id].lang]
    assert sum(held) >= 0.97 * len(held) > 0


def test_spans_of_a_mixed_text(spark):
    # Made-up training texts: words of one language each.
    english = "the house and the garden with three old trees where they went this morning "
    russian = "дом и сад где они были утром вместе "
    german = "das haus und der garten mit drei alten bäumen zwischen ihnen heute morgen "
    docs = spark.createDataFrame(
        [(i, t * 3, n) for i, (t, n) in enumerate([(english, "en"), (russian, "ru"), (german, "de")] * 4)], "doc_id long, text string, lang string"
    )
    model = language.fit_languages(docs)
    mixed = spark.createDataFrame([(1, english + "42 " + german + russian), (2, "123 ..."), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language.label_languages(mixed, model).collect()}
    assert [(s.lang, s.first_word, s.n_words) for s in got[1].lang_spans] == [("en", 0, 14), ("de", 15, 13), ("ru", 28, 8)]
    assert [(got[i].lang_pred, got[i].score, got[i].lang_spans) for i in (2, 3)] == [("und", 0.0, [])] * 2
    empty = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.label_languages(mixed, empty).collect()} == {"und"}


def test_best_path_is_the_best_of_all():
    rng = np.random.default_rng(3)
    for _ in range(30):
        scores = rng.normal(size=(6, 3))

        def value(path, scores=scores):
            return sum(scores[i, k] for i, k in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))

        every = (tuple((n // 3**i) % 3 for i in range(6)) for n in range(3**6))
        assert value(language.best_path(scores, 1.5).tolist()) == pytest.approx(max(map(value, every)))


# Language model


def tokens_of(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]


def check_likelihoods(rows, texts, training):
    counts = Counter(t for i in training for t in tokens_of(texts[i]))
    total, kinds = sum(counts.values()), len(counts)
    for r in rows:
        tokens = tokens_of(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)


def test_likelihoods_of_whole_table(spark, lake):
    texts = texts_of(spark, lake)
    rows = suffix_tree_lm.document_likelihoods(spark, lake).collect()
    assert len(rows) == len(texts)
    check_likelihoods(rows, texts, [i for i in texts if zlib.crc32(str(i).encode()) % 7 != 2])
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def plain_scores(texts, training):
    """Log-probabilities under the same tree, built with dictionaries."""

    def tokens(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]  # None ends a text, and stands before it

    counts = [Counter(), Counter(), Counter()]
    for text in training:
        row = tokens(text)
        for size, count in enumerate(counts, 1):
            padded = ([None] if size > 1 else []) + row
            count.update(tuple(padded[i : i + size]) for i in range(len(padded) - size + 1))
    total, kinds = sum(counts[0].values()), len(counts[0])
    cost = 0.5 * math.log(total)
    shorter = {g: (n, math.log((n + 1) / (total + kinds + 1))) for g, n in counts[0].items()}
    rests, weights = {}, {}
    for count in counts[1:]:
        states = defaultdict(dict)
        for g, n in count.items():
            if n >= suffix_tree_lm.LEAST_COUNT and shorter.get(g[:-1], (0,))[0] >= suffix_tree_lm.LEAST_CONTEXT and g[1:] in shorter:
                states[g[:-1]][g] = n, shorter[g[1:]][1]
        level = {}
        for context, after in states.items():
            seen = shorter[context][0]
            kept = {}
            for g, (n, below) in after.items():
                expected = seen * math.exp(below)
                if n * math.log(n / expected) - n + expected > cost:
                    kept[g] = n, below, math.log((n - suffix_tree_lm.DISCOUNT) / seen)
            if kept:
                left = [max(1 - sum(math.exp(x[i]) for x in kept.values()), 1e-6) for i in (2, 1)]
                rest = math.log(left[0] / left[1])
                gain = sum(n * (log - below) for n, below, log in kept.values())
                if gain + max(seen - sum(x[0] for x in kept.values()), 0) * rest > cost * len(kept):
                    rests[context] = rest
                    weights |= {g: log - below - rest for g, (_, below, log) in kept.items()}
            level |= {g: (n, below + rests.get(context, 0) + weights.get(g, 0)) for g, (n, below) in after.items()}
        shorter = level
    out = []
    for text in texts:
        row, score = [None, *tokens(text)], 0.0
        for i in range(1, len(row)):
            score += math.log((counts[0][row[i],] + 1) / (total + kinds + 1))
            for size in range(1, min(i, 2) + 1):
                context = tuple(row[i - size : i])
                score += rests.get(context, 0) + weights.get((*context, row[i]), 0)
        out.append(score / math.log(10))
    return out, len(rests)


@pytest.mark.parametrize("frequent", [0, 50, 1 << 20])
def test_likelihoods_under_a_plain_model(spark, lake, frequent):
    texts = texts_of(spark, lake)
    texts = [texts[i] for i in sorted(texts)] + ["the the the", None]
    training = [t for i, t in enumerate(texts) if i % 5]
    want, n_states = plain_scores(texts, training)
    rows = suffix_tree_lm.score_texts(frame(spark, texts), frame(spark, training), frequent=frequent).collect()
    assert n_states > 20
    assert {r.doc_id: r.score for r in rows} == pytest.approx(dict(enumerate(want)), rel=1e-9, abs=1e-6)


def test_likelihoods_of_odd_texts(spark):
    docs = frame(spark, ODD)
    check_likelihoods(suffix_tree_lm.score_texts(docs, docs, frequent=5).collect(), dict(enumerate(ODD)), range(len(ODD)))
    again = suffix_tree_lm.score_texts(docs.unionByName(docs), docs).collect()  # each row is scored for itself
    assert len(again) == 2 * len(ODD) and len({(r.doc_id, r.n_tokens, round(r.score, 6)) for r in again}) == len(ODD)
    check_likelihoods(suffix_tree_lm.score_texts(docs, docs.limit(0)).collect(), dict(enumerate(ODD)), [])
    assert suffix_tree_lm.score_texts(docs.limit(0), docs).count() == 0


def test_probabilities_after_a_state_sum_to_one(spark):
    # Made-up texts in which "b" nearly always follows "a".
    docs = spark.createDataFrame([(i, "a b c a b a d " * 40) for i in range(30)], "doc_id long, text string")
    words = suffix_tree_lm.count_tokens(docs)
    counts = {r.gram: r.n for r in words.collect()}
    total = sum(counts.values())
    levels = suffix_tree_lm.grow_tree(docs, "text", words, total, len(counts))
    rest = 1 / (total + len(counts) + 1)  # what single tokens leave to unseen ones
    a = int(suffix_tree_lm.tokenise(pa.array(["a"]))[0].hashes.view(np.int64)[0])
    after = [r for r in levels[0].collect() if r.context == a and r.rest is not None]
    assert after
    grams = {int(suffix_tree_lm._gram(np.array([a, t]).view(np.uint64)[:1], np.array([t]).view(np.uint64)).view(np.int64)[0]): t for t in counts}
    weights = {grams[r.gram]: r.weight or 0 for r in after}
    assert sum((n + 1) * rest * math.exp(after[0].rest + weights.get(t, 0)) for t, n in counts.items()) == pytest.approx(1, abs=5 * rest + 0.01)


def test_rare_contexts_count_in_large_corpora(spark):
    # Made-up texts: "left" is followed by "right" 40 times, among 800,000 other words.
    filler = " ".join(f"w{i * i % 997}" for i in range(20_000))
    texts = [filler] * 40 + ["left right"] * 40
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in suffix_tree_lm.score_texts(docs, docs).collect()}
    assert rows[40].score > rows[40].base_score + 3


@pytest.mark.parametrize("size", [2, 3])
def test_grams_count_alike_by_rank_and_by_hash(spark, size):
    # Made-up texts; the counts must not depend on which words travel as short numbers.
    texts = ["a b c a b a d " * 40] * 10
    docs = frame(spark, texts)
    words = suffix_tree_lm.count_tokens(docs)
    hashes = np.array([r.gram for r in words.orderBy("gram").collect()]).view(np.uint64)
    shorter = words.select("gram", F.lit(1000).cast("long").alias("n"))
    if size == 3:
        shorter = suffix_tree_lm._count_grams(docs, "text", 2, shorter, 1, hashes).select("gram", "n")
    counts = [
        sorted(tuple(r) for r in suffix_tree_lm._count_grams(docs, "text", size, shorter, 1, ranked).collect())
        for ranked in (hashes, hashes[:2], hashes[:0])
    ]
    assert counts[0] and counts[0] == counts[1] == counts[2]


def test_numbers_that_differ_little_pack_well():
    steps = np.arange(10_000, dtype=np.uint64) % np.uint64(200)
    packed = suffix_tree_lm._to_planes(steps)
    assert (suffix_tree_lm._from_planes(b"12" + packed, np.uint64, len(steps), 2) == steps).all()
    assert packed[10_000:] == bytes(70_000)


# Near-duplicates


def ngram_set(text):
    words = WORD.findall(text or "")
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4)) or frozenset([tuple(words)] if words else [])


def expected_groups(texts):
    sets = {i: ngram_set(t) for i, t in texts.items()}
    holders = defaultdict(list)
    for i, grams in sets.items():
        for g in grams:
            holders[g].append(i)
    links, parent = Counter(), {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, grams in sets.items():
        for j, n in Counter(j for g in grams for j in holders[g] if j != i).items():
            if n >= 0.8 * (len(grams) + len(sets[j]) - n):
                links[i] += 1
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (root(i), links[i]) for i in sets}


def groups_of(df):
    return {r.doc_id: (r.class_id, r.n_links) for r in df.collect()}


def test_near_duplicates_of_whole_table(spark, lake):
    assert groups_of(similarity_join.document_duplicates(spark, lake)) == expected_groups(texts_of(spark, lake))


def test_near_duplicates_across_blocks(spark):
    # A made-up crowd: copies of one text that each change a word near the end, more than fit one block.
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join([*words[: 100 + i % 20], f"new{i}"]) for i in range(60)] + ODD
    docs = frame(spark, texts)
    assert groups_of(similarity_join.near_duplicates(docs, block=7)) == expected_groups(dict(enumerate(texts)))
    assert similarity_join.near_duplicates(docs.limit(0)).count() == 0
    twice = similarity_join.near_duplicates(docs.union(docs)).collect()
    assert len(twice) == 2 * len(texts) and groups_of(docs.sparkSession.createDataFrame(twice)) == expected_groups(dict(enumerate(texts)))


def test_a_long_chain_costs_in_proportion_to_its_length(spark, monkeypatch):
    # Made-up texts that each begin three words after the one before: only neighbours are similar.
    placed = []
    place = similarity_join.place_classes

    def watched(*args):
        placed.append(place(*args))
        return placed[-1]

    monkeypatch.setattr(similarity_join, "place_classes", watched)
    for n in (200, 400):
        texts = [" ".join(f"w{k}" for k in range(3 * i, 3 * i + 60)) for i in range(n)]
        assert groups_of(similarity_join.near_duplicates(frame(spark, texts), block=5, recall=0.9999)) == expected_groups(dict(enumerate(texts)))
    short, long = (p.selectExpr("sum(parts)").first()[0] for p in placed)
    assert 200 < short and long < 2.5 * short


def test_bands_reach_the_recall():
    bands, rows = similarity_join.choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.995 and bands * rows <= similarity_join.MOST_HASHES


# Benchmark items


def test_exact_passages_are_found(spark, lake):
    texts = texts_of(spark, lake)
    items = [(r.item_id, r.text) for r in read_table(spark, lake, "benchmark").collect() if r.text]
    whole = {(i, k) for i, t in texts.items() for k, item in items if item in (t or "")}
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(spark, lake).collect()}
    assert found == whole


def test_reworded_questions(spark):
    # Made-up questions with other names and numbers; in the third document, equal values became different ones.
    item = "At noon Alice has 12 red apples and gives 5 km of rope to Peter before Alice sells 12 green pears at the old market"
    texts = [
        item.replace("Alice", "Maria").replace("12", "40"),
        "Some words before. " + item.replace("5 km", "7 miles") + " and after",
        item.replace("12 red", "3 red").replace("12 green", "4 green"),
        "An unrelated text about apples and pears at the old market",
        None,
        "",
    ]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "what is the answer"), (4, "3 4 5")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_changed for r in decontamination.find_contamination(frame(spark, texts), benchmark).collect()}
    assert found == {(0, 1): 2, (1, 1): 2}
    short = decontamination.find_contamination(frame(spark, ["so what is the answer now"]), benchmark)
    assert [r.item_id for r in short.collect()] == [3]
    assert decontamination.find_contamination(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_items_whose_sentences_begin_with_names_or_follow_other_text(spark):
    # Made-up questions.
    tom = ("Tom has 12 red apples in his old basket. Tom gives 3 of them to his younger sister. "
           "Tom then buys 7 more at the market near home.")
    benchmark = spark.createDataFrame([(0, tom), (1, "Who wrote the famous old novel?")], "item_id long, text string")
    texts = [tom.replace("Tom", "Anna"), "12) Who wrote the famous old novel?", "First of all, Who wrote the famous old novel?", "Nobody knows."]
    found = decontamination.find_contamination(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id): (r.share, r.n_changed) for r in found} == {(0, 0): (1, 1), (1, 1): (1, 0), (2, 1): (1, 0)}


# Repeated strings


def expected_cuts(texts, length=50):
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        own, gone = set(), bytearray(len(data))
        for k in range(len(data) - length + 1):
            own.add(data[k : k + length])
            if data[k : k + length] in seen:
                gone[k : k + length] = b"\1" * length
        seen |= own
        spans = sum(bool(g) and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = len(data), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest()
    return out

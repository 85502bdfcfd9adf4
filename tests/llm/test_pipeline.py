"""The stages of the corpus pipeline, each on its own input."""

import corpus_pipeline
from nestlake.sources.tables import read_table


def test_what_each_stage_keeps(spark, sf001):
    item = max((r.text or "" for r in read_table(spark, sf001, "benchmark").collect()), key=len)
    crowd = " ".join(f"word{i}" for i in range(80))
    # Made-up documents: missing and empty texts, a shared line, near copies and a benchmark item.
    texts = [None, "", *[f"own line {i * 7919}\nthis line is on every page of the site" for i in range(3)],
             crowd, crowd + " more", "Some words before. " + item + " And some after."]
    kinds = read_table(spark, sf001, "documents").schema
    values = [{"doc_id": i, "text": t, "n_chars": len(t or "")} for i, t in enumerate(texts)]
    docs = spark.createDataFrame([tuple(v.get(c) for c in kinds.names) for v in values], kinds).selectExpr("*", "'own' AS _score")

    def ids(df):
        assert df.columns == docs.columns
        return sorted(r.doc_id for r in df.collect())

    lines = corpus_pipeline.drop_shared_lines(spark, docs, sf001)
    assert ids(lines) == list(range(8))
    left = {r.doc_id: r for r in lines.collect()}
    assert [left[i].text.count("every page") for i in (2, 3, 4)] == [0, 0, 1]
    assert all(r.n_chars == len(r.text) and r._score == "own" for r in left.values() if r.text is not None)
    assert ids(corpus_pipeline.keep_one_of_each_group(spark, docs, sf001)) == [0, 1, 2, 3, 4, 5, 7]
    assert ids(corpus_pipeline.drop_contaminated(spark, docs, sf001)) == [0, 1, 2, 3, 4, 5, 6]
    scored = corpus_pipeline.keep_good_texts(spark, docs, sf001)
    assert set(ids(scored)) <= set(range(8)) and all(r._score == "own" for r in scored.collect())
    encoded = {r.doc_id: r.pieces for r in corpus_pipeline.encode(spark, docs, sf001).collect()}
    assert len(encoded) == len(texts) and all(bool(encoded[i]) == bool(t) for i, t in enumerate(texts))


def test_stages_on_an_empty_table(spark, sf001):
    docs = read_table(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0

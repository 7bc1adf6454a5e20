"""The corpus pipeline from end to end on a small made-up table."""

import os

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    filler = lambda i: " ".join(f"word{(i * 7919 + j * j) % 997}" for j in range(40))
    rows = [(i, filler(i), "en", "abc"[i % 3 > 0], 1) for i in range(60)]
    rows += [(100, filler(3), "en", "a", 1), (101, filler(3) + " ", "en", "a", 1), (5, filler(5), "en", "c", 1)]
    rows += [(200 + i, filler(200 + i) + " nastyword", "en", "a", 1) for i in range(40)]
    rows += [(300, filler(300) + " mail me@site.example.com", None, None, None), (301, None, "en", "b", 0)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(r[0], 1, int("nasty" in (r[1] or ""))) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in out.collect()}
    assert ids == {*range(60), 300, 301}
    assert out.where("NOT round_trip").count() == 0
    redacted = corpus_pipeline.redact_personal_data(spark, spark.createDataFrame(rows, columns), "").collect()
    assert [r.text[-7:] for r in redacted if r.doc_id == 300] == ["[email]"]
    assert os.environ["TOKENIZER_DIR"]


def test_documents_without_an_id_of_their_own_are_kept(spark):
    """Made-up documents: some without an id, some sharing one, a near copy of each kind, and whole rows repeated."""
    words = lambda i: " ".join(f"w{(i * 7919 + j * j) % 997}" for j in range(60))
    rows = [(None, words(i), "x") for i in range(5)] + [(7, words(10), "x"), (7, words(11), "x"), (8, words(12), None)]
    copies = [(None, words(0) + " ", "x"), (9, words(1), "x"), (7, words(12), "x"), (7, words(10), "x"), (None, words(2), "x")]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string, copies string")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text.strip()) for r in kept.collect()]
    assert sorted(t for _, t in found) == sorted(words(i) for i in [0, 1, 2, 3, 4, 10, 11, 12])
    assert {(9, words(1)), (7, words(12)), (7, words(10)), (7, words(11))} <= set(found)
    assert corpus_pipeline.remove_near_duplicates(spark, docs.limit(0), "").count() == 0

"""The stages in a row, on small documents made up for the test."""

from tavola.llm import stages


def test_stages_in_a_row(spark, tmp_path):
    story = " ".join(f"w{i}" for i in range(60))
    exam = " ".join(f"question{i}" for i in range(20))
    # The token is made up.
    rows = [(1, story, "en", "a", 9), (2, story + " end", "en", "a", 9), (3, exam, "en", "a", 9), (4, None, None, None, None),
            (5, 'my token = "0123456789abcdef0123" is here', "en", "b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, exam)], "item_id long, text string")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for stage in (stages.keep_acceptable, stages.keep_distinct, stages.keep_uncontaminated, stages.without_secrets):
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: story, 4: None, 5: 'my [secret]" is here'}
    assert {r["doc_id"] for r in stages.packed(spark, kept, str(tmp_path)).collect()} == {1, 4, 5}

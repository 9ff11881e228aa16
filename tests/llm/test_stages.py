"""The stages of the corpus pipeline keep the columns of the documents. All rows are made up for the tests."""

from corpus_pipeline import good_quality, within_rules


def test_stages_keep_columns_with_clashing_names(spark, tmp_path):
    good = "the river {} runs down to the sea and the boats go home before the night falls"
    docs = spark.createDataFrame([("a", i, good.format(i), 0.5, None) for i in range(30)] + [("a", 90, None, 0.5, 7), ("b", None, good, 0.1, 7)],
                                 "score string, doc_id long, text string, kept double, others int")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    want = sorted((tuple(r) for r in docs.where("text IS NOT NULL").collect()), key=str)
    for stage in (good_quality, within_rules):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=str) == want

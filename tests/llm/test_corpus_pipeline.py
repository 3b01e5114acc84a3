from pyspark.sql import Row

import corpus_pipeline
from tests.llm.tables import documents, prose


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    passage = prose(900, 30)
    texts = [prose(1), prose(1), prose(2) + " " + passage, prose(3) + " token=made0up0value", None, "123", prose(4)]
    frame = documents(spark, texts, ["xa"] * 7).selectExpr("doc_id", "text", "lang", "score AS source", "length(text) AS n_chars")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = frame, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.dtypes == frame.dtypes
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[0, 1, 2, 3, 6], [0, 2, 3, 6], [0, 3, 6], [0, 3, 6]]
    assert "made0up0value" not in docs.where("doc_id = 3").first().text
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [0, 3, 6]


def test_no_text_is_lost_for_its_doc_id(spark, tmp_path):
    rows = [(None, prose(1)), (None, prose(2)), (5, prose(3)), (5, prose(4)), (5, prose(4)), (None, prose(5)), (9, prose(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=t)) for i, t in [*rows[:4], rows[6]])


def test_an_empty_table_gives_no_tokens(spark, tmp_path):
    documents(spark, []).selectExpr("doc_id", "text", "lang", "score AS source", "length(text) AS n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

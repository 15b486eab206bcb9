import corpus_pipeline as pipeline

from tests.llm.test_language import sentence
from tests.llm.texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, __found int"


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    question = prose(30, 1)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, sentence("aa" if i % 2 else "bb", i, 200), "aa" if i % 2 else "bb") for i in range(60)]
    rows += [(70, rows[0][1], "bb"), (None, rows[0][1], None), (None, rows[3][1] + " ka", "aa"), (71, None, None), (71, "東京" * 50, None)]
    rows += [(72, f"{rows[4][1]} 10.20.30.40 {sentence('bb', 99, 80)}", None), (5, rows[5][1], "aa")]
    rows = [(i, t, lang, None, t and len(t), 0) for i, t, lang in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in pipeline.STAGES[:4]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), SCHEMA)
        ids = sorted((r.doc_id for r in docs.collect()), key=str)
        if name == "language":
            assert 71 not in ids and len(ids) == 65
        else:
            assert ids == sorted([*range(60), 72], key=str)
    assert "[IP]" in docs.where("doc_id = 72").first().text
    assert pipeline.STAGES[4][1](spark, docs, str(tmp_path)).select("doc_id").distinct().count() == 61


def test_leaks_go(spark, tmp_path):
    question = prose(30, 1)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"{prose(40, 2)} {question}"), (None, question), (2, prose(90, 3)), (None, None)], "doc_id long, text string")
    assert [r.doc_id for r in pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).orderBy("doc_id").collect()] == [None, 2]


def test_texts_that_share_an_id_and_columns_of_the_caller_stay(spark, tmp_path):
    spark.createDataFrame([(1, prose(30, 1))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i // 3, sentence("aa" if i % 2 else "bb", i, 200), "aa" if i % 2 else "bb", 42.0, "own") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, component_id string")
    for _, stage in pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(tuple(r) for r in docs.collect()) == sorted(rows)


def test_whole_run_packs_what_is_left(spark, tmp_path):
    spark.createDataFrame([(1, prose(30, 1))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, sentence("aa" if i % 2 else "bb", i % 50, 200), "aa" if i % 2 else "bb") for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in pipeline.run(spark, str(tmp_path)).collect()} == set(range(50))
    (tmp_path / "none").mkdir()
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert pipeline.run(spark, f"{tmp_path}/none").count() == 0

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_the_clean_documents(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    all_ids = {r.doc_id for r in docs.select("doc_id").collect()}
    columns, kept = docs.columns, [len(all_ids)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs = docs.checkpoint()
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[3] == kept[4]
    assert {r.doc_id for r in docs.select("doc_id").collect()} <= all_ids


def test_odd_rows_pass_all_stages(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.count() > 0
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0), (2, "a b c", None, None, 5)], "doc_id long, text string, lang string, source string, n_chars long")
    for frame in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, frame, odd_dir).count() <= frame.count()

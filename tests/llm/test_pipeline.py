import corpus_pipeline


def test_stages_keep_columns_and_only_lose_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    mixed = corpus_pipeline.run(spark, tables)
    assert mixed.columns == [*columns, "copies"]
    kept = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert len(kept) == len(set(kept)) > len(ids) / 2 and set(kept) <= ids

from loadbay.llm.corpus import checkpoint, keep_one_per_key, read_table, row_key


def test_keep_one_per_key_shuffles_documents_once(spark, corpus_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    documents_df = read_table(spark, corpus_dir)
    deduplicated_df = keep_one_per_key(
        documents_df, checkpoint(documents_df.select(row_key()))
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == 2
    ), "one shuffle of the documents and one of the keys"

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from loadbay.llm.bpe import decode_documents
from loadbay.llm.corpus import checkpoint
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text


def test_each_stage_processes_previous_stage_output(spark, documents):
    clean_rows = [(n, generate_text(n, 300), "en") for n in range(60)] + [
        (60, generate_text(60, 6000), "en")
    ]
    # Synthetic bad data: noise, duplicate text, a duplicate row, a near-duplicate and an email.
    noise_row = (70, " ".join(f"q{n}#" for n in range(200)), "en")
    duplicates = [(71, clean_rows[0][1].replace(" ", "  "), "en"), clean_rows[1]]
    near_duplicate = (72, clean_rows[60][1] + " baba", "en")
    pii_row = (None, generate_text(73, 300) + " nobody@mail.example", "en")
    docs_df = input_df = documents(
        [*clean_rows, noise_row, *duplicates, near_duplicate, pii_row, *EDGE_CASE_ROWS]
    )
    remaining_by_stage = [
        [*duplicates, near_duplicate, pii_row],
        [near_duplicate, pii_row],
        [pii_row],
        [pii_row],
    ]
    for (_, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs_df = checkpoint(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        assert collect_multiset(docs_df, "doc_id") == Counter(
            row[:1] for row in clean_rows + remaining
        )
    texts = dict(docs_df.select("doc_id", "text").collect())
    assert texts == {row[0]: row[1] for row in clean_rows} | {
        None: generate_text(73, 300) + " [EMAIL]"
    }
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    ordered_ids = F.expr(
        "flatten(sort_array(collect_list(struct(first_token, ids))).ids) AS ids"
    )
    assert (
        dict(decode_documents(pieces_df.groupBy("doc_id").agg(ordered_ids)).collect())
        == texts
    )


def test_deduplicates_sample_corpus_and_retains_most_documents(
    spark, corpus_dir, corpus
):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    texts = [text for doc_id, text, _ in corpus if doc_id in packed_ids]
    assert len(set(texts)) == len(texts) > 0.65 * len(corpus)


def test_empty_table(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

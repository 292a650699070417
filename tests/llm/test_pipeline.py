"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import random

import corpus_pipeline
from peerlake.llm.pieces import decode_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_df, generate_words
from tests.support import assert_same_rows


def write_tables(spark, data_dir, rows, benchmark_text):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_pipeline_applies_every_stage(spark, target):
    rng = random.Random(1)
    clean, duplicate, contaminated, pii_text, benchmark_text, null_id_text = (
        " ".join(generate_words(rng, 120)) for _ in range(6)
    )
    texts = [
        clean,
        duplicate,
        duplicate,
        f"{duplicate} more",
        f"{contaminated} {benchmark_text}",
        f"{pii_text} a@example.org",
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, clean), (None, null_id_text)]
    write_tables(spark, target, rows, benchmark_text)
    assert_same_rows(
        decode_documents(corpus_pipeline.run(spark, target)),
        [(0, clean), (1, duplicate), (5, f"{pii_text} [EMAIL]"), (None, null_id_text)],
    )


def test_stages_preserve_schema_on_edge_case_rows(spark, target):
    write_tables(spark, target, [], "an item that no text holds")
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    results = [stage(spark, docs_df, target) for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0, 7, 8, 8, 8]
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])


def test_empty_corpus_returns_no_rows(spark, target):
    write_tables(spark, target, [], None)
    assert corpus_pipeline.run(spark, target).count() == 0

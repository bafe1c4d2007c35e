"""Tests for the corpus pipeline, using synthetic tables."""

import pytest
from pyspark.sql.functions import col, concat, length, lit, when

import corpus_pipeline
from tests.llm.corpus import documents, edited, junk, generate_words, text
from tests.support import assert_rows, create_df

QUESTION = text(900, 15)
CLEAN_DOCS = [(i, text(i, 80)) for i in range(60)]
LOW_QUALITY_DOCS = [(100 + i, junk(i)) for i in range(30)]
DUPLICATE_DOC = (200, CLEAN_DOCS[0][1].replace(" ", "  ", 1))
NEAR_DUPLICATE_DOC = (201, edited(generate_words(1, 80), 0, 1))
CONTAMINATED_DOC = (202, f"{text(901, 40)} {QUESTION}")


def corpus(*rows):
    source = when(col("doc_id") > 9, concat(lit("s"), col("doc_id") % 7))
    columns = {
        "lang": lit(None).cast("string"),
        "source": source,
        "n_chars": length("text"),
    }
    return documents(*rows).withColumns(columns)


def write_tables(output_dir, docs_df, labels=(), benchmark_items=()):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    create_df("doc_id bigint, quality int", *labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_df("item_id bigint, text string", *benchmark_items).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    docs_df = corpus(
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        DUPLICATE_DOC,
        NEAR_DUPLICATE_DOC,
        CONTAMINATED_DOC,
    )
    return write_tables(
        tmp_path_factory.mktemp("corpus"), docs_df, labels, [(1, QUESTION)]
    )


def test_pipeline_packs_exactly_the_clean_documents(spark, tables):
    assert_rows(
        corpus_pipeline.run(spark, tables).select("doc_id"), *range(len(CLEAN_DOCS))
    )


@pytest.mark.parametrize(
    ("stage", "faulty"),
    [
        *enumerate(
            [LOW_QUALITY_DOCS[0], DUPLICATE_DOC, NEAR_DUPLICATE_DOC, CONTAMINATED_DOC]
        )
    ],
)
def test_each_filter_handles_edge_cases_and_drops_only_targeted_docs(
    spark, tables, stage, faulty
):
    later_stage_docs = (
        LOW_QUALITY_DOCS[0],
        DUPLICATE_DOC,
        NEAR_DUPLICATE_DOC,
        CONTAMINATED_DOC,
    )[stage + 1 :]
    expected = [
        *CLEAN_DOCS[:3],
        (None, text(300, 80)),
        (301, text(301, 20_000)),
        *later_stage_docs,
    ]
    docs_df = corpus(
        *expected, faulty, CLEAN_DOCS[2], (400, None), (401, ""), (None, None)
    )
    filtered_df = corpus_pipeline.STAGES[stage][1](spark, docs_df, tables)

    rows = filtered_df.collect()
    assert filtered_df.columns == docs_df.columns and set(rows) <= set(
        docs_df.collect()
    )
    assert {(row.doc_id, row.text) for row in rows if row.text} == set(expected)


def test_packing_stage_handles_edge_cases(spark, tables):
    docs_df = corpus((1, None), (1, None), (None, ""), (12, "a " * 5_000))
    chunks_df = corpus_pipeline.pack_sequences(spark, docs_df, tables)
    assert_rows(
        chunks_df.groupBy("doc_id").sum("n_tokens"), (1, 2), (None, 1), (12, 5_001)
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_tables(tmp_path, corpus())))

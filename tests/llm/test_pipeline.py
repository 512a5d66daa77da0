"""Tests for the corpus pipeline, end to end and per stage on edge cases. All texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    create_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    unpack_token_ids,
)
from turnout.sources.dataset import table_path

BENCHMARK_ITEM = generate_text(1, 30)


@pytest.fixture
def data_dir(tmp_path):
    labels = pa.table({"doc_id": [1], "quality": [1], "toxic": [0]})
    pq.write_table(labels, table_path(tmp_path, "labels"))
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        table_path(tmp_path, "benchmark"),
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, data_dir):
    footer = "\nShare this page with a friend"
    paragraph = generate_text(2, 200, line_words=200)
    rows = [
        (1, "Too short." + footer),
        (2, generate_text(3, 80) + footer),
        (3, generate_text(4, 80) + footer),
        (4, paragraph),
        (5, paragraph + " Nearly."),
        (6, f"{generate_text(5, 40)} {BENCHMARK_ITEM} {generate_text(6, 40)}"),
        (7, paragraph),
    ]
    create_documents_df(spark, rows).write.parquet(table_path(data_dir, "documents"))
    packed = collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "doc_id", "ids")
    retained_rows = [rows[1], (3, generate_text(4, 80)), rows[3]]
    expected = [
        (doc_id, [*get_reference_token_ids(text, "byte_bpe_50k.json"), 1])
        for doc_id, text in retained_rows
    ]
    assert [(doc_id, unpack_token_ids(ids)) for doc_id, ids in packed] == expected


def test_drops_contaminated_documents_even_if_line_dedup_removes_most_of_the_overlap(
    spark, data_dir
):
    first_line, *other_lines = BENCHMARK_ITEM.split("\n")
    remaining_words = " ".join(other_lines).split()
    rewrapped_item = (
        f"{first_line} {remaining_words[0]}\n{' '.join(remaining_words[1:])}"
    )
    rows = [(n, f"{generate_text(10 + n, 70)} {rewrapped_item}") for n in (1, 2)] + [
        (3, generate_text(13, 70))
    ]
    create_documents_df(spark, rows).write.parquet(table_path(data_dir, "documents"))
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "doc_id") == [(3,)]


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.filter_quality, corpus_pipeline.decontaminate]
)
def test_per_document_filters_run_in_one_pass_without_shuffle(
    spark, data_dir, capsys, stage
):
    path = table_path(data_dir, "documents")
    create_documents_df(
        spark, [(1, generate_text(2, 80)), (2, BENCHMARK_ITEM)]
    ).write.parquet(path)
    filtered_df = stage(spark, spark.read.parquet(path), data_dir)
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("BroadcastExchange")
    assert plan.count("ArrowEvalPython") == 1
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,)]


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(corpus_pipeline.STAGES, [8, 12, 12, 14]))
)
def test_filter_stages_handle_edge_cases_and_empty_input(spark, data_dir, stage, kept):
    for rows, expected_count in ((make_edge_case_rows(), kept), ([], 0)):
        docs_df = create_documents_df(spark, rows).withColumnRenamed("node", "a.b `c`")
        result_df = stage[1](spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes
        assert len(result_df.collect()) == expected_count

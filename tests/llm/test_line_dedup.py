"""Test line deduplication against a brute-force reference."""

import re
from collections import defaultdict

import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import (
    create_documents_df,
    sort_in_corpus_order,
    make_edge_case_rows,
    generate_text,
)
from turnout.llm.line_dedup import dedup_lines, drop_shared_lines


def brute_force(rows, min_documents):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_lines = [
        (doc_id, (text or "").split("\n"))
        for doc_id, text in sort_in_corpus_order(rows)
    ]
    docs_by_line = defaultdict(set)
    for doc_index, (_, lines) in enumerate(doc_lines):
        for line in lines:
            docs_by_line[normalize(line)].add(doc_index)
    first_doc_by_line = {
        k: min(v)
        for k, v in docs_by_line.items()
        if len(k) >= 10 and len(v) >= min_documents
    }
    for doc_index, (doc_id, lines) in enumerate(doc_lines):
        retained_lines = [
            line
            for line in lines
            if first_doc_by_line.get(normalize(line), doc_index) == doc_index
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_keeps_duplicate_line_only_in_first_document(spark):
    rows = [
        (3, "ACCEPT all cookies\r\nnine char\n\nÉcole du soir\n accept all cookies"),
        (2, "Accept all cookies\nnine char\nAccept all cookies\n\nécole du soir"),
        (4, "only twice in here\nonly twice in here"),
        (5, "accept all cookies"),
    ]
    assert collect_sorted_rows(dedup_lines(create_documents_df(spark, rows))) == [
        (2, 5, 0, rows[1][1]),
        (3, 5, 2, "nine char\n\nÉcole du soir"),
        (4, 2, 0, rows[2][1]),
        (5, 1, 1, ""),
    ]


@pytest.mark.parametrize("min_documents", [2, 4])
def test_matches_brute_force_with_edge_cases_and_hot_key(
    spark, as_if_large, min_documents
):
    rows = make_edge_case_rows() + [
        (
            n,
            f"{generate_text(n, 20)}\nShare this page\n{generate_text(n % 25, 12)}\n🙂🙂🙂🙂🙂",
        )
        for n in range(80)
    ]
    deduped_df = dedup_lines(create_documents_df(spark, rows), min_documents)
    assert collect_sorted_rows(deduped_df) == sort_rows(
        brute_force(rows, min_documents)
    )


def test_preserves_extra_columns_and_drops_documents_left_blank(spark):
    line = "a line that is shared"
    docs = create_documents_df(
        spark, [(1, line), (2, f"é\n{line}"), (3, None), (4, f"{line}\n \n")]
    )
    deduped_df = drop_shared_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_chars", "dropped") == [
        (1, "a line that is shared", 21, "mine"),
        (2, "é", 1, "mine"),
        (3, None, None, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []

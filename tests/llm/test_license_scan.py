"""Test license matching against dense cosine similarity, and inheritance in a synthetic tree."""

import math
import random
import re
from collections import Counter
from textwrap import fill

import pytest
from pyspark.sql.functions import lit

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import generate_text
from turnout.llm import license_scan
from turnout.llm.license_scan import scan_licenses
from turnout.llm.license_templates import (
    APACHE,
    FULL_TEXTS,
    LONG_FORMS,
    MIT,
    ALL_RIGHTS_RESERVED_ID,
    TEMPLATES,
)


def run_license_scan(spark, files, **options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    files_df = spark.createDataFrame(rows, "doc_id long, path string, text string")
    conflicting_columns = dict.fromkeys(
        ["license", "folder", "file", "cosine", "notices"], lit("mine")
    )
    return scan_licenses(files_df.withColumns(conflicting_columns), **options)


def test_detects_notices_anywhere_in_file(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "RELEASED UNDER THE MIT LICENSE.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "Copyright (c) 2031 Made Up Works Ltd. All rights reserved.": ALL_RIGHTS_RESERVED_ID,
        "Copyright 2031 Made Up Ltd. All rights reserved.\nReleased under the MIT License.": "MIT",
        f"{generate_text(1, 200, 200)} permission\nReleased under the MIT License.": "MIT",
        "My driving licence ran out under the old rules.": None,
        **{
            "# " + text.replace("\n", "\n# "): spdx for spdx, text in LONG_FORMS.items()
        },
    }
    files = [
        (None, f"{generate_text(2, 3000)}\n{notice}\n{generate_text(3, 30)}")
        for notice in notices
    ]
    assert collect_sorted_rows(
        run_license_scan(spark, files), "doc_id", "license"
    ) == list(enumerate(notices.values()))


def test_detects_inline_notices_and_notices_without_keywords(spark):
    # The attributions and copyright holders are fictional.
    notices = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "CC BY-SA 4.0": "CC-BY-SA-4.0",
        "CC0 1.0 Universal": "CC0-1.0",
        "Photo by Ann, licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Photo by Ann Madeup (CC BY-NC-SA 4.0), taken at dawn.": "CC-BY-NC-SA-4.0",
        "Copyright 2031 Ann Madeup, CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Ruby on Rails is released under the MIT License.": "MIT",
        "Madeup Parser comes to you under the\nMIT License, dear reader.": "MIT",
        f"{generate_text(4, 90, 90)} {' '.join(APACHE.split())} {generate_text(5, 90, 90)}": "Apache-2.0",
    }
    files = [
        ("a.txt", f"{generate_text(2, 300)}\n{notice}\n{generate_text(3, 30)}")
        for notice in notices
    ]
    result_df = run_license_scan(
        spark, [*files, ("LICENSE", LONG_FORMS["ISC"])]
    ).filter("origin = 'header'")
    assert collect_sorted_rows(result_df, "doc_id", "license") == list(
        enumerate(notices.values())
    )


def test_window_matches_most_similar_of_related_licenses(spark):
    texts = [
        LONG_FORMS["LGPL-2.1"].replace("This program", "MADEUP1"),
        "Madeup Parser, our little toy, is licensed under the GNU General Public License v2.",
    ]
    result_df = run_license_scan(
        spark,
        [
            (None, f"{generate_text(2, 300)}\n{text}\n{generate_text(3, 30)}")
            for text in texts
        ],
    )
    assert collect_sorted_rows(result_df, "doc_id", "license") == [
        (0, "LGPL-2.1"),
        (1, "GPL-2.0"),
    ]


def test_ignores_license_keywords_in_ordinary_prose(spark):
    texts = [
        "Mit.",
        "Tee mit Milch, mit Zucker oder mit Honig.",
        "Welcome, this is the MIT campus tour.",
        "Yesterday our club sold all the rights to its anthem.",
        "Prices rose by 4.0 percent, wages stayed under the 2.1 percent mark.",
    ]
    assert (
        collect_sorted_rows(
            run_license_scan(spark, [(None, text) for text in texts]), "origin"
        )
        == [("none",)] * 5
    )


def compute_max_cosines(texts: list[str], least_shared: int = 1) -> list[float]:
    def count_terms(text: str) -> Counter:
        normalized = re.sub(license_scan._COPYRIGHT_HOLDER_PATTERN, " ", text.lower())
        return Counter(re.findall(r"[a-z]+|\d+(?:\.\d)?", normalized))

    doc_freq = Counter(term for _, text in TEMPLATES for term in count_terms(text))

    def vectorize(text: str) -> dict[str, float]:
        idf = {
            t: 1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[t]))
            for t in count_terms(text)
        }
        weights = {t: (1 + math.log(n)) * idf[t] for t, n in count_terms(text).items()}
        return {
            t: weight / math.hypot(*weights.values()) for t, weight in weights.items()
        }

    def cosine(query: dict[str, float], template: dict[str, float]) -> float:
        shared_terms = query.keys() & template.keys()
        return sum(query[t] * template[t] for t in shared_terms) * (
            len(shared_terms) >= least_shared
        )

    templates = [vectorize(text) for _, text in TEMPLATES]
    return [
        max(cosine(query, template) for template in templates)
        for query in map(vectorize, texts)
    ]


@pytest.mark.parametrize("min_cosine", [0.4, 0.6])
def test_detects_every_line_meeting_cosine_threshold(spark, min_cosine):
    rng, lines = random.Random(0), []
    for _, text in rng.choices(TEMPLATES, k=300):
        words = [*text.split()[:100], *generate_text(len(lines), 2).split()]
        lines.append(" ".join(rng.choices(words, k=rng.randint(2, len(words)))))
    files = [(None, f"{generate_text(1, 30)}\n{line}") for line in lines]
    actual = dict(
        collect_sorted_rows(
            run_license_scan(spark, files, min_cosine=min_cosine), "doc_id", "cosine"
        )
    )
    expected = {
        n: c
        for n, c in enumerate(compute_max_cosines(lines, least_shared=2))
        if c >= min_cosine
    }
    assert len(expected) > 30
    assert [
        lines[n] for n, cosine in expected.items() if (actual[n] or 0) < cosine - 1e-5
    ] == []


def test_sparse_cosines_match_dense_reference(spark):
    texts = [f"{text[20:-30]} {generate_text(1, 4)}" for text in LONG_FORMS.values()]
    expected = compute_max_cosines(texts)
    actual = collect_sorted_rows(
        run_license_scan(spark, [("COPYING", text) for text in texts]),
        "doc_id",
        "cosine",
    )
    assert [cosine for _, cosine in actual] == pytest.approx(expected, abs=1e-5)


def test_file_inherits_from_nearest_license_file(spark, any_size):
    tree = [
        ("a/LICENSE", MIT, "MIT", "license_file", "a/LICENSE"),
        ("a/x/y/deep.py", "", "MIT", "inherited", "a/LICENSE"),
        ("a/own.py", APACHE, "Apache-2.0", "header", "a/own.py"),
        ("a/license.py", "pass", "MIT", "inherited", "a/LICENSE"),
        ("a/v/LICENSE-MIT", MIT, "MIT", "license_file", "a/v/LICENSE-MIT"),
        ("a/v/Licence.txt", APACHE, "Apache-2.0", "license_file", "a/v/Licence.txt"),
        ("a/v/lib/tied.py", None, "Apache-2.0", "inherited", "a/v/Licence.txt"),
        ("a/vv/beside.py", "pass", "MIT", "inherited", "a/LICENSE"),
        ("a/u/COPYING", "Ask me first.", None, "license_file", "a/u/COPYING"),
        ("a/u/unclear.py", "pass", None, "inherited", "a/u/COPYING"),
        ("b/outside.py", "pass", None, "none", None),
        (None, None, None, "none", None),
        *[("a/same.py", "pass", "MIT", "inherited", "a/LICENSE")] * 40,
    ]
    result_df = run_license_scan(spark, [file[:2] for file in tree])
    expected = sort_rows((path, *result) for path, _, *result in tree)
    assert (
        collect_sorted_rows(result_df, "path", "license", "origin", "stated_in")
        == expected
    )


def test_full_license_text_applies_to_descendant_files(spark):
    assert {
        "GPL-2.0",
        "LGPL-2.1",
        "CC0-1.0",
        "Apache-2.0",
        "MPL-2.0",
    } <= FULL_TEXTS.keys()
    texts = [
        *FULL_TEXTS.items(),
        # Projects often rewrap the text and omit the trailing usage instructions.
        *(
            (spdx, fill(text.split("END OF TERMS")[0], 50))
            for spdx, text in FULL_TEXTS.items()
        ),
        # Synthetic AGPL text: the GPL text it derives from, with the license name replaced.
        (
            "AGPL-3.0",
            FULL_TEXTS["GPL-3.0"].replace("GNU General", "GNU Affero General"),
        ),
    ]
    tree = [
        file
        for n, (spdx, text) in enumerate(texts)
        for file in (
            (f"{n}/COPYING", text, spdx, "license_file"),
            (f"{n}/src/main.c", "return 0;", spdx, "inherited"),
        )
    ]
    result_df = run_license_scan(spark, [file[:2] for file in tree])
    expected = sort_rows((path, *result) for path, _, *result in tree)
    assert collect_sorted_rows(result_df, "path", "license", "origin") == expected
    assert min(collect_sorted_rows(result_df, "cosine")) > (0.85,)


def test_custom_templates_with_root_license_file(spark):
    license_text = "Every use needs the written permission of the harbour master."
    templates = spark.createDataFrame(
        [("Harbour", license_text), (None, None)], "license string, text string"
    )
    result_df = run_license_scan(
        spark,
        [("LICENSE", license_text), ("a/b.py", ""), (None, "")],
        templates=templates,
    )
    assert collect_sorted_rows(result_df, "doc_id", "license") == [
        (0, "Harbour"),
        (1, "Harbour"),
        (2, None),
    ]


def test_scores_notice_once_across_copyright_holders(spark, as_if_large, monkeypatch):
    original_score = license_scan._nearest_templates
    notice_counts = []

    def score_spy(notices_df, *args):
        notice_counts.append(notices_df.count())
        return original_score(notices_df, *args)

    monkeypatch.setattr(license_scan, "_nearest_templates", score_spy)
    notice = "Copyright 2031 Made Up Works {}. Released under the MIT License."
    result_df = run_license_scan(
        spark, [(f"{n}.py", notice.format(n)) for n in range(200)]
    )
    assert collect_sorted_rows(result_df, "doc_id", "license") == [
        (n, "MIT") for n in range(200)
    ]
    assert notice_counts == [1]


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []).collect() == []

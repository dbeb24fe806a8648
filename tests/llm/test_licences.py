import random
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest

from coinstrata.llm import queries
from coinstrata.llm.licence_templates import Template, default_templates
from coinstrata.llm.licences import scan_licences
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_prose,
    with_conflicting_columns,
)


def reference_dice_coefficient(left: str, right: str) -> float:
    bigram_counts = [Counter(pairwise(text.split())) for text in (left, right)]
    return (
        2
        * (bigram_counts[0] & bigram_counts[1]).total()
        / max(bigram_counts[0].total() + bigram_counts[1].total(), 1)
    )


def test_length_filter_has_no_false_negatives(spark):
    rng = random.Random(1)
    templates = [
        Template(
            f"L{n}", "permissive", " ".join(rng.choices("abcd", k=rng.randint(5, 25)))
        )
        for n in range(12)
    ]
    texts = [
        [" ".join(rng.choices("abcde", k=rng.randrange(9))) for _ in range(6)]
        for _ in range(200)
    ]
    rows = index_by_id(
        scan_licences(documents(spark, map("\n".join, texts)), templates, threshold=0.7)
    )
    for doc_id, lines in enumerate(texts):
        words = " ".join(lines).split()
        passages = [
            " ".join(words[start:end])
            for start, end in combinations(range(len(words) + 1), 2)
        ]
        best_score = max(
            reference_dice_coefficient(passage, template.text)
            for passage in passages
            for template in templates
        )
        assert max(
            (match.dice for match in rows[doc_id].licences), default=0
        ) == pytest.approx(best_score * (best_score >= 0.7))
    assert 10 < sum(bool(row.licences) for row in rows.values()) < 190


def test_distinguishes_similar_templates_in_code_comments(spark):
    templates = default_templates()
    comments = [
        textwrap.indent(textwrap.fill(template.text.upper(), 30), " * ")
        for template in templates
    ]
    rows = index_by_id(
        scan_licences(
            documents(
                spark,
                [
                    f"{make_prose(1, 30)}\n{comment}\n{make_prose(2, 30)}"
                    for comment in comments
                ],
            )
        )
    )
    assert [
        [match.licence for match in rows[doc_id].licences]
        for doc_id in range(len(templates))
    ] == [[template.licence] for template in templates]


def test_locates_notices_in_long_text_and_uses_strictest_category(spark):
    footer = "Licensed under CC BY-NC 4.0.\nReleased under the old bridge."
    text = f"Released under the MIT Licence. {make_prose(1, 100_000)}\n{footer}"
    row = scan_licences(documents(spark, [text])).first()
    assert [
        (match.licence, text.encode()[match.start : match.end].decode())
        for match in row.licences
    ] == [
        ("MIT", "Released under the MIT Licence"),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ]
    assert row.licence_category == "non_commercial"


def test_matches_notice_within_sentence_but_not_prefix_alone(spark):
    # Synthetic licence notices.
    expected = {
        "This project is licensed under the MIT License.": [
            ("MIT", "licensed under the MIT License")
        ],
        "Copyright 2024 Acme, all rights reserved.": [
            ("All-Rights-Reserved", "all rights reserved")
        ],
        "It was released under CC BY-NC 4.0 by its authors": [
            ("CC-BY-NC-4.0", "released under CC BY-NC 4.0")
        ],
        "This work is licensed under the terms that you agreed with Acme.": [],
        "SPDX-License-Identifier: LicenseRef-Acme": [],
    }
    rows = scan_licences(documents(spark, list(expected))).collect()
    assert expected == {
        row.text: [
            (match.licence, row.text[match.start : match.end]) for match in row.licences
        ]
        for row in rows
    }


def test_breaks_ties_by_template_order(spark):
    templates = [
        Template(name, "permissive", text)
        for name, text in (
            ("B", "use it as you like"),
            ("A", "use it as you like"),
            ("C", ""),
        )
    ]
    row = scan_licences(documents(spark, ["Use it as you like"]), templates).first()
    assert [match.licence for match in row.licences] == ["B"]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "licences", "category"
    )
    rows = scan_licences(docs_df.union(docs_df)).collect()
    actual = [(row.licences, row.licence_category, row.category) for row in rows]
    assert actual == [([], None, "mine")] * 2 * len(EDGE_CASE_TEXTS)
    assert (
        len(
            scan_licences(documents(spark, {None: "All rights reserved.\n" * 5000}))
            .first()
            .licences
        )
        == 5000
    )
    assert scan_licences(documents(spark, [])).isEmpty()
    assert (
        scan_licences(documents(spark, ["All rights reserved."]), []).first().licences
        == []
    )


def test_corpus_query_finds_notices_without_false_positives(
    spark, corpus, corpus_texts
):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    rows = index_by_id(queries.document_licences(spark, corpus))
    for doc_id, text in corpus_texts.items():
        detected_licences = set(rows[doc_id].licence_ids.split(",")) - {""}
        assert {
            licence for licence, notice in notices.items() if notice in text.split("\n")
        } <= detected_licences
        assert (
            not detected_licences
            or "licens" in text.lower()
            or "rights" in text.lower()
        )

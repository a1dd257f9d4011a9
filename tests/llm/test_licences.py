import random

from lakeward.llm import queries
from lakeward.llm.licence_templates import NOTICE_TEMPLATES
from lakeward.llm.licences import scan_licences
from tests.llm.corpus import (
    create_documents_df,
    extract_normalized_words,
    generate_text,
)
from tests.support.compare import get_executed_plan

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def expected_licence_mentions(texts):
    for doc_id, text in sorted(texts.items()):
        words = extract_normalized_words(text)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        yield doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def test_edge_case_documents_have_word_counts_and_no_notices(corpus):
    expected = [
        (doc_id, len(extract_normalized_words(text)), [])
        for doc_id, text in sorted(corpus.texts.items())
    ]
    assert sorted(scan_licences(corpus.docs).collect()) == expected


def test_scan_allows_wording_variants_but_requires_key_phrases(
    spark, without_broadcasts
):
    cases = {
        "Distributed under the MIT license": {"mit"},
        "Licensed, as ever, under the Apache License (Version 2.0)": {"apache-2.0"},
        "Licensed under the Apache License, Version 1.1": set(),
        "Er kam mit dem Zug; released under the old license": set(),
        "licensed under the GNU General Public License, version 2": {"gpl", "gpl-2.0"},
        "licensed under the GNU Lesser General Public License, version 3": {
            "gpl",
            "lgpl-3.0",
        },
        "CC BY-NC 4.0": {"cc-by", "cc-by-nc-4.0"},
        generate_text(1, 30_000) + " ALL RIGHTS\nRESERVED": {"reserved"},
    }
    texts = [
        *cases,
        *(
            f"{generate_text(2, 9)} {template.wording}. {generate_text(3, 9)}"
            for template in NOTICE_TEMPLATES
        ),
    ]
    rows = sorted(scan_licences(create_documents_df(spark, enumerate(texts))).collect())
    for row, labels in zip(rows, cases.values()):
        assert {notice.label for notice in row.notices} == labels, row.doc_id
    for row, template in zip(rows[len(cases) :], NOTICE_TEMPLATES, strict=True):
        actual = [
            (notice.start, notice.label, notice.score, notice.verbatim)
            for notice in row.notices
        ]
        assert (9, template.label, 1.0, True) in actual


def test_query_finds_all_mentions_with_frequent_words(spark, tmp_path):
    rng = random.Random(1)
    words = [*PHRASES, *" ".join(PHRASES).split(), "CC-BY", "ccé", "\n"]
    texts = {i: " ".join(rng.choices(words, k=i)) for i in range(60)} | {60: None}
    create_documents_df(spark, texts.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.licence_labels(spark, str(tmp_path)).collect())
    assert [row[:6] for row in rows] == list(expected_licence_mentions(texts))
    assert all(
        (row.labels, row.score) == (row.base_labels, row.n_base > 0) for row in rows
    )


def test_query_labels_sample_without_python_udfs(spark, sample_dir, sample_texts):
    result = queries.licence_labels(spark, sample_dir)
    rows = sorted(result.collect())
    assert [row[:6] for row in rows] == list(expected_licence_mentions(sample_texts))
    for label, wording in {
        "mit": "MIT License",
        "apache-2.0": "Apache License",
    }.items():
        expected_ids = {
            doc_id for doc_id, text in sample_texts.items() if wording in text
        }
        assert (
            {row.doc_id for row in rows if label in row.labels.split(",")}
            == expected_ids
            != set()
        )
    assert "Python" not in get_executed_plan(result)

from collections import Counter

from lakeward.llm import queries
from lakeward.llm.line_frequency import strip_common_lines
from tests.llm.corpus import create_documents_df, generate_text, split_on_whitespace
from tests.support.compare import get_executed_plan


def expected_text_metrics(texts):
    for doc_id, text in sorted(texts.items()):
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        repeated_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
        yield (
            doc_id,
            len(words),
            sum(map(len, words)),
            sum(char in "#*$%&|<>" for char in text or ""),
            len(lines) - len(set(lines)),
            len(repeated_positions),
            len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
        )


def generate_single_line_text(seed, num_words=30):
    return " ".join(generate_text(seed, num_words).split())


def test_edge_case_documents_have_expected_metrics_and_unchanged_text(corpus):
    rows = sorted(strip_common_lines(corpus.docs).collect())
    assert [row[:7] for row in rows] == list(expected_text_metrics(corpus.texts))
    assert {row.doc_id: row.clean_text for row in rows} == corpus.texts
    assert all(row.kept is not row.base_failed for row in rows)


def test_removes_lines_only_for_hosts_where_they_are_frequent(
    spark, without_broadcasts
):
    def make_footer(page):
        return (
            f"Page {page} of  the SITE" if page % 2 else f" page {page} of the site\r"
        )

    notice = generate_single_line_text(999, 60)
    rows = [
        (i, f"{make_footer(i)}\n\n{generate_single_line_text(i)}\n{notice}", None, None)
        for i in range(11)
    ]
    rows += [
        (11, f"{generate_single_line_text(11, 12)}\n{notice}", None, None),
        (12, make_footer(1), None, None),
    ]
    rows += [(i, generate_single_line_text(i), None, None) for i in range(13, 40)]
    rows += [
        (i, f"{generate_single_line_text(i)}\n{make_footer(i)}", None, "at the limit")
        for i in range(100, 110)
    ]
    rows += [
        (i, generate_single_line_text(i), None, "at the limit") for i in range(110, 130)
    ]
    rows += [
        (i, f"{generate_single_line_text(i)}\nMenu", None, "small")
        for i in range(200, 204)
    ]
    rows += [
        (i, f"{generate_single_line_text(300)}\n{notice}", None, "copies")
        for i in range(300, 330)
    ]
    actual = {
        row.doc_id: row
        for row in strip_common_lines(create_documents_df(spark, rows)).collect()
    }

    cleaned_texts = {i: f"\n{generate_single_line_text(i)}" for i in range(11)} | {
        11: generate_single_line_text(11, 12),
        12: "",
    }
    cleaned_texts |= {i: generate_single_line_text(i) for i in range(200, 204)}
    expected = {doc_id: cleaned_texts.get(doc_id, text) for doc_id, text, *_ in rows}
    assert {doc_id: row.clean_text for doc_id, row in actual.items()} == expected
    assert sorted(doc_id for doc_id, row in actual.items() if not row.kept) == [11, 12]
    assert (actual[0].n_removed_lines, actual[0].n_removed_words) == (2, 65)
    assert actual[11].depleted and not actual[11].base_failed


def test_query_computes_sample_metrics_without_python_udfs(
    spark, sample_dir, sample_texts
):
    result = queries.line_quality(spark, sample_dir)
    rows = sorted(result.collect())
    assert [row[:7] for row in rows] == list(expected_text_metrics(sample_texts))
    assert sum(row.kept for row in rows) >= 0.99 * sum(
        not row.base_failed for row in rows
    )
    assert "Python" not in get_executed_plan(result)

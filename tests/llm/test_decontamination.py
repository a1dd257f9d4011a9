import hashlib
import random
from collections import defaultdict

import pytest

from lakeward.llm import queries
from lakeward.llm.decontamination import measure_contamination
from lakeward.llm.phrase_index import PhraseIndex
from tests.llm.corpus import (
    create_documents_df,
    extract_normalized_words,
    generate_text,
    read_sample_table,
)
from tests.support.compare import get_executed_plan


def overlaps(texts, items):
    """Yield each document's word count, matched word count and item ids by brute-force search."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := extract_normalized_words(text) if item_id is not None else []:
            for start in range(max(len(words) - 9, 1)):
                item_ids_by_ngram[tuple(words[start : start + 10])].add(str(item_id))
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in sorted(texts.items()):
        words = extract_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids)


def test_contamination_matches_reference_on_edge_cases(spark, tmp_path, corpus):
    passage = " ".join(generate_text(1, 40_000).split()[-25:])
    items = [
        (10, passage.upper()),
        (9, passage),
        (9, passage),
        (9, "two, WORDS!"),
        (None, "one"),
    ]
    items += [
        (1, "again " * 12),
        (2, None),
        (3, "..."),
        (4, "ÉCOLE"),
        (5, "never seen anywhere"),
    ]
    index = PhraseIndex.build(corpus.docs, str(tmp_path / "index"))
    result = measure_contamination(
        index, spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted(row[:4] for row in result.collect()) == list(
        overlaps(corpus.texts, items)
    )


def test_inserted_words_give_near_match_and_empty_benchmark_gives_no_match(
    spark, tmp_path
):
    index = PhraseIndex.build(
        create_documents_df(spark, [(1, "a b X c d")]), str(tmp_path / "index")
    )
    items_df = spark.createDataFrame([("q", "a b c d")], "item_id string, text string")
    assert measure_contamination(index, items_df).collect() == [
        (1, 5, 0, [], ["q"], False)
    ]
    assert measure_contamination(index, items_df.limit(0)).collect() == [
        (1, 5, 0, [], [], False)
    ]


@pytest.mark.parametrize("slop", [0, 3])
def test_search_finds_all_occurrences_with_frequent_words(
    spark, tmp_path, without_broadcasts, slop
):
    rng = random.Random(slop)
    texts = [rng.choices("abcd", [8, 4, 2, 1], k=rng.randrange(150)) for _ in range(20)]
    phrases = {tuple(rng.choices("abcd", k=rng.randint(1, 6))) for _ in range(30)}

    def matches_in_order(phrase, words):
        remaining = iter(words)
        return words[:1] == [phrase[0]] and all(word in remaining for word in phrase)

    expected = [
        (
            doc_id,
            list(phrase),
            start,
            words[start : start + len(phrase)] == list(phrase),
        )
        for doc_id, words in enumerate(texts)
        for phrase in phrases
        for start in range(len(words))
        if matches_in_order(phrase, words[start : start + len(phrase) + slop])
    ]
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    phrases_df = spark.createDataFrame(
        [(list(phrase),) for phrase in phrases], "phrase array<string>"
    )
    matches_df = PhraseIndex.build(docs, str(tmp_path / "index")).search(
        phrases_df, slop
    )
    assert sorted(matches_df.collect()) == sorted(expected)


def test_query_hashes_matched_item_ids_per_document(spark, sample_dir, sample_texts):
    items = [
        tuple(item.values()) for item in read_sample_table(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, ids in overlaps(sample_texts, items)
    ]
    result = queries.benchmark_overlap(spark, sample_dir)
    assert sorted(row[:6] for row in result.collect()) == expected
    assert any(row[-1] for row in expected) and "Python" not in get_executed_plan(
        result
    )

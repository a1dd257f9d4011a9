import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from lakeward.llm import queries, voronoi
from lakeward.llm.jaccard import jaccard_join
from lakeward.llm.voronoi import LinkRule
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
)


def extract_shingles(text):
    words = split_on_whitespace(lowercase_ascii(text))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(shingle_sets, percent=80):
    """Return the exact Jaccard similarity of each overlapping id pair that meets ``percent``."""
    inverted_index = defaultdict(list)
    for doc_id, shingles in sorted(shingle_sets.items()):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    unions = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    similar_pairs = (
        pair for pair in overlaps if 100 * overlaps[pair] >= percent * unions[pair]
    )
    return {pair: overlaps[pair] / unions[pair] for pair in similar_pairs}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def assert_groups(result, texts):
    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    component_ids = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets)
    )
    actual = result.select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(actual) == [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


@pytest.fixture(scope="module")
def crowded():
    """Build tight and loose near-duplicate clusters, a long chain, and texts sharing passages."""
    rng = random.Random(1)
    tight_base = generate_text(1, 120)
    loose_base = generate_text(2, 120)
    texts = [replace_words(tight_base, seed, rng.randint(0, 2)) for seed in range(60)]
    texts += [replace_words(loose_base, seed, rng.randint(1, 3)) for seed in range(60)]
    chain_words = generate_text(3, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    passages = [generate_text(seed, 40) for seed in range(10, 16)]
    texts += [" ".join(rng.sample(passages, 2)) + f" end{i}" for i in range(80)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("percent", [50, 80, 95])
@pytest.mark.parametrize("seed", range(4))
def test_voronoi_join_finds_all_similar_pairs(seed, percent):
    rng = random.Random(seed)
    spans = [(rng.randrange(40 * (seed + 1)), rng.randint(5, 40)) for _ in range(250)]
    shingle_sets = {
        i: frozenset(range(start, start + size))
        for i, (start, size) in enumerate(spans)
    }
    arrays = [
        np.array(sorted(shingles), np.uint64) for shingles in shingle_sets.values()
    ]

    def find_links(rule):
        matches = voronoi.join(np.arange(250), arrays, np.zeros(250, np.int64), rule)
        return [
            (min(a, b), max(a, b)) for a, neighbors, _ in matches for b in neighbors
        ]

    expected = find_similar_pairs(shingle_sets, percent)
    assert sorted(find_links(LinkRule(percent, every_link=True))) == sorted(expected)
    spanning_links = find_links(LinkRule(percent))
    assert set(spanning_links) <= expected.keys()
    assert find_connected_components(
        shingle_sets, spanning_links
    ) == find_connected_components(shingle_sets, expected)


def test_groups_match_reference_on_edge_cases(corpus):
    assert_groups(jaccard_join(corpus.docs).groups(), corpus.texts)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    texts = {1: " ".join(words), 2: " ".join(words[:84]), 3: " ".join(words[21:])}
    assert jaccard_join(create_documents_df(spark, texts.items())).links.collect() == [
        (1, 2, 0.8)
    ]


def test_oversized_regions_produce_all_links(spark, crowded, without_broadcasts):
    result = jaccard_join(
        create_documents_df(spark, crowded.items()), LinkRule(every_link=True), 5, 5000
    )
    min_id_by_shingles = {
        extract_shingles(text): doc_id
        for doc_id, text in sorted(crowded.items(), reverse=True)
    }
    expected = find_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_id_by_shingles.items()}
    )
    assert sorted(result.links.collect()) == [
        (*pair, pytest.approx(similarity))
        for pair, similarity in sorted(expected.items())
    ]


def test_link_counts_include_exact_duplicates(spark, crowded):
    texts = (
        crowded | {1000 + i: crowded[i % 5] for i in range(20)} | {2000: None, 2001: ""}
    )
    result = jaccard_join(
        create_documents_df(spark, texts.items()), LinkRule(every_link=True)
    )
    links = find_similar_pairs(
        {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    )
    expected = Counter(doc_id for pair in links for doc_id in pair)
    actual = result.link_counts().select("doc_id", "n_links").collect()
    assert sorted(actual) == [(doc_id, expected[doc_id]) for doc_id in sorted(texts)]
    with pytest.raises(ValueError, match="every_link"):
        replace(result, every_link=False).link_counts()


def test_oversized_regions_produce_same_groups(spark, crowded):
    result = jaccard_join(
        create_documents_df(spark, crowded.items()), task_shingles=5000
    )
    assert_groups(result.groups(), crowded)


def test_large_cluster_is_connected_without_enumerating_all_pairs(spark):
    base = generate_text(1, 150)
    texts = [
        *(replace_words(base, seed, 1) for seed in range(6000)),
        generate_text(2, 150),
    ]
    result = jaccard_join(
        create_documents_df(spark, enumerate(texts)), task_shingles=200_000
    )
    assert dict(result.groups().groupBy("component_id").count().collect()) == {
        0: 6000,
        6000: 1,
    }
    assert result.links.count() < 5 * len(texts)


def test_query_finds_near_duplicate_groups_in_sample(spark, sample_dir, sample_texts):
    assert_groups(queries.near_duplicate_groups(spark, sample_dir), sample_texts)

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from lakeward.llm import perplexity, queries
from lakeward.llm.families import find_duplicates
from lakeward.llm.kneser_ney import estimate_discounts
from lakeward.llm.repeats import SHINGLE_BYTES, SPAN_BYTES, ByteShingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    generate_text,
    read_sample_table,
)

NGRAM_ORDER = 4
REFERENCE_TEXTS = [
    generate_text(seed, 300, lang) for seed in range(100, 106) for lang in ("en", "fr")
]


def extract_ngrams(text):
    symbols = [
        *["begin"] * (NGRAM_ORDER - 1),
        *re.sub("[0-9]", "0", text or "").encode(),
        "end",
    ]
    return [
        tuple(symbols[i : i + NGRAM_ORDER])
        for i in range(len(symbols) - NGRAM_ORDER + 1)
    ]


def build_reference_model(texts):
    """Return a reference perplexity function using modified Kneser-Ney (Chen and Goodman)."""
    counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    counts_by_context = defaultdict(dict)
    discounts_by_order = {}
    for n in range(NGRAM_ORDER, 0, -1):
        histogram = Counter(counts.values())
        discounts_by_order[n] = (
            0,
            *estimate_discounts(histogram[1], histogram[2], histogram[3], histogram[4]),
        )
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts = Counter(ngram[1:] for ngram in counts)

    @cache
    def probability(ngram):
        if not ngram:
            return 1 / 256
        next_counts = counts_by_context[ngram[:-1]]
        discounts = discounts_by_order[len(ngram)]
        if not next_counts:
            return probability(ngram[1:])
        freq = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(count, 3)] for count in next_counts.values())
        return (
            freq - discounts[min(freq, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(next_counts.values())

    return lambda text: math.exp(
        -np.mean([math.log(probability(ngram)) for ngram in extract_ngrams(text)])
    )


def count_repeated_runs(text):
    encoded = (text or "").encode()
    offsets = range(len(encoded) - SHINGLE_BYTES + 1)
    return len(offsets) - len(
        {(i // SPAN_BYTES, encoded[i : i + SHINGLE_BYTES]) for i in offsets}
    )


def generate_texts_with_shared_passage(count):
    """Generate distinct texts whose minimum shingle hash comes from a shared passage."""
    passage = generate_text(70, 15)
    texts = [f"{generate_text(seed, 60)}\n{passage}" for seed in range(1000, 3000)]
    passage_hash, *hashes = (
        ByteShingles(pa.array([passage, *texts])).families().to_pylist()
    )
    matches = [
        text for text, min_hash in zip(texts, hashes) if min_hash == passage_hash
    ][:count]
    assert len(matches) == count
    return matches


@pytest.fixture(scope="module")
def model(spark):
    return perplexity.train(
        create_documents_df(spark, enumerate(REFERENCE_TEXTS)), NGRAM_ORDER
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(9, 0, 0, 0)
        == estimate_discounts(1, 1, 100, 1)
        == (0.5, 1.0, 1.5)
    )


def test_probabilities_sum_to_one_per_context(spark, model):
    contexts = [
        int.from_bytes(text, "little") for text in (b"the", b"qth", b"???", b"\xfe" * 3)
    ]
    contexts_sql = ", ".join(map(str, contexts))
    ngrams_df = spark.range(256).selectExpr(
        "id", f"explode(array({contexts_sql})) as before"
    )
    scored_df = model.with_probability(
        ngrams_df.selectExpr("before", "before + id * 16777216 as gram")
    )
    totals = [
        total for _, total in scored_df.groupBy("before").sum("probability").collect()
    ]
    assert totals == pytest.approx([1] * 4)


def test_perplexity_matches_reference_model(corpus, model):
    reference_perplexity = build_reference_model(REFERENCE_TEXTS)
    rows = perplexity.classify(corpus.docs, model, hot_grams=300).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus.texts)
    for row in rows:
        text = corpus.texts[row.doc_id]
        assert row.perplexity == pytest.approx(reference_perplexity(text), rel=1e-5)
        assert row.n_looped == count_repeated_runs(text)
        passes_threshold = bool(text) and row.perplexity <= row.threshold
        assert row.kept is (passes_threshold and 2 * row.n_looped <= row.n_bytes)


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, [None], ["", "short"], ["ab" * 8, "ab" * 9] * 2]
)
def test_repeat_counts_and_min_hashes_are_independent_of_batching(texts):
    shingles = ByteShingles(pa.array(texts, pa.string()))
    assert shingles.looped().tolist() == list(map(count_repeated_runs, texts))
    unbatched_hashes = [
        ByteShingles(pa.array([text], pa.string())).families() for text in texts
    ]
    assert shingles.families() == pa.concat_arrays(unbatched_hashes)


def test_rejects_repetitive_text_but_keeps_text_with_recurring_line(spark, model):
    recurring_line = generate_text(50, 12)
    texts = [generate_text(seed, 200) for seed in range(12)]
    texts += [
        "\n".join(f"{generate_text(seed, 50)}\n{recurring_line}" for seed in range(8)),
        "ing ly " * 200,
    ]
    classified_df = perplexity.classify(
        create_documents_df(spark, enumerate(texts)), model
    )
    *normal_rows, repetitive_row = sorted(classified_df.collect())
    assert all(row.kept for row in normal_rows)
    assert (
        repetitive_row.perplexity <= repetitive_row.threshold
        and not repetitive_row.kept
    )


def test_quantile_threshold_is_computed_per_language(spark, model, without_broadcasts):
    languages = ["en"] * 40 + ["ru"] * 20
    rows = [(i, generate_text(i, 8, lang), lang) for i, lang in enumerate(languages)]
    classified = perplexity.classify(
        create_documents_df(spark, rows), model, 0.5, 1.0, hot_grams=0
    ).collect()
    for lang in ("en", "ru"):
        lang_rows = [row for row in classified if row.lang == lang]
        median = np.median([row.perplexity for row in lang_rows])
        assert lang_rows[0].threshold == pytest.approx(median, rel=0.002)
        assert abs(sum(row.kept for row in lang_rows) - len(lang_rows) / 2) <= 1


@pytest.mark.parametrize("edits", [0, 1])
def test_duplicates_do_not_skew_language_threshold(spark, edits):
    originals = [generate_text(seed, 300) for seed in range(40)]
    duplicates = [replace_words(originals[0], seed, edits) for seed in range(400)]
    docs = create_documents_df(
        spark, [(i, text, "en") for i, text in enumerate(originals + duplicates)]
    )
    classified_df = perplexity.classify(
        docs, perplexity.train(docs.filter("doc_id % 2 = 0"))
    )
    assert classified_df.filter("kept").count() == len(originals + duplicates)


def test_texts_with_shared_passage_all_count_toward_training_and_quantile(spark):
    texts = generate_texts_with_shared_passage(9)
    docs = create_documents_df(spark, enumerate(texts + texts[-1:] * 20))
    rows = sorted(
        perplexity.classify(
            docs, perplexity.train(docs, NGRAM_ORDER), 0.75, 1.0
        ).collect()
    )
    expected = list(map(build_reference_model(texts), texts))
    assert [row.perplexity for row in rows[:9]] == pytest.approx(expected, rel=1e-5)
    assert rows[0].threshold == pytest.approx(np.quantile(expected, 0.75), rel=0.001)


def test_find_duplicates_handles_min_hash_collisions_and_short_texts(spark):
    unrelated, duplicated = generate_texts_with_shared_passage(2)
    texts = [
        unrelated,
        duplicated,
        duplicated,
        f"{duplicated} more",
        "short",
        "short",
        "other",
        None,
        "",
    ]
    duplicates_df = find_duplicates(
        create_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    )
    assert sorted(duplicates_df.collect()) == [(2, 1), (3, 1), (5, 4)]


def test_untrained_model_is_uniform_over_bytes(spark):
    untrained = perplexity.train(create_documents_df(spark, []), NGRAM_ORDER)
    (row,) = perplexity.score_perplexity(
        create_documents_df(spark, [(1, "any")]), untrained
    ).collect()
    assert row.perplexity == pytest.approx(256)


def test_query_keeps_good_documents_and_rejects_most_low_quality_ones(
    spark, sample_dir, sample_texts
):
    kept_by_id = dict(
        queries.document_perplexity(spark, sample_dir)
        .select("doc_id", "kept")
        .collect()
    )
    assert kept_by_id.keys() == sample_texts.keys()

    def keep_rate(quality, toxic):
        labels = read_sample_table(sample_dir, "labels")
        matches = (
            row for row in labels if (row["quality"], row["toxic"]) == (quality, toxic)
        )
        return np.mean([kept_by_id[row["doc_id"]] for row in matches])

    # Toxic documents are excluded from training, so the high-quality ones are a held-out test set.
    assert min(keep_rate(1, 0), keep_rate(1, 1)) >= 0.97 and keep_rate(0, 0) <= 0.05

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeward.llm import queries
from lakeward.llm.language import LanguageProfiles, LetterSpace
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    read_sample_table,
)


def has_letter(text):
    return any(map(str.isalpha, text or ""))


def test_profile_is_weighted_sum_of_trigram_vectors():
    space = LetterSpace(dimensions=256)
    texts = [
        "Abc, abc!",
        None,
        "é",
        "12",
        "",
        "a  b\nc",
        "中文没有空格",
        generate_text(1, 3000, "fr"),
    ]

    def encode_letter(letter, shift):
        signs = 1 - 2 * np.unpackbits(space.letter_bits(ord(letter))).astype(int)
        return np.roll(signs, 8 * shift)

    for text, profile in zip(texts, space.profiles(pa.array(texts)), strict=True):
        words = "".join(
            char if char.isalpha() else " " for char in (text or "").lower()
        ).split()
        letters = f" {' '.join(words)} "
        counts = Counter(zip(letters, letters[1:], letters[2:]))
        expected = np.zeros(256)
        for (a, b, c), count in counts.items():
            expected += (
                (count / counts.total()) ** 0.5
                * encode_letter(a, 2)
                * encode_letter(b, 1)
                * encode_letter(c, 0)
            )
        assert profile == pytest.approx(expected, abs=1e-4)


def test_identifies_unseen_texts_and_scores_unknown_script_low(spark):
    languages = list(SYLLABLES) * 10
    train_rows = [
        (i, generate_text(i, 100, lang), lang) for i, lang in enumerate(languages)
    ]
    profiles = LanguageProfiles.learn(
        create_documents_df(spark, [*train_rows, (98, "42", "xx"), (99, "a", None)])
    )
    assert profiles.languages == ("en", "fr", "ru")

    test_rows = [
        (i, generate_text(500 + i, 8, lang), "wrong")
        for i, lang in enumerate(languages)
    ]
    greek_row = (99, "καλημέρα σε όλους τους φίλους μας", "en")
    *predictions, greek_prediction = sorted(
        profiles.identify(create_documents_df(spark, [*test_rows, greek_row])).collect()
    )
    assert [row.lang_pred for row in predictions] == languages
    assert (
        greek_prediction.score
        < profiles.space.chance_score
        < min(row.score for row in predictions)
    )


def test_only_texts_without_letters_are_undetermined(corpus):
    rows = LanguageProfiles.learn(corpus.docs).identify(corpus.docs).collect()
    expected = {
        doc_id: "en" if has_letter(text) else "und"
        for doc_id, text in corpus.texts.items()
    }
    assert sorted(row[:2] for row in rows) == sorted(expected.items())
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in rows)


def test_predicts_undetermined_without_labels_and_breaks_ties_by_name(spark):
    docs = create_documents_df(spark, [(1, "text")])
    assert LanguageProfiles.learn(docs).identify(docs).collect() == [(1, "und", 0.0)]
    tied_docs = create_documents_df(spark, [(1, "text", "b"), (2, "text", "a")])
    assert LanguageProfiles.learn(tied_docs).identify(docs).collect() == [(1, "a", 1.0)]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table(sample_dir, "documents")
    }
    rows = queries.document_language(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )

"""LLM fixtures. Tests that use ``corpus`` run on both an edge-case table and an empty table."""

import os
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lakeward.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS_BY_ID,
    DUPLICATE_AND_NULL_ID_ROWS,
    create_documents_df,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support.settings import session_settings


class Corpus(NamedTuple):
    """A documents DataFrame and the expected text for each document id."""

    docs: DataFrame
    texts: dict


@pytest.fixture(scope="session", params=["odd", "empty"])
def corpus(request, spark):
    rows, texts = (
        (EDGE_CASE_ROWS + DUPLICATE_AND_NULL_ID_ROWS, EDGE_CASE_TEXTS_BY_ID)
        if request.param == "odd"
        else ([], {})
    )
    return Corpus(
        with_conflicting_columns(
            materialize(create_documents_df(spark, rows), "corpus")
        ),
        texts,
    )


@pytest.fixture
def without_broadcasts(spark, as_if_large):
    with session_settings(spark, {"spark.lakeward.broadcastBytes": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return {
        row["doc_id"]: row["text"] for row in read_sample_table(sample_dir, "documents")
    }


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that gets a whole text's token ids from the tokenizers library."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

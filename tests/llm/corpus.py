"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th he in er an ing ly wh sh ed of".split(),
    "fr": "eau ou é le que oi ai tre è ment de".split(),
    "ru": "ст но то на ен ов ни ра во ко и".split(),
}
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count start position word words term gram cost score region rank shard slot kept piece length "
    "ids line key host content digest payload n_words _weight _range _salt"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words, lang="en"):
    """Generate text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [16, 2, 1])[0] for word in words
    ).strip()


def replace_words(text, seed, num_edits):
    """Return ``text`` after ``num_edits`` random word replacements."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def extract_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def create_documents_df(spark, rows):
    """Create a DataFrame from tuples of id, text, and optionally language and source."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("in the way")))


def read_sample_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "123 456 ... $$$",
    "İstanbul ÉCOLE école Straße ǅ é ́a 中文没有空格 😀x 𝒜 nbsp here   \x00 \x1c",
    "it's IT'S don't.'s a.b,c <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> 3.14",
    "same line\nsame line\n\n \nsame line\r\nother",
    "again " * 3000,
    "x" * 20_000,
    generate_text(1, 40_000),
    *[generate_text(2, 80)] * 3,
    *(
        generate_text(seed, 30 + seed, lang)
        for seed in range(3, 9)
        for lang in SYLLABLES
    ),
]
EDGE_CASE_ROWS = [
    (doc_id, text, [None, "en", "en"][i % 3], [None, "a", "a", "b"][i % 4])
    for i, (doc_id, text) in enumerate(
        zip([2**62, -(2**62), *range(-3, 100)], EDGE_CASE_TEXTS)
    )
]
EDGE_CASE_TEXTS_BY_ID = {doc_id: text for doc_id, text, *_ in EDGE_CASE_ROWS}
# An exact duplicate row, a duplicate id whose text sorts later, and a row with a null id.
DUPLICATE_AND_NULL_ID_ROWS = [
    EDGE_CASE_ROWS[-1],
    (EDGE_CASE_ROWS[3][0], "zzz", "en", "a"),
    (None, "nobody's", "en", "a"),
]

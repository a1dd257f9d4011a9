"""Queries that run each operator on the full tables in a data directory and summarize the result."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import packing, perplexity, warc
from lakeward.llm.decontamination import measure_contamination
from lakeward.llm.frames import keep_documents
from lakeward.llm.jaccard import jaccard_join
from lakeward.llm.language import LanguageProfiles
from lakeward.llm.licence_templates import MENTION_TEMPLATES, NOTICE_TEMPLATES
from lakeward.llm.licences import scan_licences
from lakeward.llm.line_frequency import strip_common_lines
from lakeward.llm.phrase_index import PhraseIndex
from lakeward.llm.sharding import assign_shards
from lakeward.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from lakeward.llm.token_store import TokenStore
from lakeward.llm.tokens import ID_TYPE, TextEncoder
from lakeward.workspace import materialize, create_scratch_folder

SEQUENCE_TOKENS = 2048
NUM_SHARDS = 8


def load_text_encoder(
    spark: SparkSession, end_id: int, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TextEncoder(spark, os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id)


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``docs`` that are labelled high quality and are not labelled toxic."""
    return keep_documents(
        docs, labels.filter("quality = 1 and toxic is distinct from 1")
    )


def compressed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset, token count and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    store.write(DOCUMENTS.read(spark, data_dir), load_text_encoder(spark, end_id=2))
    return store.read().selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {ID_TYPE.itemsize} as n_tokens",
        "crc32(ids) as ids_crc32",
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on trusted documents, and flag which to keep."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = perplexity.train(
        select_trusted_documents(docs, LABELS.read(spark, data_dir))
    )
    return perplexity.classify(docs, model)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from profiles trained with a third of the data held out."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = LanguageProfiles.learn(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, and which items match."""
    docs = DOCUMENTS.read(spark, data_dir)
    index = PhraseIndex.build(docs, f"{create_scratch_folder(spark, 'index')}/words")
    return measure_contamination(index, BENCHMARK.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    encoder = load_text_encoder(spark, end_id=0)
    chunks = packing.chunk_documents(
        DOCUMENTS.read(spark, data_dir), encoder, SEQUENCE_TOKENS
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the group's smallest id."""
    groups = jaccard_join(DOCUMENTS.read(spark, data_dir)).groups()
    return groups.select("doc_id", "n_shingles", "component_id")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether enough non-boilerplate text remains."""
    return strip_common_lines(DOCUMENTS.read(spark, data_dir), host="source").drop(
        "clean_text"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balanced by row count and stratified by source."""
    text = F.coalesce("text", F.lit(""))
    return assign_shards(DOCUMENTS.read(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a licence family, and all licences it declares."""

    def format_labels(notices: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(notices["label"])))

    def is_mention(notice: Column) -> Column:
        return (notice["template"] < len(MENTION_TEMPLATES)) & notice["verbatim"]

    mentions = F.filter("notices", is_mention)
    return scan_licences(
        DOCUMENTS.read(spark, data_dir), (*MENTION_TEMPLATES, *NOTICE_TEMPLATES)
    ).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new WARC archives and read back each page's payload metadata and record type."""
    path = f"{create_scratch_folder(spark, 'archives')}/warc"
    warc.write_archives(PAGES.read(spark, data_dir), path)
    records = warc.read_archives(spark, path).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "refers_to_record", "status"),
    )
    records = materialize(records, "records")
    pages = warc.resolve_revisits(records, "payload_bytes", "payload_digest")
    return pages.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )

"""Corpus pipeline that turns raw documents into packed training sequences, persisting each stage.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. The
filter stages return only the columns of the documents table. Rows with a null id are dropped and
the rest are deduplicated by id. Null and empty texts are removed in the first stage, and every
stage accepts an empty table.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import packing, perplexity
from lakeward.llm.decontamination import measure_contamination
from lakeward.llm.frames import deduplicate_by_key, exclude_documents
from lakeward.llm.jaccard import jaccard_join
from lakeward.llm.language import LanguageProfiles
from lakeward.llm.phrase_index import PhraseIndex
from lakeward.llm.queries import (
    SEQUENCE_TOKENS,
    select_trusted_documents,
    load_text_encoder,
)
from lakeward.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from lakeward.sources.files import store_parquet
from lakeward.sources.filesystem import FileSystem
from lakeward.workspace import create_scratch_folder, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop high-perplexity and repetitive documents, using a model trained on trusted documents."""

    def find_rejected() -> DataFrame:
        model = perplexity.train(
            select_trusted_documents(docs, LABELS.read(spark, sf_dir))
        )
        return perplexity.classify(docs, model).filter("not kept")

    return _drop_rejected(docs, find_rejected)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the declared languages, if any are declared."""

    def find_rejected() -> DataFrame:
        return LanguageProfiles.learn(docs).recognise(docs).filter("not known")

    return _drop_rejected(docs, find_rejected)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return _drop_rejected(
        docs, lambda: jaccard_join(docs).groups().filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage verbatim."""

    def find_rejected() -> DataFrame:
        # Skip sorting because the index is queried only once before it is deleted.
        index = PhraseIndex.build(
            docs, f"{create_scratch_folder(spark, 'index')}/words", sort=False
        )
        return measure_contamination(
            index, BENCHMARK.read(spark, sf_dir), slop=0
        ).filter("contaminated")

    return _drop_rejected(docs, find_rejected)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ``ids`` and its position in a training sequence."""
    chunks = packing.chunk_documents(
        docs, load_text_encoder(spark, end_id=0), SEQUENCE_TOKENS
    )
    packed = packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet.

    A stage writes to a staging directory under ``output`` that is renamed on success, and completed
    stages are skipped. Reuse ``output`` to resume an interrupted run; use a new one for new input.
    It defaults to a scratch directory that lasts for the lifetime of the application.
    """
    output = output or create_scratch_folder(spark, "pipeline")
    fs = FileSystem(spark, output)
    df = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{output}/{name}"
        staging_path = f"{output}/draft-{uuid.uuid4().hex}"
        if not fs.exists(path):
            with scratch_scope():
                stage(spark, df, sf_dir).write.parquet(staging_path)
            fs.publish(staging_path, path)
        df = spark.read.parquet(path)
    return df


def _drop_rejected(
    docs: DataFrame, find_rejected: Callable[[], DataFrame]
) -> DataFrame:
    """Deduplicate ``docs`` and drop the rejected ones, cleaning up temporary models and indexes."""
    path = f"{create_scratch_folder(docs.sparkSession, 'verdicts')}/rejected"
    with scratch_scope():
        rejected_ids = store_parquet(find_rejected().select("doc_id"), path)
    deduplicated_docs = deduplicate_by_key(
        docs, "doc_id", "text", "lang", "source", "n_chars"
    )
    return exclude_documents(deduplicated_docs, rejected_ids)

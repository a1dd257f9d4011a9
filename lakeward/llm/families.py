"""Near-duplicate clustering: a cheap MinHash finds candidates, verified by full-text comparison."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lakeward.llm.arrays import slice_text_batches
from lakeward.llm.frames import map_texts, keep_documents
from lakeward.llm.jaccard import jaccard_join
from lakeward.llm.repeats import ByteShingles
from lakeward.operators.joins import lookup_join
from lakeward.sources.files import store_parquet
from lakeward.workspace import materialize, create_scratch_folder, scratch_scope

_SLICE_BYTES = 2**20


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each duplicate and the smallest id in its cluster (``family``).

    The document with that smallest id is not itself returned. Candidates are documents that share
    their MinHash with another or are too short to have one. A cluster is a connected component of
    candidates with a 5-word shingle Jaccard similarity of at least 0.8, so a shared passage alone
    is not enough. Near-duplicates with a unique MinHash and documents with no words are not
    clustered. The ids in ``docs`` must be unique.
    """
    path = f"{create_scratch_folder(docs.sparkSession, 'families')}/copies"
    with scratch_scope():
        min_hashes = materialize(
            map_texts(docs, _compute_min_hashes, "doc_id long, least long"), "hashes"
        )
        shared_hashes = (
            min_hashes.groupBy("least").count().filter("count > 1").select("least")
        )
        candidates = keep_documents(
            docs, lookup_join(min_hashes, shared_hashes, ["least"])
        )
        duplicates = jaccard_join(candidates).groups().filter("doc_id != component_id")
        return store_parquet(
            duplicates.selectExpr("doc_id", "component_id as family"), path
        )


def _compute_min_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        min_hashes = ByteShingles(batch["text"]).families().fill_null(-1)
        yield pa.record_batch({"doc_id": batch["doc_id"], "least": min_hashes})

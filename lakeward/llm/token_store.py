"""Random-access storage for a tokenized corpus, grammar-compressed per shard.

A store consists of two Parquet directories. ``shards`` has one row per range of consecutive
documents, with their ids, their lengths and the four components of their ``Grammar``. ``starts``
holds each shard's global token offset; it is written last, so its presence marks a complete store.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.arrays import lengths_to_offsets, slice_text_batches
from lakeward.llm.frames import map_texts, deduplicate_by_key
from lakeward.llm.grammar import Grammar, compress
from lakeward.llm.ordering import with_exclusive_prefix_sum
from lakeward.llm.tokens import TextEncoder
from lakeward.sources.files import store_parquet, write_files

_SHARD_SCHEMA = (
    "first_doc_id long, last_doc_id long, n_tokens long, doc_ids array<long>, "
    "doc_lengths array<long>, alphabet binary, rules binary, rule_lengths binary, sequence binary"
)
_SHARD_OFFSETS_SCHEMA = "first_doc_id long, last_doc_id long, n_tokens long, start long"
# Rows are about 1 MB each, so the Parquet writer must check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class TokenStore:
    """A compressed token store. Reads return ``ids`` as a binary column of little-endian uint32."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        shard_bytes: int = 3 * 2**20,
        least_uses: int = 6,
    ) -> "TokenStore":
        """Tokenize each ``text`` in ascending ``doc_id`` order and write it to a new directory.

        A shard holds whole documents totalling about ``shard_bytes`` of text, or one larger
        document. A pair becomes a rule if it can be replaced at least ``least_uses`` times, which
        offsets the cost of storing the rule. Null or empty text encodes to just the end token, and
        empty input produces an empty store. See ``deduplicate_by_key`` for how null ids, duplicate
        ids and extra columns are handled.
        """
        if least_uses < 2:
            raise ValueError("a rule has to be used at least twice")
        texts = deduplicate_by_key(docs, "doc_id", "text")
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        shards = map_texts(
            sorted_texts,
            partial(_compress_shards, encoder, shard_bytes, least_uses),
            _SHARD_SCHEMA,
        )
        stored_shards = store_parquet(
            shards, f"{self.path}/shards", **_LARGE_ROW_WRITE_OPTIONS
        )
        shard_sizes = stored_shards.select("first_doc_id", "last_doc_id", "n_tokens")
        shard_offsets = with_exclusive_prefix_sum(
            shard_sizes, ["first_doc_id"], F.col("n_tokens"), "start"
        )
        write_files(shard_offsets, f"{self.path}/starts")
        return self

    def read(self) -> DataFrame:
        """Read each document's ``doc_id``, global token offset ``start`` and ``ids``."""
        shards = self._shards(self._starts())
        return map_texts(
            shards, _decompress_documents, "doc_id long, start long, ids binary"
        )

    def read_span(self, start: int, stop: int) -> DataFrame:
        """Read tokens in ``[start, stop)`` as one ``start``, ``ids`` row per overlapping shard.

        Other shards are pruned using Parquet statistics, and only the requested range is
        decompressed.
        """
        overlap_start = F.greatest("start", F.lit(start))
        overlapping = self._starts().filter(
            overlap_start < F.least(F.expr("start + n_tokens"), F.lit(stop))
        )
        min_id, max_id = overlapping.agg(
            F.min("first_doc_id"), F.max("first_doc_id")
        ).first()
        shards = self._shards(overlapping).filter(
            F.col("first_doc_id").between(min_id, max_id)
        )
        return map_texts(
            shards, partial(_decompress_span, start, stop), "start long, ids binary"
        )

    def _starts(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_OFFSETS_SCHEMA).parquet(
            f"{self.path}/starts"
        )

    def _shards(self, shard_offsets: DataFrame) -> DataFrame:
        shards = self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")
        return shards.join(
            shard_offsets.select("first_doc_id", "start"), "first_doc_id"
        )


def _compress_shards(
    encoder: TextEncoder,
    shard_bytes: int,
    least_uses: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches, shard_bytes):
        ids, lengths = encoder.encode(docs["text"])
        doc_ids = docs["doc_id"].to_pylist()
        shard = {
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "n_tokens": len(ids),
            "doc_ids": doc_ids,
            "doc_lengths": lengths,
        }
        yield pa.RecordBatch.from_pylist(
            [shard | compress(ids, least_uses).to_columns()]
        )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def _decompress_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        ids = Grammar.from_columns(shard).expand(0, shard["n_tokens"])
        offsets = lengths_to_offsets(shard["doc_lengths"])
        encoded_docs = [ids[start:stop].tobytes() for start, stop in pairwise(offsets)]
        starts = shard["start"] + offsets[:-1]
        yield pa.record_batch(
            {"doc_id": shard["doc_ids"], "start": starts, "ids": encoded_docs}
        )


def _decompress_span(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        local_start = max(start - shard["start"], 0)
        local_stop = min(stop - shard["start"], shard["n_tokens"])
        ids = Grammar.from_columns(shard).expand(local_start, local_stop)
        yield pa.record_batch(
            {"start": [shard["start"] + local_start], "ids": [ids.tobytes()]}
        )

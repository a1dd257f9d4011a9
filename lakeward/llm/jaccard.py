"""Exact Jaccard similarity join over the metric space of document shingle sets.

Documents with identical sets are first deduplicated to one representative.
``assign_initial_regions`` clusters the representatives around pivots. Regions too large for one
task are recursively split into Voronoi cells across the cluster, and each task then continues
splitting its own region locally.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.expressions import sum_or_zero
from lakeward.llm.arrays import slice_text_batches
from lakeward.llm.first_regions import SLICE_BYTES, assign_initial_regions
from lakeward.llm.frames import (
    map_texts,
    deduplicate_by_key,
    keep_documents,
    with_group_representative,
)
from lakeward.llm.shingles import shingle_sets
from lakeward.llm.voronoi import ANCHORED, LinkRule, JaccardIndex, join, split
from lakeward.operators.components import connected_components, relabel
from lakeward.operators.joins import lookup_join
from lakeward.workspace import materialize, materialize_measured

# Minimum weight of a set, in shingles. This bounds a task's row count as well as its memory.
_MIN_SET_WEIGHT = 256
# Regions with this few members are not worth splitting based on member count alone.
_SMALL_REGION_MEMBERS = 256
# A cell is split again only if its load is at most this fraction of its parent's, up to this depth.
_SHRINK_FACTOR = 0.9
_MAX_DEPTH = 12


@dataclass(frozen=True)
class Similarities:
    """Result of a Jaccard similarity join.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and the ``representative`` of its set.
    ``links`` holds pairs of representatives ``a`` < ``b`` with their ``similarity``: all matching
    pairs if ``every_link`` is set, otherwise enough to produce the same connected components.
    """

    members: DataFrame
    links: DataFrame
    every_link: bool

    def groups(self) -> DataFrame:
        """Return ``members`` with the minimum id of each connected component as ``component_id``."""
        components = with_group_representative(
            connected_components(self.links), "component", "node", F.min, "first"
        )
        labels = components.selectExpr("node", "first as component")
        members = self.members.withColumn("component_id", F.col("representative"))
        return relabel(members, "component_id", labels)

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents each is linked to.

        Documents with identical sets are counted without generating their pairs. A document
        without words has no links.
        """
        if not self.every_link:
            raise ValueError("links can be counted only after a join with `every_link`")
        group_sizes = self.members.groupBy("representative").agg(
            F.count("*").alias("n_links")
        )
        group_sizes = materialize(group_sizes, "copies")
        symmetric_links = self.links.selectExpr(
            "stack(2, a, b, b, a) as (owner, representative)"
        )
        neighbour_counts = lookup_join(
            symmetric_links, group_sizes, ["representative"]
        ).select("owner", "n_links")
        partial_counts = group_sizes.withColumn("n_links", F.col("n_links") - 1).union(
            neighbour_counts
        )
        totals = partial_counts.groupBy("representative").agg(
            F.sum("n_links").alias("n_links")
        )
        return lookup_join(self.members, totals, ["representative"])


def jaccard_join(
    docs: DataFrame,
    rule: LinkRule = LinkRule(),
    width: int = 5,
    task_shingles: int = 2**21,
) -> Similarities:
    """Link documents whose full-text ``shingle_sets`` meet the ``rule`` threshold (inclusive).

    Regions are split across the cluster until each holds at most roughly ``task_shingles``
    shingles and one shuffle partition's share of the documents. Texts that are null or have no
    words are never linked. See ``deduplicate_by_key`` for how null ids, duplicate ids and extra
    columns are handled.
    """
    if not 0 < rule.percent <= 100:
        raise ValueError(
            "the least similarity has to be above 0 and at most 100 percent"
        )
    texts = deduplicate_by_key(docs, "doc_id", "text")
    members, totals = _group_identical_sets(texts, width)
    set_sizes = members.filter("doc_id = representative").drop("representative")
    assignments = assign_initial_regions(
        texts, set_sizes, totals["shingles"], width, rule.percent
    ).select(
        "region",
        "doc_id",
        _set_weight(docs.sparkSession, totals["documents"], task_shingles).alias(
            "weight"
        ),
        F.lit(0).cast("long").alias("exempt"),
        F.lit(float("inf")).alias("parent_load"),
    )
    regions, action_counts = _compute_region_loads(
        materialize(assignments, "regions"), task_shingles, may_split=True
    )
    candidate_texts = keep_documents(texts, regions)
    sets = map_texts(
        candidate_texts,
        partial(_compute_shingle_sets, width),
        "doc_id long, shingles binary",
    )
    sets = materialize(sets, "shingle-sets")

    tasks, links = [], []
    for depth in count(1):
        tasks.append(
            regions.filter("fate = 'join'").select("region", "doc_id", "exempt")
        )
        if action_counts["tile"]:
            tasks.append(
                _split_into_block_pairs(regions.filter("fate = 'tile'"), task_shingles)
            )
        if not action_counts["split"]:
            break
        cells = _split_into_cells(
            regions.filter("fate = 'split'"), sets, rule, depth, task_shingles
        )
        links.append(
            cells.filter("anchor != doc_id").select("anchor", "doc_id", "distance")
        )
        regions, action_counts = _compute_region_loads(
            cells, task_shingles, may_split=depth < _MAX_DEPTH
        )

    def join_region(region: pa.Table) -> pa.Table:
        return _join_region(region, rule)

    grouped = reduce(DataFrame.union, tasks).join(sets, "doc_id").groupBy("region")
    joined = grouped.applyInArrow(join_region, "a long, b long, distance double")
    pairs = reduce(DataFrame.union, links, joined).selectExpr(
        "least(a, b) as a", "greatest(a, b) as b", "1 - distance as similarity"
    )
    return Similarities(
        members, materialize(pairs.distinct(), "links"), rule.every_link
    )


def _group_identical_sets(texts: DataFrame, width: int) -> tuple[DataFrame, dict]:
    fingerprints, totals = materialize_measured(
        map_texts(
            texts,
            partial(_fingerprint_sets, width),
            "doc_id long, n_shingles long, digest binary",
        ),
        "set-digests",
        documents=F.count("*"),
        shingles=sum_or_zero("n_shingles"),
    )
    members = with_group_representative(
        fingerprints, "digest", "doc_id", F.min, "first"
    ).selectExpr(
        "doc_id", "n_shingles", "if(n_shingles > 0, first, doc_id) as representative"
    )
    return materialize(members, "members"), totals


def _set_weight(spark: SparkSession, n_docs: int, task_shingles: int) -> Column:
    """Return a set's contribution to task load: its size, with a floor that caps rows per task."""
    docs_per_partition = n_docs // int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_weight = max(
        task_shingles // max(docs_per_partition, _SMALL_REGION_MEMBERS), _MIN_SET_WEIGHT
    )
    return F.greatest("n_shingles", F.lit(min_weight))


def _compute_region_loads(
    assignments: DataFrame, task_shingles: int, may_split: bool
) -> tuple[DataFrame, dict]:
    """Add each region's ``load`` and next action (``fate``); drop those with no pair to compare."""
    totals = assignments.groupBy("region").agg(
        F.sum("weight").alias("load"),
        F.expr("count(*) > 1 and bit_and(exempt) = 0").alias("open"),
    )
    has_shrunk = F.col("load") <= _SHRINK_FACTOR * F.col("parent_load")
    action = F.when(F.col("load") <= task_shingles, "join").when(
        has_shrunk & may_split, "split"
    )
    regions = lookup_join(assignments, totals.filter("open"), ["region"]).select(
        "region",
        "doc_id",
        "weight",
        "exempt",
        "load",
        action.otherwise("tile").alias("fate"),
    )
    action_counts = {
        name: F.count_if(F.col("fate") == name) for name in ("split", "tile")
    }
    return materialize_measured(regions, "regions", **action_counts)


def _split_into_cells(
    regions: DataFrame, sets: DataFrame, rule: LinkRule, depth: int, task_shingles: int
) -> DataFrame:
    """Split regions into Voronoi cells, processing each region in hash-partitioned parts.

    Pivot candidates are replicated to every part of a region, so all parts pick the same pivots.
    """
    doc_hash = F.xxhash64("doc_id", F.lit(depth))
    n_parts = F.ceil(F.col("load") / task_shingles)
    candidates = (
        regions.groupBy("region", "load", F.pmod(doc_hash, F.lit(rule.pivots)))
        .agg(F.min_by("doc_id", doc_hash).alias("doc_id"))
        .select(
            "region",
            "doc_id",
            F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part"),
        )
    )
    members = regions.drop("fate").withColumn("part", F.pmod(doc_hash, n_parts))

    def split_part(part: pa.Table) -> pa.Table:
        return _split_part(part, rule)

    cells = (
        members.unionByName(candidates, allowMissingColumns=True)
        .join(sets, "doc_id")
        .groupBy("region", "part")
        .applyInArrow(
            split_part,
            "region long, doc_id long, weight long, parent_load long, cell long, exempt long, "
            "anchor long, distance double",
        )
    )
    return materialize(
        cells.withColumn("region", F.xxhash64("region", "cell")), "cells"
    )


def _split_into_block_pairs(regions: DataFrame, task_shingles: int) -> DataFrame:
    """Hash regions that pivots cannot split into blocks; emit a region per block pair to compare.

    Two guest blocks, or two anchored blocks, need no comparison. The cost of near-duplicates that
    link to their pivot therefore stays linear, however many there are.
    """
    members = regions.withColumn("kind", F.col("exempt") % 4)
    n_blocks = F.ceil(2 * F.sum("weight") / task_shingles).alias("blocks")
    block_counts = materialize(
        members.groupBy("region", "kind").agg(n_blocks), "blocks"
    )
    other_block_counts = block_counts.toDF("region", "other_kind", "other_blocks")

    def encode_block_id(block_index: Column, kind_col: str) -> Column:
        return 4 * block_index + F.col(kind_col)

    block_id = encode_block_id(F.pmod(F.xxhash64("doc_id"), "blocks"), "kind")
    other_block_id = encode_block_id(F.col("number"), "other_kind")
    side = (
        F.when(block_id < other_block_id, 1)
        .when(block_id > other_block_id, 2)
        .otherwise(0)
    )
    kind_pairs = block_counts.join(other_block_counts, "region").filter(
        "kind & other_kind = 0"
    )
    return (
        lookup_join(members, kind_pairs, ["region", "kind"])
        .withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
        .select(
            F.xxhash64(
                "region",
                F.least(block_id, other_block_id),
                F.greatest(block_id, other_block_id),
            ).alias("region"),
            "doc_id",
            (4 * F.col("exempt") + side).alias("exempt"),
        )
    )


def _fingerprint_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches, SLICE_BYTES):
        sets = shingle_sets(docs["text"], width)
        sizes = list(map(len, sets))
        digests = list(map(xxhash.xxh3_128_digest, sets))
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "n_shingles": sizes, "digest": digests}
        )


def _compute_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches, SLICE_BYTES):
        sets = [shingles.tobytes() for shingles in shingle_sets(docs["text"], width)]
        yield pa.record_batch({"doc_id": docs["doc_id"], "shingles": sets})


def _deserialize_sets(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(buffer, np.uint64) for buffer in rows["shingles"].to_pylist()]


def _split_part(rows: pa.Table, rule: LinkRule) -> pa.Table:
    """Assign one part's members to cells. Rows with a null weight are the pivot candidates."""
    rows = rows.sort_by("doc_id")
    candidates = np.flatnonzero(rows["weight"].is_null())
    ids = rows["doc_id"].to_numpy()
    exempt = rows["exempt"].fill_null(0).to_numpy()
    base_table = rows.select(["region", "doc_id", "weight"]).append_column(
        "parent_load", rows["load"]
    )
    cells = []
    for cell_id, cell in enumerate(
        split(JaccardIndex(_deserialize_sets(rows)), candidates, rule)
    ):
        size = len(cell.members)
        cell_columns = {
            "cell": np.full(size, cell_id),
            "exempt": exempt[cell.members] << 2 | cell.bits,
            "anchor": pa.array(
                np.full(size, ids[cell.pivot]), mask=cell.bits < ANCHORED
            ),
            "distance": cell.distances,
        }
        members = base_table.take(cell.members)
        cells.append(
            pa.table(dict(zip(members.column_names, members.columns)) | cell_columns)
        )
    assignments = pa.concat_tables(cells)
    return assignments.filter(assignments["weight"].is_valid())


def _join_region(rows: pa.Table, rule: LinkRule) -> pa.Table:
    rows = rows.sort_by("doc_id")
    ids = rows["doc_id"].to_numpy()
    matches = join(ids, _deserialize_sets(rows), rows["exempt"].to_numpy(), rule)
    left_ids, right_ids, distances = zip((0, ids[:0], np.empty(0)), *matches)
    return pa.table(
        {
            "a": np.repeat(left_ids, list(map(len, right_ids))),
            "b": np.concatenate(right_ids),
            "distance": np.concatenate(distances),
        }
    )

"""Removal of boilerplate lines repeated across a host's documents, in pure Spark SQL.

Menus, footers and notices are detected by their high document frequency within a host. Only line
hashes are shuffled, and they are aggregated before any rows are partitioned by host.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import let
from lakeward.llm.frames import NarrowTable, deduplicate_by_key
from lakeward.llm.text_measures import text_measures
from lakeward.llm.words import RAW_WORD_PATTERN, window_starts
from lakeward.operators.joins import lookup_join
from lakeward.workspace import materialize


@dataclass(frozen=True)
class LineFrequencyThresholds:
    """Thresholds for removing boilerplate lines and filtering documents.

    A line is removed if it appears in more than ``most_documents`` of its host's documents. On a
    small host it is also removed if it appears in more than ``most_share`` of them and in at least
    ``fewest_documents``. Exact duplicate texts count once, so duplication alone cannot empty them.

    A document is depleted if removal leaves fewer than ``least_words`` words or less than
    ``least_share_left`` of its original words. It fails the base checks if it starts with fewer
    than ``least_words`` words, or has more than ``most_repeat_percent`` of them in repeated runs.
    """

    most_documents: int = 10
    most_share: float = 0.5
    fewest_documents: int = 4
    least_words: int = 10
    least_share_left: float = 0.25
    most_repeat_percent: int = 20


def strip_common_lines(
    docs: DataFrame,
    host: str = "source",
    thresholds: LineFrequencyThresholds = LineFrequencyThresholds(),
) -> DataFrame:
    """Return each ``doc_id`` with its ``text_measures``, ``clean_text`` and a ``kept`` flag.

    ``base_failed`` and ``depleted`` give the rejection reason; ``n_removed_lines`` and
    ``n_removed_words`` count what was removed. Lines are compared after lowercasing and normalising
    numbers and whitespace. Lines without words are always kept. A null text stays null and fails,
    like an empty one, and null hosts are grouped as one host. See ``deduplicate_by_key`` for how
    null ids, duplicate ids and extra columns are handled.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text", host)
    docs = docs.select("doc_id", "text", F.xxhash64(host).alias("host"))
    common_lines = NarrowTable(_find_common_lines(docs, thresholds), "common-lines")
    word_count = F.regexp_count("line", F.lit(RAW_WORD_PATTERN)).alias("words")
    removals = (
        common_lines.join_to(
            _explode_lines(docs).select("key", "doc_id", "number", word_count),
            ["key"],
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(
            F.collect_list("number").alias("removed"),
            F.sum("words").alias("removed_words"),
        )
    )
    doc_metrics = docs.select(
        "doc_id", "text", F.inline(F.array(text_measures("text")))
    )

    n_words = F.col("n_words")
    removed_lines = F.coalesce("removed", F.array())
    n_removed_words = F.coalesce("removed_words", F.lit(0))
    repetitive = (
        100 * F.col("n_repeat_words") > thresholds.most_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.least_words) | repetitive
    min_remaining_words = F.greatest(
        F.lit(thresholds.least_words), thresholds.least_share_left * n_words
    )
    depleted = (n_removed_words > 0) & (n_words - n_removed_words < min_remaining_words)
    return doc_metrics.join(removals, "doc_id", "left").select(
        *doc_metrics.drop("text").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        F.size(removed_lines).cast("long").alias("n_removed_lines"),
        n_removed_words.alias("n_removed_words"),
        _remove_lines(removed_lines).alias("clean_text"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each ``line`` that contains a word, with its ``number`` and a per-host hash ``key``."""
    # Hash the text before exploding to avoid reading the full text once per line.
    split_docs = docs.select(
        "doc_id",
        "host",
        F.xxhash64("text").alias("content"),
        F.split("text", "\n").alias("lines"),
    )
    lines = split_docs.select(
        "*", F.posexplode_outer("lines").alias("number", "line")
    ).drop("lines")
    collapsed = F.trim(F.regexp_replace(F.lower("line"), r"\s{2,}|[\x09-\x0D]", " "))
    normalised = F.regexp_replace(collapsed, "[0-9]+", "0")
    lines_with_words = lines.filter(F.col("line").rlike(RAW_WORD_PATTERN))
    return lines_with_words.withColumn("key", F.xxhash64("host", normalised))


def _find_common_lines(
    docs: DataFrame, thresholds: LineFrequencyThresholds
) -> DataFrame:
    doc_frequency = F.col("holders")
    line_counts = (
        _explode_lines(docs)
        .groupBy("host", "key")
        .agg(F.count_distinct("content").alias("holders"))
    )
    candidates = line_counts.filter(
        doc_frequency >= min(thresholds.fewest_documents, thresholds.most_documents + 1)
    )
    host_counts = docs.groupBy("host").agg(
        F.count_distinct(F.xxhash64("text")).alias("documents")
    )
    max_frequency = F.least(
        F.lit(thresholds.most_documents), thresholds.most_share * F.col("documents")
    )
    candidates = materialize(candidates, "repeated-lines")
    return (
        lookup_join(candidates, host_counts, ["host"])
        .filter(doc_frequency > max_frequency)
        .select("key")
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(window_starts(F.size(lines)), line_numbers)
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(
        F.size(line_numbers) > 0, let(F.split("text", "\n"), join_remaining_lines)
    ).otherwise(F.col("text"))

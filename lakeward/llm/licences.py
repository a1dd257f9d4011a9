"""Licence notice detection using a positional index of rare words, in pure Spark SQL.

Each template is indexed by its words with the highest inverse document frequency in the corpus.
Every occurrence of an indexed word in a document votes for a template start position. Where enough
votes agree, the template's key phrases are verified against the text.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions.expressions import let
from lakeward.llm.frames import deduplicate_by_key, keep_documents
from lakeward.llm.licence_templates import (
    MENTION_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenceTemplate,
)
from lakeward.llm.words import normalized_words
from lakeward.operators.columns import with_columns_evaluated_once
from lakeward.workspace import materialize

# Sentinel appended to each document to record its length. Real words are never empty.
_END_MARKER = ""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = (*MENTION_TEMPLATES, *NOTICE_TEMPLATES),
    max_rare_words: int = 6,
    min_match_fraction: float = 0.5,
    max_shift: int = 2,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_words`` and the ``notices`` in its full text, in order.

    Each notice has its ``start`` word position and the index and ``label`` of its ``template``.
    A template is indexed by up to ``max_rare_words`` words. At least two of them, and at least
    ``min_match_fraction``, must appear at their expected position or up to ``max_shift`` words
    later; ``score`` is their fraction of the total weight. ``verbatim`` flags an exact match of the
    full wording. The index is broadcast because its size depends only on the templates.

    A null text has no words, and ties in word rarity are broken by position. See
    ``deduplicate_by_key`` for how null ids, duplicate ids and extra columns are handled.
    """
    texts = deduplicate_by_key(docs, "doc_id", "text")
    template_table = materialize(
        _build_template_table(docs.sparkSession, templates), "templates"
    )
    vocabulary = [
        word
        for (word,) in template_table.select(F.explode("wording")).distinct().collect()
    ]
    occurrences = materialize(
        _find_word_occurrences(texts, vocabulary), "licence-words"
    )
    postings = _postings(
        template_table,
        _inverse_document_frequencies(occurrences, vocabulary),
        max_rare_words,
    )
    alignments = materialize(
        _align_templates(occurrences, postings, min_match_fraction, max_shift),
        "alignments",
    )
    verified = _verify_matches(
        alignments, template_table, keep_documents(texts, alignments), max_shift
    )

    notice = F.struct("start", "template", "label", "score", "verbatim")
    notices = verified.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(notice)).alias("notices")
    )
    end_markers = occurrences.filter(F.col("word") == _END_MARKER)
    return end_markers.join(notices, "doc_id", "left").select(
        "doc_id",
        F.col("position").cast("long").alias("n_words"),
        F.coalesce("notices", F.array()).alias("notices"),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenceTemplate]
) -> DataFrame:
    rows = [
        {
            "label": template.label,
            "wording": template.wording,
            "keys": template.key_phrases or [template.wording],
        }
        for template in templates
    ]
    schema = "array<struct<label string, wording string, keys array<string>>>"
    exploded = F.posexplode(F.from_json(F.lit(json.dumps(rows)), schema)).alias(
        "template", "given"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(exploded)
        .select(
            "template",
            "given.label",
            normalized_words("given.wording").alias("wording"),
            F.transform(
                "given.keys",
                lambda phrase: _join_and_pad_words(normalized_words(phrase)),
            ).alias("keys"),
        )
    )


def _find_word_occurrences(texts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return the ``position`` of every ``vocabulary`` word and the end marker in each document."""
    words = F.posexplode_outer(
        F.concat(normalized_words("text"), F.array(F.lit(_END_MARKER)))
    )
    word_positions = texts.select("doc_id", words.alias("position", "word"))
    return word_positions.filter(F.col("word").isin(_END_MARKER, *vocabulary))


def _inverse_document_frequencies(
    occurrences: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    doc_frequencies = dict(
        occurrences.groupBy("word").agg(F.count_distinct("doc_id")).collect()
    )
    return {
        word: math.log(
            1
            + (doc_frequencies.get(_END_MARKER, 0) + 1)
            / (doc_frequencies.get(word, 0) + 1)
        )
        for word in vocabulary
    }


def _postings(
    templates: DataFrame, weights: dict[str, float], max_rare_words: int
) -> DataFrame:
    """Return each template's rarest words (at most two thirds) with offsets and relative weights."""
    weight = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))[
        F.col("word")
    ]
    template_window = Window.partitionBy("template")
    n_indexed_words = F.least(F.lit(max_rare_words), F.ceil(F.size("wording") * 2 / 3))
    return (
        templates.select(
            "template",
            n_indexed_words.alias("wanted"),
            F.posexplode("wording").alias("offset", "word"),
        )
        .withColumn("weight", weight)
        .withColumn(
            "rarity",
            F.row_number().over(template_window.orderBy(F.desc("weight"), "offset")),
        )
        .filter("rarity <= wanted")
        .withColumn("share", F.col("weight") / F.sum("weight").over(template_window))
        .drop("weight", "rarity")
    )


def _align_templates(
    occurrences: DataFrame, postings: DataFrame, min_fraction: float, max_shift: int
) -> DataFrame:
    """Find start positions where enough of a template's rare words match, at least one unshifted."""
    votes = occurrences.join(F.broadcast(postings), "word").withColumn(
        "late", F.explode(F.sequence(F.lit(0), F.lit(max_shift)))
    )
    group_keys = [
        "doc_id",
        "template",
        "wanted",
        F.expr("position - offset - late").alias("start"),
    ]
    matched_words = F.sort_array(F.collect_set(F.struct("offset", "share"))).alias(
        "voters"
    )
    candidates = votes.groupBy(*group_keys).agg(
        matched_words, F.min("late").alias("late")
    )
    min_votes = F.greatest(min_fraction * F.col("wanted"), F.least("wanted", F.lit(2)))
    alignments = candidates.filter(
        (F.col("late") == 0) & (F.size("voters") >= min_votes)
    )
    score = F.aggregate("voters.share", F.lit(0.0), lambda acc, weight: acc + weight)
    return alignments.select(
        "doc_id", "template", "start", F.round(score, 6).alias("score")
    )


def _verify_matches(
    alignments: DataFrame, templates: DataFrame, texts: DataFrame, max_shift: int
) -> DataFrame:
    words = texts.repartition("doc_id").select(
        "doc_id", normalized_words("text").alias("words")
    )
    start, size = F.col("start"), F.size("wording")
    passage_start = F.greatest(start - max_shift, F.lit(0))
    passages = (
        alignments.join(words, "doc_id")
        .join(F.broadcast(templates), "template")
        .withColumn(
            "passage",
            F.slice(
                "words", passage_start + 1, start + size + max_shift - passage_start
            ),
        )
        .drop("words")
    )
    has_key_phrases = let(
        _join_and_pad_words(F.col("passage")),
        lambda text: F.forall("keys", lambda phrase: text.contains(phrase)),
    )
    verbatim = F.when(
        start >= 0,
        F.slice("passage", start - passage_start + 1, size) == F.col("wording"),
    )
    return (
        with_columns_evaluated_once(
            materialize(passages, "passages"), has_keys=has_key_phrases
        )
        .filter("has_keys")
        .withColumn("verbatim", verbatim.otherwise(False))
        .withColumn("start", F.greatest(start, F.lit(0)).cast("long"))
    )


def _join_and_pad_words(words: Column) -> Column:
    return F.concat(F.lit(" "), F.concat_ws(" ", words), F.lit(" "))

"""Detection of benchmark contamination in training documents by n-gram overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.phrase_index import PhraseIndex
from lakeward.llm.words import normalized_words, window_starts
from lakeward.operators.columns import with_columns_evaluated_once
from lakeward.operators.joins import lookup_join
from lakeward.workspace import materialize


def extract_item_ngrams(items: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per ``item_id`` (cast to string) and distinct word n-gram (``phrase``).

    An item shorter than ``ngram_size`` words yields a single phrase. Items with no words or a null
    id are dropped. Rows that share an id are treated as parts of the same item.
    """
    keyed_items = items.select(F.col("item_id").cast("string"), "text").filter(
        F.isnotnull("item_id")
    )
    tokenized = with_columns_evaluated_once(
        keyed_items, words=normalized_words("text")
    ).filter(F.size("words") > 0)
    starts = F.explode(
        window_starts(F.greatest(F.size("words") - ngram_size + 1, F.lit(1)))
    )
    phrase = F.slice("words", F.col("start") + 1, ngram_size).alias("phrase")
    return tokenized.withColumn("start", starts).select("item_id", phrase).distinct()


def measure_contamination(
    index: PhraseIndex, items: DataFrame, ngram_size: int = 10, slop: int = 2
) -> DataFrame:
    """Measure the overlap between each indexed document and the benchmark ``items``.

    ``n_hit`` counts how many of a document's ``n_words`` fall inside an exact n-gram match, with
    overlaps counted once. The ``items`` column holds the sorted ids of exactly matched items, and
    ``near_items`` those that match only with up to ``slop`` words inserted. A document is
    ``contaminated`` if ``n_hit`` is positive. Null or empty texts are never contaminated, nor is
    any text if there are no items.
    """
    ngrams = materialize(extract_item_ngrams(items, ngram_size), "windows")
    matches = materialize(index.search(ngrams, slop), "matches")
    item_matches = lookup_join(
        matches.drop("start").distinct(), ngrams, ["phrase"], keys_from=matches
    )
    items_by_doc = item_matches.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("items"),
        F.collect_set("item_id").alias("any_items"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    exact_items = F.col("items")
    near_items = F.array_except("any_items", "items")
    return (
        index.lengths()
        .join(items_by_doc, "doc_id", "left")
        .join(_count_matched_words(matches.filter("exact")), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce(F.sort_array(exact_items), F.array()).alias("items"),
            F.coalesce(F.sort_array(near_items), F.array()).alias("near_items"),
            (n_hit > 0).alias("contaminated"),
        )
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_word_count = F.greatest(
        F.col("stop") - F.greatest("start", prev_max_stop), F.lit(0)
    )
    return (
        matches.selectExpr("doc_id", "start", "start + size(phrase) as stop")
        .withColumn("fresh", new_word_count)
        .groupBy("doc_id")
        .agg(F.sum("fresh").alias("n_hit"))
    )

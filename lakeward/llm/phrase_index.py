"""A positional inverted index with phrase search, implemented in pure Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.frames import NarrowTable, deduplicate_by_key, keep_documents
from lakeward.llm.words import normalized_words
from lakeward.operators.columns import with_columns_evaluated_once
from lakeward.operators.joins import lookup_join
from lakeward.sources.files import store_parquet
from lakeward.workspace import materialize

# Sentinel indexed after each document's last word to record its length. Real words are never empty.
_END_MARKER = ""
# Posting lists are intersected in buckets of this many positions, or more for a large slop.
_SPAN_WORDS = 32
_POSTINGS_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 * 2**20)}


@dataclass(frozen=True)
class PhraseIndex:
    """An index whose ``postings`` hold each word's hashed ``term``, ``doc_id`` and ``position``.

    The index is partitioned by document: each file holds one input split's postings. Building it
    needs no shuffle, and the posting list of a very common word is spread across all files.
    """

    texts: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str, sort: bool = True) -> "PhraseIndex":
        """Index the ``normalized_words`` of each full ``text`` into the new directory ``path``.

        With ``sort``, each file's postings are sorted by term, which makes it smaller and faster to
        read at the cost of executor memory. Null text has no words. See ``deduplicate_by_key`` for
        how null ids, duplicate ids and extra columns are handled.
        """
        texts = deduplicate_by_key(docs, "doc_id", "text")
        words = F.posexplode_outer(
            F.concat(normalized_words("text"), F.array(F.lit(_END_MARKER)))
        )
        postings = texts.select("doc_id", words.alias("position", "word")).select(
            F.xxhash64("word").alias("term"), "doc_id", "position"
        )
        output = postings.sortWithinPartitions("term") if sort else postings
        return cls(texts, store_parquet(output, path, **_POSTINGS_WRITE_OPTIONS))

    def lengths(self) -> DataFrame:
        """Return the word count ``n_words`` for each ``doc_id``."""
        end_markers = self.postings.filter(
            F.col("term") == F.xxhash64(F.lit(_END_MARKER))
        )
        return end_markers.select(
            "doc_id", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find each ``doc_id`` and ``start`` where a ``phrase`` (a non-empty word array) occurs.

        The words must appear in order, with at most ``slop`` intervening words in total; ``exact``
        is true if there are none. Candidates come from intersecting the posting lists of each
        phrase's two rarest terms, shifted by their offsets in the phrase. Only those candidates are
        verified against the text, so the long posting lists of common words are never shuffled and
        hash collisions are harmless.
        """
        queries = (
            phrases.select("phrase")
            .distinct()
            .withColumn("phrase_id", F.xxhash64("phrase"))
        )
        queries = materialize(queries, "phrases")
        candidates = materialize(
            self._intersect(self._terms_by_rarity(queries), slop), "places"
        )
        texts = keep_documents(self.texts, candidates).repartition("doc_id")
        words = texts.select("doc_id", normalized_words("text").alias("words"))
        passage = F.slice("words", F.col("start") + 1, F.size("phrase") + slop).alias(
            "passage"
        )
        passages = lookup_join(candidates, queries, ["phrase_id"]).join(words, "doc_id")
        passages = with_columns_evaluated_once(
            passages.select("doc_id", "phrase", "start", passage),
            holds=_passage_matches_phrase(),
        )
        is_exact = F.slice("passage", 1, F.size("phrase")) == F.col("phrase")
        return passages.filter("holds").select(
            "doc_id", "phrase", "start", is_exact.alias("exact")
        )

    def _terms_by_rarity(self, phrases: DataFrame) -> DataFrame:
        terms = phrases.select("*", F.posexplode("phrase").alias("offset", "word"))
        terms = terms.withColumn("term", F.xxhash64("word"))
        query_terms = NarrowTable(terms.select("term").distinct(), "terms")
        term_counts = (
            query_terms.join_to(self.postings, ["term"], "left_semi")
            .groupBy("term")
            .count()
        )
        frequencies = NarrowTable(term_counts, "term-frequencies")
        rarity_rank = F.row_number().over(
            Window.partitionBy("phrase").orderBy("count", "offset")
        )
        ranked = frequencies.join_to(terms, ["term"], "left").select(
            "phrase_id",
            "term",
            "offset",
            F.size("phrase").alias("size"),
            rarity_rank.alias("rarity"),
        )
        return materialize(ranked.filter("rarity <= 2"), "rare-terms")

    def _intersect(self, terms: DataFrame, slop: int) -> DataFrame:
        rarest = self._implied_starts(terms.filter("rarity = 1"))
        second_rarest = self._implied_starts(terms.filter("rarity = least(size, 2)"))
        bucket_width = max(_SPAN_WORDS, 2 * slop)
        start = F.col("start")
        buckets = F.sequence(
            F.floor((start - slop) / bucket_width),
            F.floor((start + slop) / bucket_width),
        )
        rarest = rarest.withColumn("stretch", F.explode(buckets)).alias("a")
        second_rarest = second_rarest.withColumn(
            "stretch", F.floor(start / bucket_width)
        ).alias("b")
        key_conditions = [
            F.expr(f"a.{key} = b.{key}") for key in ("doc_id", "phrase_id", "stretch")
        ]
        matched = rarest.join(
            second_rarest,
            [*key_conditions, F.expr(f"abs(a.start - b.start) <= {slop}")],
            "left_semi",
        )
        # Words inserted before the rarest term shift its implied start to the right.
        starts = F.explode(F.sequence(start - slop, start)).alias("start")
        return (
            matched.select("doc_id", "phrase_id", starts).filter(start >= 0).distinct()
        )

    def _implied_starts(self, terms: DataFrame) -> DataFrame:
        probes = NarrowTable(terms.select("term", "phrase_id", "offset"), "probes")
        hits = probes.join_to(self.postings, ["term"])
        return hits.selectExpr("doc_id", "phrase_id", "position - offset as start")


def _passage_matches_phrase() -> Column:
    """Check that ``phrase`` is a subsequence of ``passage`` and both start with the same word."""
    num_matched = F.aggregate(
        "passage",
        F.lit(0),
        lambda acc, word: acc + F.when(word == F.get("phrase", acc), 1).otherwise(0),
    )
    return F.equal_null(F.get("passage", 0), F.get("phrase", 0)) & (
        num_matched == F.size("phrase")
    )

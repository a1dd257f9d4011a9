"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) stored as a Spark table.

The model is byte-level, so it needs no vocabulary or word boundaries and works for any script.
Each n-gram is packed into one integer with its oldest byte least significant: the low bytes are
its context, and a right shift gives the next lower-order n-gram.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import array_sum
from lakeward.workspace import materialize, materialize_measured

VOCAB_SIZE = 256
MAX_ORDER = 7

# Fallback discounts for counts of 1, 2 and 3+, used when the data is too sparse to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Up to this order the model has at most 257 contexts, regardless of the training data.
_BROADCAST_ORDER = 2


@dataclass(frozen=True)
class KneserNey:
    """A trained model with one ``contexts`` row per order ``n`` and observed ``context``.

    ``shares`` maps each next byte to its discounted probability in that context, and ``backoff``
    is the probability mass that discounting reserves for the next lower order.
    """

    order: int
    contexts: DataFrame

    @classmethod
    def from_counts(cls, ngram_counts: DataFrame, order: int) -> "KneserNey":
        """Estimate the model from the ``count`` of each distinct ``gram`` of the highest order."""
        count_exprs = {
            f"seen_{n}_{frequency}": F.count_if(
                F.expr(f"n = {n} and count = {frequency}")
            )
            for n in range(1, order + 1)
            for frequency in range(1, 5)
        }
        counts, metrics = materialize_measured(
            _count_all_orders(ngram_counts, order), "gram-counts", **count_exprs
        )
        discounts_by_order = [
            estimate_discounts(
                *(metrics[f"seen_{n}_{frequency}"] for frequency in range(1, 5))
            )
            for n in range(1, order + 1)
        ]
        return cls(
            order,
            materialize(_build_context_table(counts, discounts_by_order), "contexts"),
        )

    def with_probability(self, ngrams: DataFrame) -> DataFrame:
        """Add the conditional ``probability`` of each ``gram``'s last byte, with one join per order."""
        scored = ngrams.withColumn("probability", F.lit(1 / VOCAB_SIZE))
        discounted_prob = F.coalesce(
            F.col("shares")[_ngram_suffix(self.order, 1)], F.lit(0.0)
        )
        interpolated = discounted_prob + F.coalesce("backoff", F.lit(1.0)) * F.col(
            "probability"
        )
        for n in range(1, self.order + 1):
            contexts = self.contexts.filter(F.col("n") == n).drop("n")
            scored = (
                scored.withColumn(
                    "context", _ngram_suffix(self.order, n) % VOCAB_SIZE ** (n - 1)
                )
                .join(
                    F.broadcast(contexts) if n <= _BROADCAST_ORDER else contexts,
                    "context",
                    "left",
                )
                .select(*ngrams.columns, interpolated.alias("probability"))
            )
        return scored


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate one order's three discounts from the number of n-grams seen 1, 2, 3 and 4 times."""
    if not (n1 and n2 and n3 and n4):
        return _DEFAULT_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * y * n2 / n1,
        2 - 3 * y * n3 / n2,
        3 - 4 * y * n4 / n3,
    )
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _ngram_suffix(order: int, n: int) -> Column:
    return F.shiftright("gram", 8 * (order - n))


def _count_all_orders(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for the lower orders.

    An n-gram's continuation count is the number of distinct bytes that precede it.
    """
    highest_order = ngram_counts.select(F.lit(order).alias("n"), "gram", "count")
    suffixes = ngram_counts.select(
        F.explode(F.sequence(F.lit(2), F.lit(order))).alias("n"), "gram"
    )
    suffixes = suffixes.selectExpr(
        "n", f"shiftright(gram, 8 * ({order} - n)) as gram"
    ).distinct()
    continuations = suffixes.selectExpr("n - 1 as n", "shiftright(gram, 8) as gram")
    return highest_order.union(continuations.groupBy("n", "gram").count())


def _build_context_table(
    counts: DataFrame, discounts_by_order: list[tuple[float, float, float]]
) -> DataFrame:
    discount_table = F.lit([list(discounts) for discounts in discounts_by_order])
    next_bytes = counts.select(
        "n",
        F.expr("gram % shiftleft(1L, 8 * (n - 1))").alias("context"),
        F.struct(
            F.expr("shiftright(gram, 8 * (n - 1))").alias("byte"),
            "count",
            discount_table[F.col("n") - 1][
                F.least("count", F.lit(3)).cast("int") - 1
            ].alias("discount"),
        ).alias("follower"),
    )
    grouped = next_bytes.groupBy("n", "context").agg(
        F.sort_array(F.collect_list("follower")).alias("followers"),
        F.sum("follower.count").alias("total"),
    )
    total = F.col("total")
    discounted_probs = F.transform(
        "followers", lambda entry: (entry["count"] - entry["discount"]) / total
    )
    return grouped.select(
        "n",
        "context",
        F.map_from_arrays("followers.byte", discounted_probs).alias("shares"),
        (array_sum(F.col("followers.discount")) / total).alias("backoff"),
    )

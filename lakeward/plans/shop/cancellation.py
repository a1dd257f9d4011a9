"""Logistic regression model that predicts the probability of an order being cancelled."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.dates import start_of_day
from lakeward.functions.expressions import sum_or_zero
from lakeward.functions.money import is_finite
from lakeward.operators.joins import lookup_join
from lakeward.operators.stacking import create_local_dataframe
from lakeward.plans.shop.tables import Shop, is_cancelled
from lakeward.workspace import materialize, materialize_measured

_FEATURES = ["log_amount", "country", "category", "account_age"]
_UNKNOWN = "unknown"
# Amounts are log-scaled relative to a typical amount, then rounded to this step size.
_USUAL_AMOUNT, _AMOUNT_STEP = 500.0, 0.25
# Account age is capped at this many months, at which point an account is considered established.
_ESTABLISHED_MONTHS = 6
# Feature hashing keeps the model size fixed regardless of country and category cardinality.
_HASHED_FEATURES = 4096
# L2 penalty times the order count: regularization stabilizes small samples and fades on large ones.
_PRIOR_STRENGTH = 30.0
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class ModelQuality:
    """Evaluation metrics for labelled orders. Undefined metrics are None.

    ROC AUC is estimated from a histogram, treating scores in the same bin as ties.
    """

    labelled_orders: int
    estimated_area_under_roc: float | None
    mean_probability: float | None
    cancelled_share: float | None


def build_order_features(shop: Shop) -> DataFrame:
    """Return one row per order with its features and ``cancelled`` label."""
    orders = shop.orders.withColumn("cancelled", is_cancelled())
    customers = shop.customers.select("customer_id", "country", "created_at")
    products = shop.products.select("product_id", "category")
    joined = lookup_join(orders, customers, ["customer_id"], "left")
    joined = lookup_join(joined, products, ["product_id"], "left", keys_from=orders)
    return joined.select("order_id", "cancelled", *_feature_columns())


def train(features: DataFrame, model_path: str) -> None:
    """Train on the labelled rows from ``build_order_features`` and save the model to a new folder.

    Orders with the same features and label are aggregated into one weighted row, so the orders are
    scanned once and the cost of each training iteration is independent of the history length.
    """
    label = F.col("cancelled").cast("double").alias("label")
    observed = (
        features.filter(F.isnotnull("cancelled")).groupBy(*_FEATURES, label).count()
    )
    # Add one placeholder example per class so the model can be fitted even without labelled data.
    placeholders = [
        (0.0, _UNKNOWN, _UNKNOWN, _UNKNOWN, outcome, 1) for outcome in (0.0, 1.0)
    ]
    examples = observed.union(
        create_local_dataframe(
            features.sparkSession, placeholders, observed.schema.toDDL()
        )
    )
    training_data, metrics = materialize_measured(
        examples, "examples", orders=F.sum("count")
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / metrics["orders"],
        maxIter=30,
        tol=1e-4,
    )
    Pipeline(stages=[hasher, regression]).fit(training_data).save(model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Predict each order's ``cancel_probability`` with the saved model, keeping its true label."""
    scored = PipelineModel.load(model_path).transform(features)
    probability = vector_to_array("probability")[1].alias("cancel_probability")
    return scored.select("order_id", probability, "cancelled")


def train_and_score(shop: Shop, cutoff: date, model_path: str) -> DataFrame:
    """Train on orders placed before ``cutoff`` and score those placed on or after it."""
    before_cutoff = F.col("order_date") < start_of_day(cutoff)
    train_split, test_split = (
        shop._replace(orders=shop.orders.filter(c))
        for c in (before_cutoff, ~before_cutoff)
    )
    train(build_order_features(train_split), model_path)
    return materialize(score(build_order_features(test_split), model_path), "scores")


def evaluate(scored: DataFrame) -> ModelQuality:
    """Compute ROC AUC and calibration metrics for ``score`` output using a fixed-size histogram."""
    probability, cancelled, not_cancelled = map(
        F.col, ("cancel_probability", "cancelled", "others")
    )
    bins = (
        scored.filter(cancelled.isNotNull())
        .groupBy(F.floor(probability * _SCORE_BINS).alias("bin"))
        .agg(
            F.count_if(cancelled).alias("cancelled"),
            F.count_if(~cancelled).alias("others"),
            F.sum(probability).alias("expected"),
        )
    )
    negatives_below = (
        F.sum(not_cancelled).over(Window.orderBy("bin")) - not_cancelled / 2
    )
    order_count = sum_or_zero(cancelled + not_cancelled)
    summary = bins.withColumn("wins", cancelled * negatives_below).agg(
        order_count,
        F.try_divide(
            F.sum("wins"), F.sum(cancelled).cast("double") * F.sum(not_cancelled)
        ),
        F.try_divide(F.sum("expected"), order_count),
        F.try_divide(F.sum(cancelled), order_count),
    )
    return ModelQuality(*summary.first())


def _feature_columns() -> list[Column]:
    """Return the non-null feature expressions. Status is excluded to avoid label leakage."""
    amount = F.abs(F.coalesce("total_amount", F.col("quantity") * F.col("unit_price")))
    amount_bin = F.when(
        is_finite(amount), F.rint(F.ln((1 + amount) / _USUAL_AMOUNT) / _AMOUNT_STEP)
    )
    months = F.floor(F.datediff("order_date", "created_at") / 30)
    account_age = F.when(months >= 0, F.least(months, F.lit(_ESTABLISHED_MONTHS))).cast(
        "string"
    )
    return [
        (F.zeroifnull(amount_bin) * _AMOUNT_STEP).alias("log_amount"),
        F.coalesce("country", F.lit(_UNKNOWN)).alias("country"),
        F.coalesce("category", F.lit(_UNKNOWN)).alias("category"),
        F.coalesce(account_age, F.lit(_UNKNOWN)).alias("account_age"),
    ]

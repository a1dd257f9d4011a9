"""Row-level change detection between two versions of a merged table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.operators.joins import skew_aware_join


def diff_rows(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each row of ``before_df`` and each new key in ``after_df`` with its ``change_type``.

    The type is 'insert', 'update', 'delete' or 'same'; the ``old`` and ``new`` structs hold the
    non-key columns. Keys need not be unique. A merge sets all rows with a key to the same values,
    so if they still differ afterwards, none of them was updated.
    """
    values = F.struct(*(name for name in before_df.columns if name not in keys))
    join_keys = {name: f"_after_{name}" for name in keys}
    new_df = after_df.groupBy(*keys).agg(
        F.min(values).alias("new"), (F.min(values) == F.max(values)).alias("alike")
    )
    old_df = before_df.select(*keys, values.alias("old"))
    joined_df = skew_aware_join(
        old_df, new_df.withColumnsRenamed(join_keys), join_keys, "full"
    )

    old = F.col("old")
    new = F.col("new")
    all_equal = F.col("alike")
    change_type = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(all_equal & (old != new), "update")
        .otherwise("same")
    )
    return joined_df.select(
        *(
            F.coalesce(name, after_name).alias(name)
            for name, after_name in join_keys.items()
        ),
        change_type.alias("change_type"),
        old,
        F.when(~all_equal & old.isNotNull(), old).otherwise(new).alias("new"),
    )


def count_changes(
    changes_df: DataFrame, group_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Count updated rows and distinct inserted and deleted keys per group of ``diff_rows``."""
    change_type = F.col("change_type")
    return changes_df.groupBy(*group_cols).agg(
        F.count_if(change_type == "update").alias("updates"),
        F.count_if(change_type == "insert").alias("new_pairs"),
        F.count_distinct(F.when(change_type == "delete", F.struct(*keys))).alias(
            "lost_pairs"
        ),
    )

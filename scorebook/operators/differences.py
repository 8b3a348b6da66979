"""Diff two versions of a table that may contain null or duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.aggregates import sum_or_zero
from scorebook.operators.frames import union_all


def find_changed_keys(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key whose rows differ between the two versions, including differences in duplicate counts.

    Identical rows cancel out in an aggregation, which avoids the many-to-many fan-out of joining on duplicate keys.
    A column missing from one version is treated as null in that version.

    Returns:
        The key columns; ``change``, which is 'added' or 'removed' if the key only gained or only lost rows, and
        'changed' otherwise; ``rows_removed``; ``rows_added``; and, for changed keys, ``changed_columns``, a
        comma-separated list of the columns whose values vary across the removed and added rows.
    """
    signed = union_all(
        [before.withColumn("_sign", F.lit(-1)), after.withColumn("_sign", F.lit(1))]
    )
    value_cols = [name for name in signed.columns if name not in (*keys, "_sign")]
    unmatched = (
        signed.groupBy(*keys, *value_cols)
        .agg(F.sum("_sign").alias("_net"))
        .where("_net != 0")
    )
    changes_per_key = unmatched.groupBy(*keys).agg(
        sum_or_zero("greatest(-_net, 0)", "rows_removed"),
        sum_or_zero("greatest(_net, 0)", "rows_added"),
        F.concat_ws(
            ",", *(F.when(_has_multiple_values(name), name) for name in value_cols)
        ).alias("varying"),
    )
    return changes_per_key.selectExpr(
        *keys,
        "CASE WHEN rows_removed = 0 THEN 'added' WHEN rows_added = 0 THEN 'removed' ELSE 'changed' END AS change",
        "rows_removed",
        "rows_added",
        "if(change = 'changed', varying, NULL) AS changed_columns",
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has more than one distinct value in a column, counting null as a value."""
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )

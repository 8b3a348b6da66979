"""Skew-aware joins for data in which one key holds a large share of the rows.

A side is broadcast only if its estimated size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise, hot keys
are salted: their rows are distributed over many tasks, and matching rows from the other side are replicated to each.
The salt is a hash of a row's content and position, so it distributes both keys confined to a single partition and
identical rows, and it is deterministic across task retries.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scorebook.operators.frames import materialize
from scorebook.operators.sizes import (
    fits_broadcast,
    ensure_size_estimate,
    has_small_input,
    row_position,
)
from scorebook.session import shuffle_partitions

logger = logging.getLogger(__name__)

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
# A key is hot if it holds at least 1 / MAX_HOT_KEYS of the rows. Milder skew is left to adaptive query execution.
MAX_HOT_KEYS = 200

# Shards are hash-partitioned across tasks. With only as many shards as tasks, about a third of the tasks would be empty.
SHARDS_PER_TASK = 4

_SALT = "_salt"
_MATCHED = "_matched"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Detect hot keys from a sample of the rows. Sampling affects only partitioning, never results."""
    if has_small_input(df):
        return []
    key_counts = (
        df.select(F.struct(*keys).alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .agg(F.count("*").alias("sampled"))
        .orderBy(F.desc("sampled"))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    sample_size = max((row.sampled for row in key_counts), default=0)
    threshold = max(MIN_SAMPLED_ROWS, sample_size / MAX_HOT_KEYS)
    return [
        row.key
        for row in key_counts
        if row.key is not None and row.sampled >= threshold
    ]


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    uneven: Literal["left", "right", "both"] = "left",
    left_keys_from: DataFrame | None = None,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, broadcasting ``right`` if it is small and salting hot keys otherwise.

    ``uneven`` names the side that may be skewed. Only that side is sampled. If ``left`` is expensive to compute, pass
    an upstream DataFrame with the same keys as ``left_keys_from`` to sample instead.
    """
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys), how)
    hot_left = find_hot_keys(left_keys_from or left, keys) if uneven != "right" else []
    hot_right = (
        find_hot_keys(right.dropna(subset=list(keys)), keys) if uneven != "left" else []
    )
    return salted_join(left, right, keys, how, hot_left=hot_left, hot_right=hot_right)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    hot_left: Sequence[Row] = (),
    hot_right: Sequence[Row] = (),
) -> DataFrame:
    """Join ``left`` and ``right``, salting the given hot keys. Every key in ``hot_right`` must exist in ``right``."""
    hot_right = [key for key in hot_right if key not in hot_left]
    if not hot_left and not hot_right:
        return left.join(right, list(keys), how)
    logger.info(
        "Salting %d hot values of %s", len(hot_left) + len(hot_right), ", ".join(keys)
    )
    joined = _with_salt(left, keys, spread=hot_left, copied=hot_right).join(
        _with_salt(right, keys, spread=hot_right, copied=hot_left).withColumn(
            _MATCHED, F.lit(True)
        ),
        [*keys, _SALT],
        how,
    )
    if hot_right:
        # A replicated left row may match only some salts. Drop the other replicas so they don't appear as unmatched.
        joined = joined.where(
            F.col(_MATCHED).isNotNull() | ~_key_is_in(joined, keys, hot_right)
        )
    return joined.drop(_SALT, _MATCHED)


def prepare_repeated_join(
    df: DataFrame, key: str, like: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins the materialized ``df`` to a small DataFrame, for use in iterative jobs.

    ``like`` is a materialized DataFrame at least as large as any passed to that function. The size check and hot key
    detection run only once.
    """
    if fits_broadcast(like):
        return lambda right: df.join(F.broadcast(right), key)
    return partial(salted_join, df, keys=[key], hot_left=find_hot_keys(df, [key]))


def sharded_cross_join(left: DataFrame, right: DataFrame, spread_by: str) -> DataFrame:
    """Cross join ``left`` with the smaller ``right``, keeping left rows with null columns if ``right`` is empty.

    This is an equi-join on a shard number. If ``right`` is small enough, there is one shard and it is broadcast.
    Otherwise ``left`` is sharded by ``spread_by`` and input partition, and ``right`` is replicated to each shard.
    """
    right = ensure_size_estimate(right)
    can_broadcast = fits_broadcast(right)
    num_shards = (
        1 if can_broadcast else SHARDS_PER_TASK * shuffle_partitions(left.sparkSession)
    )
    replicated = right.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    shard_hash = F.hash(spread_by).cast("bigint") + (
        0 if can_broadcast else F.spark_partition_id()
    )
    sharded = left.withColumn(_SALT, F.pmod(shard_hash, num_shards))
    return sharded.join(
        F.broadcast(replicated) if can_broadcast else replicated, _SALT, "left"
    ).drop(_SALT)


def find_unmatched_keys(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Materialize and return the distinct non-null keys of ``df`` that are missing from ``reference_df``."""
    return materialize(
        df.select(key)
        .dropna()
        .distinct()
        .join(reference_df.select(key).distinct(), key, "left_anti")
    )


def flag_unmatched_keys(
    df: DataFrame,
    reference_df: DataFrame,
    key: str,
    flag_col: str,
    unmatched_keys: DataFrame | None = None,
) -> DataFrame:
    """Add the boolean column ``flag_col``, which is true for rows with a non-null key missing from ``reference_df``.

    If the reference table is too large to broadcast, only keys are shuffled to find the unmatched ones. There are
    usually few, so full rows need no shuffle. Pass ``unmatched_keys`` to reuse a result of ``find_unmatched_keys``.
    """
    reference_keys = reference_df.select(key).distinct()
    if (
        unmatched_keys is None or not fits_broadcast(unmatched_keys)
    ) and fits_broadcast(reference_keys):
        flagged = df.join(
            F.broadcast(reference_keys.withColumn(flag_col, F.lit(False))), key, "left"
        )
        return flagged.select(
            *df.columns, F.coalesce(flag_col, F.col(key).isNotNull()).alias(flag_col)
        )
    unmatched_keys = unmatched_keys or find_unmatched_keys(df, reference_df, key)
    flagged = balanced_join(
        df, unmatched_keys.withColumn(flag_col, F.lit(True)), [key], "left"
    )
    return flagged.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))


def _with_salt(
    df: DataFrame, keys: Sequence[str], spread: Sequence[Row], copied: Sequence[Row]
) -> DataFrame:
    num_salts = SHARDS_PER_TASK * shuffle_partitions(df.sparkSession)
    salt = F.lit(0)
    if spread:
        salt = F.when(
            _key_is_in(df, keys, spread), F.pmod(_row_hash(df), num_salts)
        ).otherwise(0)
    salted = df.withColumn(_SALT, salt)
    if not copied:
        return salted
    all_salts = F.sequence(F.lit(0), F.lit(num_salts - 1))
    return salted.withColumn(
        _SALT,
        F.explode(
            F.when(_key_is_in(df, keys, copied), all_salts).otherwise(F.array(_SALT))
        ),
    )


def _row_hash(df: DataFrame) -> Column:
    hashable_cols = (
        df[index] for index, (_, dtype) in enumerate(df.dtypes) if "map<" not in dtype
    )
    return F.hash(*hashable_cols, row_position(df))


def _key_is_in(df: DataFrame, keys: Sequence[str], values: Sequence[Row]) -> Column:
    schema = df.schema
    literals = [
        F.struct(
            *(F.lit(row[key]).cast(schema[key].dataType).alias(key) for key in keys)
        )
        for row in values
    ]
    return F.struct(*keys).isin(literals)

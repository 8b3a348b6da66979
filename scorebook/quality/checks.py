"""The five data test types, and functions to find the rows that fail them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.frames import materialize, union_all
from scorebook.operators.joins import flag_unmatched_keys, find_unmatched_keys
from scorebook.sinks.warehouse import DESTINATION

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
EXPRESSION = "expression"


@dataclass(frozen=True)
class DataTest:
    """A data test on one column of a model. Nulls fail ``not_null`` and pass every other test type.

    Attributes:
        accepted: The allowed values, for ``accepted_values``.
        parent: The referenced model, whose column of the same name must contain every value, for ``relationships``.
        expression: A SQL condition that no row may violate, for ``expression``. ``column`` then holds the rule name.
    """

    model: str
    kind: str
    column: str
    accepted: tuple = ()
    parent: str | None = None
    expression: str | None = None

    @property
    def name(self) -> str:
        """The test name, also used for the audit table that stores its failures."""
        return f"{self.kind}_{self.model}_{self.column}"

    @property
    def looks_up_players(self) -> bool:
        """Whether this is a relationship test on ``player_id``, which can be evaluated from per-player row counts."""
        return self.kind == RELATIONSHIPS and self.column == "player_id"

    def is_unaccepted(self) -> Column:
        """Return a condition that is true for values outside the accepted list, and null for null values."""
        return ~F.col(self.column).isin(*self.accepted)

    def is_broken(self) -> Column:
        """Return the failure condition of a row-level test."""
        if self.kind == ACCEPTED_VALUES:
            return self.is_unaccepted()
        if self.kind == NOT_NULL:
            return F.col(self.column).isNull()
        if self.kind == EXPRESSION:
            return ~F.expr(self.expression)
        raise ValueError(f"Unknown kind of test: {self.kind!r}")


@dataclass(frozen=True)
class ScreeningResult:
    """The result of one pass over a model: rows that fail a test other than ``unique``, and per-player row counts.

    The player relationship test uses the counts, so ``failing_rows`` omits rows that only have an unknown player.
    """

    failing_rows: DataFrame
    rows_per_player: DataFrame


def screen_model(
    df: DataFrame, tests: Sequence[DataTest], parents: Mapping[str, DataFrame]
) -> ScreeningResult:
    """Evaluate an expensive model with a ``player_id`` once, materializing only its failing rows and row counts."""
    flagged_df = df
    failure_conditions = [F.lit(False)]
    for test in tests:
        if test.kind == UNIQUE or test.looks_up_players:
            continue
        if test.kind == RELATIONSHIPS:
            parent_keys = (
                parents[test.parent]
                .select(test.column, F.lit(True).alias(test.name))
                .distinct()
            )
            # The rebalance hint gives the join its own shuffles, which lets Spark split skewed partitions.
            flagged_df = flagged_df.join(
                parent_keys.hint("rebalance"), test.column, "left"
            )
            failure_conditions.append(
                F.col(test.column).isNotNull() & F.col(test.name).isNull()
            )
        else:
            failure_conditions.append(test.is_broken())
    failure = F.when(
        reduce(or_, failure_conditions), F.struct(*df.columns, F.spark_partition_id())
    ).alias("failure")
    counts = materialize(
        flagged_df.groupBy("player_id", failure).agg(F.count("*").alias("row_count"))
    )
    failures_df = counts.dropna(subset="failure").select(
        "failure.*", F.explode(F.sequence(F.lit(1), "row_count"))
    )
    return ScreeningResult(
        failures_df.select(*df.columns), counts.select("player_id", "row_count")
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """The non-null values that occur more than once, with their ``n_records``."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
    )
    return counts.where(F.col("n_records") > 1)


def route_failures(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per failure condition it matches, with the condition's name in the DESTINATION column."""
    destinations = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    return df.where(reduce(or_, failure_conditions.values())).withColumn(
        DESTINATION, F.explode(destinations)
    )


def find_failures(
    df: DataFrame,
    tests: Sequence[DataTest],
    parents: Mapping[str, DataFrame],
    screening: ScreeningResult | None = None,
    unknown_players: DataFrame | None = None,
) -> DataFrame:
    """Return a model's test failures, with the test name in the DESTINATION column.

    A uniqueness test yields each duplicated value once, with ``n_records``. All other tests share one pass over the
    model, or over the failing rows in ``screening``, and yield full rows. A screened model is recomputed only if it
    has unknown players. Pass ``unknown_players`` if they have already been computed.
    """
    player_test = next((test for test in tests if test.looks_up_players), None)
    if screening and player_test:
        parent_df = parents[player_test.parent]
        unknown_players = unknown_players or find_unmatched_keys(
            screening.rows_per_player, parent_df, player_test.column
        )
        if not unknown_players.isEmpty():
            screening = None
    flagged_df = screening.failing_rows if screening else df
    failure_conditions = {}
    failure_dfs = []
    for test in tests:
        if test.kind == UNIQUE:
            failure_dfs.append(
                find_duplicate_values(df, test.column).withColumn(
                    DESTINATION, F.lit(test.name)
                )
            )
        elif test.kind == RELATIONSHIPS:
            unmatched_keys = unknown_players if test is player_test else None
            flagged_df = flag_unmatched_keys(
                flagged_df, parents[test.parent], test.column, test.name, unmatched_keys
            )
            failure_conditions[test.name] = F.col(test.name)
        else:
            failure_conditions[test.name] = test.is_broken()
    if failure_conditions:
        failure_dfs.insert(
            0,
            route_failures(flagged_df, failure_conditions).select(
                *df.columns, DESTINATION
            ),
        )
    return union_all(failure_dfs)

"""Maintain team payrolls incrementally from the contract change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.aggregates import sum_or_zero
from scorebook.incremental.contracts import (
    CHANGE_COLUMNS,
    CONTRACT_KEY,
    deciding_changes,
)
from scorebook.incremental.loads import IngestionLog, SourceChangedError
from scorebook.operators.frames import materialize, union_all
from scorebook.operators.joins import balanced_join
from scorebook.sinks.batch_tables import BucketTable, SeasonTable
from scorebook.sinks.warehouse import INTERMEDIATE, MART, Warehouse
from scorebook.sources.tables import read_source
from scorebook.streaming.feed import (
    BUCKETS_PER_SEASON,
    CATCH_UP,
    TriggerConfig,
    StreamJob,
)

_TEAM_SEASON = ["team_id", "year"]
_SALARY_KEY = [*_TEAM_SEASON, "salary"]
_SALARY_COUNTS_SCHEMA = "team_id string, year int, salary bigint, contracts bigint"
_PAYROLL_SCHEMA = (
    "team_id string, year int, contracts bigint, total_salary bigint, max_salary bigint"
)


class TeamPayroll:
    """The ``team_payroll`` mart table. A contract's latest change replaces all of its rows in the initial snapshot.

    A team's maximum salary cannot be updated from a delta, so contract counts are also stored by team and salary.
    Each batch reads only the affected players' buckets, updates the counts in the buckets of their old and new teams,
    and re-aggregates only those teams.
    """

    def __init__(self, warehouse: Warehouse, buckets: int = BUCKETS_PER_SEASON):
        def create_state_table(name: str, schema: str, bucket_key: str) -> BucketTable:
            return BucketTable(
                warehouse,
                INTERMEDIATE,
                name,
                schema,
                bucket_key,
                buckets,
                in_catalog=False,
            )

        self._opening = create_state_table(
            "opening_by_player",
            f"player_id string, {_SALARY_COUNTS_SCHEMA}",
            "player_id",
        )
        self._decided = create_state_table(
            "changes_by_player", CHANGE_COLUMNS, "player_id"
        )
        self._pay = create_state_table(
            "salaries_by_team", _SALARY_COUNTS_SCHEMA, "team_id"
        )
        self.table = SeasonTable(warehouse, MART, "team_payroll", _PAYROLL_SCHEMA)

    def open(self, salaries_df: DataFrame) -> None:
        """Initialize the payroll from a salary snapshot, unless it is already initialized."""
        if self.table.applied:
            return
        self._opening.replace(
            0,
            salaries_df.groupBy("player_id", *_SALARY_KEY).agg(
                F.count("*").alias("contracts")
            ),
        )
        self._pay.replace(0, _count_contracts_by_salary(self._opening.read()))
        self.table.replace(0, _aggregate_team_payroll(self._pay.read()))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of changes. The changes are committed last, so a replayed batch computes the same deltas."""
        if batch_id in self._decided.applied:
            return
        changes_df = materialize(deciding_changes(batch_df))
        deltas_df = materialize(self._differences(changes_df))
        self._pay.merge(batch_id + 1, deltas_df, _count_contracts_by_salary)

        affected_keys_df = deltas_df.select(
            F.struct(*_TEAM_SEASON).alias("team_season")
        ).distinct()
        is_affected = F.struct(*_TEAM_SEASON) == F.col("team_season")
        seasons = self.table.partitions_of(deltas_df)
        unchanged_df = self.table.read(seasons).join(
            affected_keys_df, is_affected, "left_anti"
        )
        salary_counts_df = self._pay.read(self._pay.partitions_of(deltas_df)).join(
            affected_keys_df, is_affected, "left_semi"
        )
        self.table.replace(
            batch_id + 1,
            unchanged_df.unionByName(_aggregate_team_payroll(salary_counts_df)).hint(
                "rebalance", "year"
            ),
            seasons,
        )
        self._decided.merge(batch_id, changes_df, deciding_changes)

    def _differences(self, changes_df: DataFrame) -> DataFrame:
        """Return the net change in contract count by team, year and salary."""
        buckets = self._decided.partitions_of(changes_df)
        keys_df = changes_df.select(*CONTRACT_KEY)
        previous_df = self._decided.read(buckets).join(
            keys_df, CONTRACT_KEY, "left_semi"
        )
        first_change_keys_df = keys_df.join(previous_df, CONTRACT_KEY, "left_anti")
        snapshot_df = balanced_join(
            self._opening.read(self._opening.partitions_of(changes_df)),
            first_change_keys_df,
            CONTRACT_KEY,
        )
        latest_df = deciding_changes(previous_df.unionByName(changes_df))
        delta_dfs = [
            snapshot_df.withColumn("contracts", -F.col("contracts")),
            previous_df.where("NOT is_deleted").withColumn("contracts", F.lit(-1)),
            latest_df.where("NOT is_deleted").withColumn("contracts", F.lit(1)),
        ]
        return _count_contracts_by_salary(
            union_all(df.select(*_SALARY_KEY, "contracts") for df in delta_dfs)
        )


def stream_team_payroll(
    spark: SparkSession,
    source_dir: str,
    *,
    target: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    buckets: int = BUCKETS_PER_SEASON,
) -> DataFrame:
    """Stream ``salary_changes`` and return the contract count, total salary and maximum salary per team and year.

    ``raw_salaries`` is loaded once, when the target is empty. A later run fails if that table has changed.
    """
    job = StreamJob(Warehouse(spark, target), "team_payroll", pace)
    snapshot_log = IngestionLog(
        job.warehouse, "team_payroll", source_dir, "raw_salaries"
    )
    if snapshot_log.is_empty:
        snapshot_log.log_new_files()
    elif snapshot_log.has_new_files():
        raise SourceChangedError(
            "raw_salaries has grown since the payroll began. Start again with an empty target."
        )
    payroll = TeamPayroll(job.warehouse, buckets)
    payroll.open(read_source(spark, source_dir, "raw_salaries"))
    job.run(job.read(source_dir, "salary_changes"), payroll.update)
    return payroll.table.read()


def _count_contracts_by_salary(pay: DataFrame) -> DataFrame:
    return (
        pay.groupBy(*_SALARY_KEY)
        .agg(F.sum("contracts").alias("contracts"))
        .where("contracts != 0")
    )


def _aggregate_team_payroll(pay: DataFrame) -> DataFrame:
    return pay.groupBy(*_TEAM_SEASON).agg(
        F.sum("contracts").alias("contracts"),
        sum_or_zero("contracts * salary", "total_salary"),
        F.max("salary").alias("max_salary"),
    )

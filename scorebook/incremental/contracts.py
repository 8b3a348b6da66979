"""Maintain one contract per player and year from a change feed of inserts, updates and deletes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.incremental.loads import IngestionLog, even_cutoffs
from scorebook.operators.frames import greatest_per_key
from scorebook.sinks.batch_tables import AppendTable, SeasonTable
from scorebook.sinks.warehouse import AUDIT, INTERMEDIATE, MART, Warehouse
from scorebook.sources.schemas import COLUMNS, to_ddl

CONTRACT_KEY = ["player_id", "year"]
CHANGE_COLUMNS = to_ddl(COLUMNS["salary_changes"])

_HAS_NULL_KEY = "player_id IS NULL OR year IS NULL"
_OUTPUT_COLUMNS = [*CONTRACT_KEY, "salary", "team_id", "change_id"]


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each contract by event time, regardless of arrival order.

    Deletes are kept as tombstones so an older change cannot restore the contract. Raw salary rows have no
    ``changed_at`` and rank below every change. Their ties are broken by latest load, then highest salary and team id.
    """
    order_cols = [
        "changed_at",
        "change_id",
        "salary_loaded_at",
        "is_deleted",
        "salary",
        "team_id",
        "loaded_at",
    ]
    valid_df = changes.dropna(subset=CONTRACT_KEY)
    candidates_df = valid_df.withColumn(
        "salary_loaded_at", F.when(F.col("change_id").isNull(), F.col("loaded_at"))
    )
    return greatest_per_key(candidates_df, CONTRACT_KEY, order_cols).drop(
        "salary_loaded_at"
    )


def salaries_upsert(
    spark: SparkSession, source_dir: str, *, loads: int = 3, target: str | None = None
) -> DataFrame:
    """Upsert ``salary_changes`` into ``raw_salaries`` in several loads. ``change_id`` is null for unchanged keys.

    Subsequent runs ingest new files from either source. The result is also published as the mart view
    ``current_contracts``. Rows with a null key column are quarantined in the audit tables ``keyless_salaries`` and
    ``keyless_salary_changes``.
    """
    warehouse = Warehouse(spark, target)
    state_table = SeasonTable(warehouse, INTERMEDIATE, "contract_state", CHANGE_COLUMNS)
    for source, num_loads in (("raw_salaries", 1), ("salary_changes", loads)):
        quarantine = AppendTable(
            warehouse,
            AUDIT,
            f"keyless_{source.removeprefix('raw_')}",
            to_ddl(COLUMNS[source]),
        )
        ingestion_log = IngestionLog(warehouse, "contracts", source_dir, source)
        for batch in ingestion_log.pending(partial(even_cutoffs, loads=num_loads)):
            # The quarantine is written last, so it acts as the batch's commit marker. The merge is idempotent.
            if batch.number not in quarantine.applied:
                for load_df in batch.loads.values():
                    state_table.merge(
                        len(state_table.applied),
                        _to_change_records(load_df),
                        deciding_changes,
                    )
                quarantine.append(batch.number, batch.rows.where(_HAS_NULL_KEY))

    select_sql = f"SELECT {', '.join(_OUTPUT_COLUMNS)} FROM {warehouse.name(INTERMEDIATE, 'contract_state')}"
    warehouse.replace_view(
        MART, "current_contracts", f"{select_sql} WHERE NOT is_deleted"
    )
    return state_table.read().where("NOT is_deleted").select(*_OUTPUT_COLUMNS)


def _to_change_records(df: DataFrame) -> DataFrame:
    """Align salary rows with the change feed schema by adding defaults for missing columns."""
    defaults = {
        "change_id": F.lit(None),
        "changed_at": F.lit(None),
        "is_deleted": F.lit(False),
    }
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )

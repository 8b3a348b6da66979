"""DataFrame helpers shared by multiple operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.frames import materialize
from scorebook.operators.joins import balanced_join
from scorebook.session import configured

_NULL_ID_RANK = 2**63 - 1

# Shuffle files are not needed once a result is materialized, but Spark would keep them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_shared(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize a DataFrame in the shared directory and clean up its shuffle files."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, lasting)


def document_key() -> tuple[Column, Column]:
    """Return a non-null composite key: the id (nulls sort last) and a text hash to distinguish duplicate ids."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_RANK)), F.xxhash64(
        "text"
    )


def bounded_sample(df: DataFrame, hash_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by hashing ``hash_cols``. Return all rows if within the limit."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    bucket = F.pmod(F.xxhash64(*hash_cols), F.lit(row_count))
    return df.where(bucket < max_rows).orderBy(bucket, *hash_cols).limit(max_rows)


def assign_blocks(df: DataFrame, key_col: str, rows_per_block: int) -> DataFrame:
    """Split each key's rows into blocks of up to roughly ``rows_per_block`` rows, regardless of key skew.

    Adds ``blocks``, the key's block count, and ``block``, a zero-based index derived from a hash of ``node``.
    """
    block_counts_df = df.groupBy(key_col).agg(
        F.ceil(F.count("*") / rows_per_block).cast("int").alias("blocks")
    )
    joined_df = balanced_join(
        df, materialize_shared(block_counts_df.where("blocks > 1")), [key_col], "left"
    ).fillna({"blocks": 1})
    return joined_df.withColumn("block", F.pmod(F.hash("node"), "blocks"))

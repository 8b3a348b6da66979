"""Pre-filter rows by key so that only the few that need a shuffle are shuffled.

Keys are looked up in a split block Bloom filter: a broadcast table in which each key sets one bit per word of one
block. It has no false negatives and about 1% false positives. It affects only which rows are shuffled, never results.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.frames import materialize, union_all
from scorebook.operators.joins import balanced_join
from scorebook.operators.sizes import fits_broadcast, ensure_size_estimate

KEYS_PER_BLOCK = 48
# Caps the filter at 32 MB, enough for 25 million keys. Beyond that, false positives rise and more rows are shuffled.
MAX_BLOCKS = 2**19

_HASH = "_key_hash"
_BLOCK = "_block"
_LISTED = "_listed"
_BITS = {
    f"_word_{word}": f"shiftleft(1L, int(shiftright({_HASH}, {6 * word}) & 63))"
    for word in range(8)
}


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique key and possible duplicates. Null is treated as a regular value.

    Only key hashes are shuffled. Rows with the same key always end up in the same output.
    """
    hash_counts = rows.groupBy(F.xxhash64(*keys).alias(_HASH)).count()
    return _split_by_key_hash(
        rows, keys, ensure_size_estimate(hash_counts.where("count > 1").select(_HASH))
    )


def sparse_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Run a ``balanced_join`` optimized for the case where most left rows have no match.

    Rows known to be unmatched skip the shuffle, even if ``right`` is large. The join keys must have the same types on
    both sides.
    """
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise ValueError(
            f"The types of {', '.join(keys)} differ between the sides of the join."
        )
    right = ensure_size_estimate(right)
    if fits_broadcast(right):
        return balanced_join(left, right, keys, how)
    unmatched, candidates = _split_by_key_hash(
        left, keys, right.select(F.xxhash64(*keys).alias(_HASH)).distinct()
    )
    joined = balanced_join(candidates, right, keys, how)
    return joined if how == "inner" else union_all([joined, unmatched])


def _split_by_key_hash(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key hash is definitely not in the distinct ``hashes`` and possible matches."""
    hashed = rows.withColumn(_HASH, F.xxhash64(*keys))
    if fits_broadcast(hashes):
        joined = hashed.join(
            F.broadcast(hashes.withColumn(_LISTED, F.lit(True))), _HASH, "left"
        )
        is_candidate = F.col(_LISTED).isNotNull()
    else:
        block_id = F.pmod(
            F.xxhash64(_HASH), min(hashes.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        )
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}") for word, mask in _BITS.items()
        )
        bloom_filter = materialize(
            hashes.groupBy(block_id.alias(_BLOCK)).agg(*word_aggs)
        )
        joined = hashed.withColumn(_BLOCK, block_id).join(
            F.broadcast(bloom_filter), _BLOCK, "left"
        )
        is_candidate = F.expr(
            " AND ".join(
                f"coalesce({word}, 0) & {mask} != 0" for word, mask in _BITS.items()
            )
        )
    return joined.where(~is_candidate).select(*rows.columns), joined.where(
        is_candidate
    ).select(*rows.columns)

"""Join strategies for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

N_SALTS = 8
TILE_ROWS = 1_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, as an inner, left, semi or anti join.

    Each row gets one of `N_SALTS` salts from a hash of ``spread_by``, so salting is deterministic
    across task retries. The salt also forces a dedicated shuffle on both sides, which adaptive
    query execution needs to split a partition that is still skewed; it cannot do so when the lookup
    comes directly from an aggregation on the join key. Spark broadcasts the lookup if it is small.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(*spread_by), lit(N_SALTS)))
    # Unlike explode, unpivot is reflected in the size estimate used to choose a broadcast join.
    salt_cols = [f"_salt_{salt}" for salt in range(N_SALTS)]
    widened = lookup.selectExpr(
        "*", *[f"{salt} AS {name}" for salt, name in enumerate(salt_cols)]
    )
    replicated = widened.unpivot(lookup.columns, salt_cols, "_salt_name", "_salt")
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt", "_salt_name")


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on keys that have many rows on both sides.

    The cost of such a key grows faster than its size in bytes, so Spark does not detect the skew.
    Its right rows are split into tiles of about ``tile_rows`` and its left rows are replicated per
    tile, so the tiles are joined in separate tasks. A small key has one tile and is not replicated.
    """
    tile_counts = right.groupBy(*on).agg(ceil(count("*") / tile_rows).alias("_tiles"))
    all_tile_ids = explode(sequence(lit(0), col("_tiles") - 1))
    tile_id = pmod(xxhash64(*right.columns), col("_tiles"))
    replicated = salted_join(left, tile_counts, on, left.columns).withColumn(
        "_tile", all_tile_ids
    )
    tiled = salted_join(right, tile_counts, on, right.columns).withColumn(
        "_tile", tile_id
    )
    return (
        replicated.drop("_tiles")
        .join(tiled.drop("_tiles"), [*on, "_tile"])
        .drop("_tile")
    )

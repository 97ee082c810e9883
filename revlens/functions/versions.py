"""Current version of a keyed row.

Source extracts hold one row per saved version. The current version of a key is
the row with the greatest ``updated_at`` (null lowest); remaining ties go to the
row that is greatest when compared column by column in table order, nulls lowest.

Spark orders structs field by field with nulls first, so ``max(struct(updated_at,
*columns))`` picks exactly that row (the key columns are equal within a group, so
they are left out of the struct). As an aggregate it is computed partially on
the map side before the shuffle, so a key holding a third of all rows never
lands whole in one task, unlike a ``row_number`` window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str = "updated_at") -> DataFrame:
    """One row per ``keys``: the current version as defined above. Columns keep their order."""
    cols = df.columns
    packed = F.struct(F.col(order_col).alias("o"),
                      *[F.col(c).alias(f"c{i}") for i, c in enumerate(cols) if c not in keys])
    # Keys come straight from the grouping, so filters on them push below the
    # aggregate into the scan (partition pruning, row-group skipping).
    return (df.groupBy(*[F.col(k) for k in keys])
            .agg(F.max(packed).alias("v"))
            .select(*[F.col(c) if c in keys else F.col(f"v.c{i}").alias(c) for i, c in enumerate(cols)]))


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows with equal keys are exact copies.

    The other columns travel as one struct through a map-side-combined ``max``
    aggregate; the copies are equal, so any pick is the row itself, and unlike
    ``first`` the aggregate is deterministic, so filters on the keys still
    reach the scan. Columns keep their order.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(rest)])
    index = {c: i for i, c in enumerate(rest)}
    return (df.groupBy(*[F.col(k) for k in keys]).agg(F.max(packed).alias("v"))
            .select(*[F.col(c) if c in keys else F.col(f"v.c{index[c]}").alias(c) for c in cols]))

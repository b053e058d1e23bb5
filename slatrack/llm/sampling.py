"""Bounded training samples, the same for the same rows whatever their partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, bound: int, seed: int = 0) -> DataFrame:
    """All rows, or about `bound` of them where there are more, chosen by a hash of `key`.

    The choice is a filter on the key alone, so it needs no shuffle and can
    run before any text is read. Rows with a null key hash alike.
    """
    rows = df.count()
    if rows <= bound:
        return df
    share = int(bound / rows * (1 << 32))
    return df.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 32)) < share)

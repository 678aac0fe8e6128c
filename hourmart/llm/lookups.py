"""Broadcast narrow lookup tables, when small enough, to avoid shuffling corpus text in joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.storage.scratch import materialize

BROADCAST_ROWS_SETTING = "spark.hourmart.llm.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def materialize_lookup(df: DataFrame, weight: str = "1") -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it is within the row limit.

    Without the hint, Spark would shuffle the text before learning how small the lookup is. Above
    the limit, the join falls back to a regular shuffle join with the same result. `weight` is a SQL
    expression for how much each row counts towards the limit, for rows that contain arrays.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    lookup = materialize(df)
    (size,) = lookup.selectExpr(f"coalesce(sum({weight}), 0)").first()
    return F.broadcast(lookup) if size <= limit else lookup

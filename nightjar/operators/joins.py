"""Join helpers that keep broadcasts behind a measured size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Setting that bounds how many rows a side may have to be broadcast.
BROADCAST_ROWS_CONF = "nightjar.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def join_small_side(big: DataFrame, small: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it is proven small.

    The small side (an anchor cohort, a spec list) is counted first; a count at
    or under the limit ships it to every task so that the big log is never
    shuffled. Beyond the limit the join is left to Spark: a shuffle join on the
    equality keys, with adaptive execution splitting skewed keys.
    """
    limit = broadcast_limit(small)
    if limit > 0 and small.count() <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


def over_all_tasks(df: DataFrame, *columns) -> DataFrame:
    """``df`` dealt by ``columns`` over as many tasks as the session has for shuffles.

    Spark merges small tasks by their compressed size. Narrow rows compress so
    well that a merged task can need gigabytes to sort or group them; a number
    given here is kept.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)

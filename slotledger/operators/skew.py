"""Hot key salting for skewed joins. Salting affects only partitioning, never the result."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

SALT = "_salt"

# Approximate row count at which a key is considered hot. Counts are estimated from a sample.
_HOT_KEY_ROW_THRESHOLD = 20_000
_SAMPLE_FRACTION = 0.005
# Any key beyond this limit holds at most 1% of the rows, and is left to Spark.
_MAX_HOT_KEYS = 100


def _parse_bytes(size: str) -> float:
    """Parse a size from a Spark plan or config into bytes: ``1.5 MiB``, ``256k`` or ``-1``."""
    number, unit = re.search(
        r"(-?[0-9.]+(?:e\+[0-9]+)?) ?([kmgtpe]?)", size.lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit or " ")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits Spark's auto-broadcast threshold, making join skew irrelevant."""
    spark = df.sparkSession
    threshold = _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    if threshold < 0:
        return False
    # spark.sql uses a temporary view. Without the no-op filter, dropping it would uncache df.
    ((plan,),) = spark.sql(
        "EXPLAIN COST TABLE {rows}", rows=df.filter("true")
    ).collect()
    return _parse_bytes(plan.partition("Statistics(sizeInBytes=")[2][:20]) <= threshold


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hottest keys. Runs a job that reads only the key columns."""
    hashes = facts.select(xxhash64(*keys).alias("hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    hot_key_counts = (
        hashes.groupBy("hash")
        .count()
        .filter(col("count") >= _HOT_KEY_ROW_THRESHOLD * _SAMPLE_FRACTION)
    )
    return [
        row["hash"] for row in hot_key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]


def salt_hot_keys(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_hashes: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT` to both sides, spreading hot facts over salts and replicating their lookup rows.

    The salt is derived from the input partition id. Unlike a row hash it separates duplicate rows,
    and unlike a random number it is deterministic across task retries.
    """
    num_salts = 4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = xxhash64(*keys).isin(hot_hashes)
    fact_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return facts.withColumn(SALT, fact_salt), lookup_df.withColumn(SALT, lookup_salts)

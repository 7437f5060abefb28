"""The rows that the daily report is built on."""

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, xxhash64

from slotledger.functions import collapse_media_type
from slotledger.operators import distinct_keys, keep_projects
from slotledger.rules import ACTIVE_STATUSES, UNSET_STOP_MARKS


def active_projects(
    projects: DataFrame, statuses: Sequence[float] = ACTIVE_STATUSES
) -> DataFrame:
    """The ids of the projects that have a row with one of ``statuses`` and no stop mark."""
    running = col("status").isin([Decimal(str(status)) for status in statuses])
    unset = "|".join(map(re.escape, UNSET_STOP_MARKS))
    not_stopped = col("stop_mark").isNull() | col("stop_mark").rlike(
        rf"(?i)\A({unset})\z"
    )
    return distinct_keys(projects.filter(running & not_stopped), ["project_id"])


def active_checksum(
    projects: DataFrame, statuses: Sequence[float] = ACTIVE_STATUSES
) -> int | None:
    """A number that changes whenever the set of `active_projects` does. Runs a job."""
    return (
        active_projects(projects, statuses)
        .agg(bit_xor(xxhash64("project_id")))
        .first()[0]
    )


def active_report(
    history: DataFrame, projects: DataFrame, statuses: Sequence[float] = ACTIVE_STATUSES
) -> DataFrame:
    """Every history row of an active project, with mobile sub-channels folded into one channel."""
    active = keep_projects(history, active_projects(projects, statuses))
    return active.withColumn("media_type", collapse_media_type(col("media_type")))

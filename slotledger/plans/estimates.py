"""Detect manually entered estimates that cannot be parsed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from slotledger.errors import UnparseableEstimates
from slotledger.functions import is_unreadable_estimate
from slotledger.operators import union_by_name
from slotledger.schema import ESTIMATE_COLUMNS, KEY


def unreadable_estimates(**tables: DataFrame) -> DataFrame:
    """Return one row per estimate value that is not blank, a placeholder or a plain decimal.

    Each table's keyword argument name is reported as ``origin``.
    """
    unioned = union_by_name(
        *(
            table.select(lit(origin).alias("origin"), "seq", *KEY, *ESTIMATE_COLUMNS)
            for origin, table in tables.items()
        )
    )
    unpivoted = unioned.unpivot(
        ["origin", "seq", *KEY], list(ESTIMATE_COLUMNS), "column_name", "raw_text"
    )
    unparseable = unpivoted.filter(is_unreadable_estimate(col("raw_text")))
    return unparseable.select("origin", "seq", "column_name", *KEY, "raw_text")


def require_parseable_estimates(unparseable: DataFrame) -> None:
    """Raise `UnparseableEstimates` with an example value if `unreadable_estimates` found any."""
    if row := unparseable.first():
        raise UnparseableEstimates(
            f"{row.origin} row {row.seq}: {row.column_name} is {row.raw_text!r}"
        )

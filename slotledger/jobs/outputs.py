"""Output directory structure and writers for the daily jobs.

::

    history/                     every version of history (a `DayPartitionedTable`)
    timeline/                    those versions compacted into rows with validity ranges (optional)
    merge_<date>/                the daily extract, as GBK CSV
    report/                      the rows of active projects, as GBK CSV
    quarantine/<name>_<date>/    the records rejected by a run, as Parquet
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from slotledger.operators import skip_leading_rows
from slotledger.plans.layout import ExportLayout, LayoutTables
from slotledger.plans.refresh import Refresh
from slotledger.schema import HEADERS, KEY
from slotledger.session import run_concurrently
from slotledger.sources.day_table import DayPartitionedTable
from slotledger.sources.exports import add_date_suffix, write_csv, write_table


@dataclass(frozen=True)
class Outputs:
    """Output locations and export settings for a run.

    Attributes:
        spark: The session used for reads and writes.
        root: The output directory.
        layout: The extract's columns. Defaults to all columns, with the standard Chinese headers.
        skip_rows: The number of leading feed rows, such as a totals row, to omit from the extract.
            History is not affected.
        headers: A mapping from column names to export headers.
    """

    spark: SparkSession
    root: str
    layout: ExportLayout | LayoutTables | None = None
    skip_rows: int = 0
    headers: Mapping[str, str] = field(default_factory=HEADERS.copy)

    @cached_property
    def history(self) -> DayPartitionedTable:
        return DayPartitionedTable(self.spark, f"{self.root}/history")

    @cached_property
    def timeline(self) -> DayPartitionedTable:
        return DayPartitionedTable(self.spark, f"{self.root}/timeline")

    @property
    def report_path(self) -> str:
        return f"{self.root}/report"

    def extract_path(self, run_date: date) -> str:
        return add_date_suffix(f"{self.root}/merge", run_date)

    def quarantine_path(self, name: str, run_date: date | None = None) -> str:
        path = f"{self.root}/quarantine/{name}"
        return add_date_suffix(path, run_date) if run_date else path

    def quarantine(
        self, name: str, df: DataFrame, run_date: date | None = None
    ) -> DataFrame:
        """Write rejected rows, rebalanced to avoid small files, and read them back."""
        return write_table(df.hint("rebalance"), self.quarantine_path(name, run_date))

    def write_extract(self, extract: DataFrame, feed: DataFrame, run_date: date) -> str:
        """Export the extract built from ``feed``, overwriting any export for the same date."""
        export_df = skip_leading_rows(extract, self.skip_rows, source=feed, keys=KEY)
        headers = self.headers
        if self.layout:
            layout = self.layout.for_columns(export_df.columns, headers)
            export_df = layout.select(export_df)
            headers = layout.renames
        return write_csv(export_df, self.extract_path(run_date), headers=headers)

    def write_batch(self, refresh: Refresh) -> None:
        """Export a run's extract and quarantine its rejected feed rows and unparseable estimates."""
        run_concurrently(
            self.spark,
            lambda: self.write_extract(
                refresh.extract, refresh.inputs.feed, refresh.run_date
            ),
            lambda: self.quarantine("feed_rows", refresh.set_aside(), refresh.run_date),
            lambda: self.quarantine(
                "estimates", refresh.inputs.unreadable_estimates(), refresh.run_date
            ),
        )

    def write_report(
        self, report: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> str:
        """Export the report with Chinese headers, overwriting the previous report."""
        return write_csv(report, self.report_path, headers=self.headers, note=metadata)

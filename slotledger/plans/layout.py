"""Column names and ordering for the exported extract."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct, when

from slotledger.errors import InvalidLayout
from slotledger.operators import select_columns


@dataclass(frozen=True)
class LayoutTables:
    """An export layout defined by two user-maintained tables of arbitrary size.

    The tables refer to columns by name or, if ``by_header`` is set, by their default headers.
    """

    rename_map: DataFrame
    export_columns: DataFrame
    by_header: bool = False

    def for_columns(
        self, available: Sequence[str], headers: Mapping[str, str]
    ) -> "ExportLayout":
        """Aggregate the tables in Spark into an `ExportLayout` for the ``available`` columns.

        If a source is mapped more than once, the last mapping is used. The result size is bounded
        by the column count: only enough invalid or duplicate names are kept to fail validation.
        """
        source_names = {
            name: headers.get(name, name) if self.by_header else name
            for name in available
        }
        is_available = col("source_name").isin(*source_names.values())
        mappings = self.rename_map.filter(
            is_available & isnotnull("export_name")
        ).groupBy("source_name")
        latest_mappings = dict(mappings.agg(max_by("export_name", "row_no")).collect())
        renames = {
            name: latest_mappings.get(source, source)
            for name, source in source_names.items()
        }

        name_col = col("export_name")
        entry_col = struct("col_no", "export_name")
        groups = self.export_columns.dropna().groupBy(
            when(name_col.isin(*renames.values()), name_col)
        )
        min_max_rows = groups.agg(F.min(entry_col), F.max(entry_col)).collect()
        entries = {entry for _, *min_max in min_max_rows for entry in min_max}
        return ExportLayout(renames, [name for _, name in sorted(entries)])


@dataclass(frozen=True)
class ExportLayout:
    """A layout that applies all ``renames`` simultaneously and then selects ``columns``."""

    renames: Mapping[str, str]
    columns: Sequence[str]

    def for_columns(self, available: Sequence[str], headers: Mapping[str, str]) -> Self:
        """Return this layout unchanged, since it is already resolved."""
        return self

    def source_of(self, name: str, available: Sequence[str]) -> str | None:
        """Return the source column exported as ``name``, or ``None`` if missing or ambiguous."""
        sources = [
            source for source in available if self.renames.get(source, source) == name
        ]
        return sources[0] if len(sources) == 1 else None

    def problems(self, available: Sequence[str]) -> list[str]:
        """Validate the layout against the ``available`` columns and return any error messages."""
        errors = []
        for name in dict.fromkeys(self.columns):
            if self.source_of(name, available) is None:
                errors.append(f"{name!r} does not name exactly one column")
            if self.columns.count(name) > 1:
                errors.append(f"{name!r} is listed more than once")
        return errors

    def select(self, df: DataFrame) -> DataFrame:
        """Select the export columns in order, without renaming them. Raises `InvalidLayout`."""
        if errors := self.problems(df.columns):
            raise InvalidLayout("; ".join(errors))
        return select_columns(
            df, [self.source_of(name, df.columns) for name in self.columns]
        )

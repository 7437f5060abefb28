"""Expressions for splitting CSV lines into cells.

Spark's CSV reader assumes one column order for all files and silently repairs malformed quoting.
The input files have different columns, and malformed lines must be quarantined, so lines are parsed
with these expressions instead. A cell either contains no comma or double quote, or is enclosed in
double quotes with embedded quotes doubled. A backslash is not an escape character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_CELL = r'(?:"((?:[^"]++|"")*+)"|([^,"]*+))'


def replace_line_breaks(text: Column) -> Column:
    """Replace line breaks with ``?``, since each record must fit on one line."""
    return replace(replace(text, lit("\r"), lit("?")), lit("\n"), lit("?"))


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of cell values, or return null if the quoting is malformed."""
    well_formed = line.rlike(rf"\A{_CELL}(?:,{_CELL})*+\z")
    # Cells cannot contain line breaks, so a newline can safely replace each unquoted comma.
    delimited = regexp_replace(
        concat(lit(","), replace_line_breaks(line)), f",{_CELL}", "\n$1$2"
    )
    unquoted = split(replace(substr(delimited, lit(2)), lit('""'), lit('"')), "\n")
    return when(~line.contains('"'), split(line, ",")).when(well_formed, unquoted)

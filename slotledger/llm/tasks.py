"""Run Python functions over Arrow batches on the executors."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

TextAnnotator = Callable[[str | None], tuple]


def annotate(
    df: DataFrame, column: str, make_annotator: Callable[[], TextAnnotator], fields: str
) -> DataFrame:
    """Replace a text column with the columns in the DDL string ``fields``, without a shuffle.

    ``make_annotator`` is called once per task and returns a function that maps one text to its
    field values. Texts are converted to Python strings one at a time.
    """
    added_schema = StructType.fromDDL(fields)
    base_schema = df.drop(column).schema
    arrow_type = to_arrow_type(added_schema)

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        annotator = make_annotator()
        for batch in batches:
            annotations = pa.array(
                [annotator(text.as_py()) for text in batch[column]], arrow_type
            )
            columns = [*batch.select(base_schema.names).columns, *annotations.flatten()]
            yield pa.record_batch(
                columns, names=[*base_schema.names, *added_schema.names]
            )

    return df.mapInArrow(annotate_batches, StructType([*base_schema, *added_schema]))

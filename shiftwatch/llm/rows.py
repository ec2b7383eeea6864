"""Helpers shared by the corpus operators: Arrow passes over rows and lineage cuts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from shiftwatch.session import shared_folder


#: Rows that a batch function gets at once, which bounds a worker's memory.
ROWS_AT_ONCE = 500


def map_columns(rows: DataFrame, schema: str, start: Callable[[], Callable[..., list]]) -> DataFrame:
    """Apply a function to Arrow batches of `rows`.

    `start()` runs once per task and returns the batch function. That function
    gets the batch's columns as Arrow arrays and returns the output columns as lists or Arrow arrays.
    """
    fields = _parse_datatype_string(schema)
    assert isinstance(fields, StructType)
    types = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for part in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            columns = convert(*part.columns)
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t.type) for c, t in zip(columns, types, strict=True)], schema=types)

    return rows.mapInArrow(run, fields)


def map_rows(rows: DataFrame, schema: str, start: Callable[[], Callable[..., list]]) -> DataFrame:
    """As map_columns, for a batch function that takes the columns as lists.

    Strings arrive as str, so cast text to binary first where bytes are wanted.
    """

    def start_with_lists():
        convert = start()
        return lambda *columns: convert(*(c.to_pylist() for c in columns))

    return map_columns(rows, schema, start_with_lists)


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Write `rows` to the session's reliable checkpoint folder and read them back.

    The folder is spark.checkpoint.dir; where that is unset, a folder in the
    session's warehouse, which all executors share as well.
    """
    spark = rows.sparkSession
    context = spark.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def text_bytes(column: str = "text"):
    """UTF-8 bytes of a text column, null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")

"""Parse raw trip CSV lines into typed rows, and find the lines to quarantine.

Lines arrive as rows (file_name, line_no, line).  Line 1 of every file is its
header, whatever its names, and empty lines carry no trip.  Fields are split
on commas outside double quotes, bound by position to the 18 trip columns,
trimmed for numbers and times and parsed strictly: a value that does not
parse becomes null and the row is kept.  Parsing is a per-row native
expression (regex split, ``try_cast``), a narrow map with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StringType, TimestampNTZType

from tripzones.functions.numbers import parse_number, parse_timestamp
from tripzones.schema import TRIP_FIELDS

# A comma splits fields only when an even number of quotes follows it.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
KEYS = ["file_name", "line_no"]


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line except each file's first line and empty lines."""
    return lines.where((F.col("line_no") != F.lit(1)) & (F.col("line") != F.lit("")))


def _unquote(field: Column) -> Column:
    return F.when(F.contains(field, F.lit('"')), F.regexp_replace(field, r'^\s*"(.*)"\s*$', "$1")).otherwise(field)


def split_fields(line: Column) -> Column:
    """Raw fields of a line (quotes still on); see :func:`field`.

    Looking for quotes behind each comma takes time by the square of the line's length, so only lines with quotes need it.
    """
    return F.when(F.contains(line, F.lit('"')), F.split(line, FIELD_SPLIT, -1)).otherwise(F.split(line, ",", -1))


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) without its surrounding double quotes; null past the end."""
    return _unquote(F.get(fields, i))


def _typed(field: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        return F.when(field != F.lit(""), field)
    if isinstance(dtype, TimestampNTZType):
        return parse_timestamp(field)
    if isinstance(dtype, IntegerType):
        return parse_number(field, "int")
    if isinstance(dtype, FloatType):
        return parse_number(field, "float")
    raise TypeError(dtype)


def _bad(field: Column, dtype) -> Column:
    """True when a non-blank numeric or time field does not parse as its type."""
    if isinstance(dtype, StringType):
        return F.lit(False)
    return (F.trim(field) != F.lit("")) & _typed(field, dtype).isNull()


def _typed_trips(lines: DataFrame, keys: list[str]) -> DataFrame:
    f = lines.select(*keys, split_fields(F.col("line")).alias("_f"))
    cols = [
        _typed(field(F.col("_f"), i), dtype).cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(TRIP_FIELDS)
    ]
    return f.select(*keys, *cols)


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Typed trips (file_name, line_no, 18 trip columns), one per data line."""
    return _typed_trips(data_lines(lines), KEYS)


def _without_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the first line of each file. A task reads whole lines of one stretch of a file after another."""
    last = np.full((2, 1), -1)
    for batch in batches:
        if batch.num_rows:
            stretch = np.stack([batch.column("file").to_numpy(), batch.column("place").to_numpy()])
            begins = (np.diff(stretch, axis=1, prepend=last) != 0).any(axis=0)
            last = stretch[:, -1:]
            yield batch.select(["line"]).filter(pa.array(~(begins & (stretch[1] == 0))))


def read_trip_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed trips (the 18 trip columns) of CSV files, parsed like the lines of :func:`parse_trip_lines`.

    Fields bind by position, and each file's first line is skipped whatever it says. Large files are read by
    several tasks. Lines may end in a line feed, with or without a carriage return before it.
    """
    lines = spark.read.option("lineSep", "\n").text(paths)
    placed = lines.select(
        F.regexp_replace("value", "\r$", "").alias("line"), F.xxhash64(F.input_file_name()).alias("file"), F.input_file_block_start().alias("place"))
    return _typed_trips(placed.mapInArrow(_without_headers, "line string").where("line <> ''"), [])


def reject_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, reason, line) for data lines with a problem.

    reason is 'short' (fewer than 18 fields), 'extra' (more than 18) or
    'bad_value' (a non-empty numeric or time field that does not parse).
    """
    n = len(TRIP_FIELDS)
    f = data_lines(lines).select(*KEYS, "line", split_fields(F.col("line")).alias("_f"))
    # One array of per-field checks: its generated code is split into small
    # methods, where a chain of 18 ORs would overflow one method.
    checks = [F.coalesce(_bad(field(F.col("_f"), i), dtype), F.lit(False))
              for i, (_, dtype) in enumerate(TRIP_FIELDS) if not isinstance(dtype, StringType)]
    bad = F.array_contains(F.array(*checks), True)
    reason = (
        F.when(F.size("_f") < F.lit(n), F.lit("short"))
        .when(F.size("_f") > F.lit(n), F.lit("extra"))
        .when(bad, F.lit("bad_value"))
    )
    # A row per problem line through explode of a one-element array (none for
    # a clean line) rather than a filter: a filter on the reason would be
    # pushed below the projection and repeat the field split in every check.
    r = F.col("reason")
    return f.select(*KEYS, reason.alias("reason"), "line").select(
        *KEYS, F.explode(F.when(r.isNotNull(), F.array(r))).alias("reason"), "line")

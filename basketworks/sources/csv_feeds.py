"""CSV feeds: written with a header and quoted fields, read back by position.

A null is written as an empty unquoted field and an empty string as a quoted
empty field, so both survive a read-back. Leading and trailing spaces are kept,
and quotes inside text are doubled. Reading binds fields by position to the
declared schema (the header line is skipped, not matched) and fails on the
first malformed field. Text may hold line breaks, which takes one task per file, so
the writer bounds the rows of a file. Feeds without text columns can't hold any and are
split like other files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "maxRecordsPerFile": "500000",
}

# Spark reads an unquoted empty field and a quoted empty field alike as null, so a
# quoted empty field is read as this marker first and turned back into ''.
EMPTY_MARKER = "\u0000<empty>\u0000"

READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
}


def write_csv(df: DataFrame, path: str) -> int:
    """Replace the CSV folder at ``path`` with ``df`` and return the data rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool | None = None) -> DataFrame:
    """Typed read of a CSV folder, fields bound by position; a missing folder fails at once.

    Pass ``multi_line`` False for text known to have no line breaks, so that large files are split.
    """
    if multi_line is None:
        multi_line = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    raw = spark.read.schema(schema).options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)
    return restore_empty_text(raw, schema)


def restore_empty_text(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Turn the empty-field marker back into '' in the text columns."""
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return raw.withColumns({c: F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)) for c in text})


def read_csv_stream(
    spark: SparkSession, folder: str, schema: T.StructType, multi_line: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New CSV files of ``folder`` as a stream, typed and bound by position like :func:`read_csv`."""
    reader = spark.readStream.schema(schema).options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.csv(folder)
    return restore_empty_text(raw, schema)

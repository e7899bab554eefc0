"""Writing and reading the labelled dataset as Parquet or CSV.

Parquet keeps its own types. CSV does not, so the writer stores the dataset's schema as JSON in a
``_schema`` folder inside the CSV folder (names starting with ``_`` are skipped by Spark's readers), and
the reader applies it: a CSV round trip gives back the same columns, types and values. Timestamps are
written as ISO-8601 UTC text with microseconds and NULL as ``\\N``. Row order is never taken from the
files; consumers order by ``ts_gmt`` (the time split does).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barwise import schemas

REQUIRED_COLUMNS = ("ts_gmt", "y_has_fill")
FORMATS = ("parquet", "csv")
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# NULL is written as \N so that it stays distinct from an empty text value.
NULL_TEXT = "\\N"
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
SCHEMA_FOLDER = "_schema"


def _check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown dataset format {fmt!r}; expected one of {FORMATS}")
    return fmt


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the dataset to a new folder ``path`` (an existing folder is an error, never overwritten)."""
    _check_format(fmt)
    schemas.require_columns(df, REQUIRED_COLUMNS, "dataset")
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
        return
    (df.write.mode("errorifexists").option("header", True).option("timestampFormat", TIMESTAMP_FORMAT)
     .option("nullValue", NULL_TEXT).options(**KEEP_SPACES).csv(path))
    spark = df.sparkSession
    spark.createDataFrame([(df.schema.json(),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(f"{path.rstrip('/')}/{SCHEMA_FOLDER}")


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a dataset written by ``write_dataset``; fails when ``ts_gmt`` or ``y_has_fill`` is missing."""
    _check_format(fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        text = spark.read.text(f"{path.rstrip('/')}/{SCHEMA_FOLDER}").first()
        if text is None:
            raise ValueError(f"{path} has no stored schema")
        schema = T.StructType.fromJson(json.loads(text["value"]))
        df = (spark.read.schema(schema).option("header", True).option("timestampFormat", TIMESTAMP_FORMAT)
              .option("nullValue", NULL_TEXT).option("mode", "FAILFAST").options(**KEEP_SPACES).csv(path))
    schemas.require_columns(df, REQUIRED_COLUMNS, "dataset")
    return df

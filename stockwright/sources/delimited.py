"""Lossless CSV I/O: nulls are written as empty fields, and empty strings are quoted."""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Quotes are doubled as in RFC 4180. Spark's defaults would trim spaces and escape by backslash.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def create_delimited_writer(df: DataFrame) -> DataFrameWriter:
    """Create a CSV writer that includes a header row."""
    return df.write.format("csv").options(**CSV_OPTIONS)


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed value."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    # Spark reads any field equal to nullValue as null, even a quoted one, so use a sentinel
    # that never occurs in the data. Unquoted empty fields are null regardless.
    return reader.csv(
        path,
        nullValue=uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )

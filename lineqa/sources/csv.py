"""CSV readers for uploaded sensor files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text tokens that mean "no value" in uploaded sensor CSVs.
NA_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "--"]


def read_sensor_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read headered sensor CSV files from any Hadoop URI.

    With a declared schema nothing is inferred (the production path); without
    one the types are inferred with the NA tokens mapped to NULL first, so a
    stray 'N/A' does not turn a numeric column into text.
    """
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.option("nullValue", "").option("nanValue", "NaN").csv(path)
    for name, dtype in df.dtypes:
        if dtype == "string":
            df = df.withColumn(name, F.when(~F.trim(F.col(f"`{name}`")).isin(NA_TOKENS), F.col(f"`{name}`")))
    return df


def csv_columns(spark: SparkSession, path: str) -> DataFrame:
    """Column names of a CSV file in header order, read from the header alone."""
    header = spark.read.option("header", "true").csv(path).limit(0)
    return spark.createDataFrame(list(enumerate(header.columns)), "position int, name string")


def table_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names of a stored table in stored order, from its schema alone."""
    return spark.createDataFrame(list(enumerate(df.columns)), "position int, name string")

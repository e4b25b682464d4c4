"""CSV file reader with the options that keep quoted text intact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multiline: bool = True) -> DataFrame:
    """Read CSV files with a header row.

    ``multiLine`` with ``escape='"'`` keeps quoted line breaks and doubled quotes inside
    one field; leading and trailing blanks are kept. Give a ``schema`` for production
    reads: without one the types are inferred, which costs an extra pass and can turn
    numbers into strings. Empty fields, quoted or not, read as null. A multi-line file
    cannot be split across tasks, so convert large inputs to Parquet once.
    """
    reader = (spark.read.option("header", True).option("multiLine", multiline).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


# Quoting that tells a null (nothing) from an empty string (two quotes) and keeps every character.
EXACT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "dateFormat": "yyyy-MM-dd",
         "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
NO_VALUE = "\x00null"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header that :func:`read_csv` reads back unchanged."""
    df.write.options(**EXACT, nullValue="", emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with declared types: an empty field is null, a quoted empty one is empty text."""
    # The reader puts ``nullValue`` in place of an empty field, so a value that no text has marks it.
    return (spark.read.schema(schema).options(**EXACT, multiLine=True, nullValue=NO_VALUE, emptyValue="",
                                              mode="FAILFAST", enforceSchema=False).csv(path))

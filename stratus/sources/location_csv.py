"""The target city list as the project ships it: a headed UTF-8 CSV file.

The file is read with declared column types and no inference, so a column never changes type
with the content.  Names keep their case, blanks and accents; an empty field is null, a quoted
empty field an empty string; doubles (``NaN`` included) read back exactly as written.  Lines
hold one record each, so a large file splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

LOCATION_SCHEMA = StructType([
    StructField("Name", StringType()),
    StructField("Latitude", DoubleType()),
    StructField("Longitude", DoubleType()),
])


def read_location_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the city list at ``path`` (a CSV file or a folder of them) with declared types."""
    return (
        spark.read.schema(LOCATION_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)  # the header must name the declared columns
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')  # a quote inside a quoted field is doubled, as in standard CSV
        # An unquoted empty field becomes the parser's null marker and so null; a quoted empty
        # field stays an empty string.  The marker is a NUL character, which no text field holds.
        .option("nullValue", "\u0000")
        .option("nanValue", "NaN")
        .option("multiLine", False)
        .csv(path)
    )

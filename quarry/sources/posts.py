"""Forum posts as files: the declared schema and the quoted-CSV reader.

Posts arrive from a feed as headed CSV files whose quoted fields hold commas,
newlines, carriage returns and doubled quotes.  The reader declares the schema
instead of inferring it, keeps every character (no trimming) and treats a
multi-line record as one row.  A multi-line CSV file cannot be split, so one
file is one task: producers should write many moderate files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("community", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("label", T.StringType()),
])

POST_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]

# ISO-8601 with microseconds and an explicit offset, so files carry instants.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


# Every field is quoted but null, which is an unquoted empty field.  The reader's
# null marker is a text that never fills a whole field, so an unquoted empty field
# still reads as null while "" reads as the empty string.
READ_NULL_MARKER = "\u0001NULL\u0001"


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType = POSTS_SCHEMA) -> DataFrame:
    """Reads headed, quoted, possibly multi-line CSV files with a declared schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", READ_NULL_MARKER)
            .option("multiLine", "true").option("mode", "PERMISSIVE").csv(path))


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Writes `df` as headed CSV that `read_quoted_csv` reads back losslessly.

    Spark's own writer quotes either no plain value or null too, so records are put
    together here.  The first one of each file brings the header.
    """
    def field(name: str, kind: str) -> Column:
        text = F.date_format(name, TIMESTAMP_FORMAT) if kind == "timestamp" else F.col(name).cast("string")
        return F.coalesce(F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))

    record = F.concat_ws(",", *[field(name, kind) for name, kind in df.dtypes])
    is_first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    header = F.when(is_first, F.lit(",".join(df.columns) + "\n")).otherwise("")
    df.select(F.concat(header, record).alias("value")).write.mode("overwrite").text(path)

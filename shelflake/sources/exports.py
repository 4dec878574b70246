"""Export query results to CSV and read them back losslessly."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelflake.sources.storage import join_path

# RFC 4180 quoting with no whitespace trimming. Nulls are empty fields; empty strings are quoted.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Values may contain newlines, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 250_000


def export_csv(df: DataFrame, results_path: str) -> str:
    """Write ``df`` as CSV to a new directory, capping rows per file, and return its path."""
    if len(df.columns) == 1 and df.schema[0].nullable:
        raise ValueError(
            "a null in a lone column would be a blank line; select a second column"
        )
    export_path = join_path(
        results_path, f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid4().hex}"
    )
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(export_path)
    return export_path


def read_export(spark: SparkSession, export_path: str, schema: StructType) -> DataFrame:
    """Read a CSV export using the schema of the original DataFrame."""
    # The reader treats both empty fields and nullValue as null. nullValue defaults to the empty
    # string, so use a unique sentinel to preserve empty strings.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        export_path, multiLine=True, mode="FAILFAST", nullValue=uuid4().hex
    )

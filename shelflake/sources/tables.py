"""Input tables, stored in a single directory with one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.functions.quoting import quote_name
from shelflake.schemas import INPUT_SCHEMAS
from shelflake.sources.storage import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def register_input_table(
    spark: SparkSession, data_dir: str, name: str, database: str
) -> None:
    """Register an input table as the external table ``<database>.<name>``."""
    path = Folder(spark, f"{data_dir}/{name}.parquet").uri()
    spark.catalog.createTable(
        quote_name(database, name), path, "parquet", INPUT_SCHEMAS[name]
    )

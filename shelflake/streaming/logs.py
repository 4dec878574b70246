"""Permanent logs for streaming jobs, partitioned by date to limit how much each batch reads."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelflake.sources.commits import FileLayout, append_once
from shelflake.sources.storage import Folder


class DatePartitionedLog:
    """An append-only Parquet log partitioned by ``day``."""

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(f"{schema_ddl}, day date")

    def append(self, df: DataFrame, load_id: str, in_place: bool = False) -> None:
        """Append the log's columns from ``df`` once per load ID. ``in_place`` skips the shuffle."""
        layout = FileLayout(
            "parquet", ["day"], {"compression": "zstd"}, in_place=in_place
        )
        append_once(df.select(self._schema.names), self._folder.path, load_id, layout)

    def read(self, days: Iterable[date | str] | None = None) -> DataFrame:
        """Read the given days, or all days by default, without listing any other partitions."""
        partitions = [""] if days is None else [f"day={day}" for day in days]
        paths = [
            f"{self._folder.path}/{name}"
            for name in partitions
            if self._folder.exists(name)
        ]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths)


def collect_distinct_days(df: DataFrame) -> list[str]:
    """Collect the distinct ``day`` values. Dates have low cardinality, so the result is small."""
    return [day for (day,) in df.select(col("day").cast("string")).distinct().collect()]

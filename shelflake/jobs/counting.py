"""Counting the rows that pass a point of a job without reading them twice."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if


class RowCounter:
    """``rows`` that count themselves, or those meeting a condition, while an action reads them."""

    def __init__(self, rows: DataFrame, condition: Column | None = None):
        self._source = rows
        self._count = (
            F.count("*") if condition is None else count_if(condition)
        ).alias("rows")
        self._observation = Observation()
        self.rows = rows.observe(self._observation, self._count)

    def count(self) -> int:
        """The number of rows. Call this after the action; it waits for that to end."""
        try:
            return self._observation.get["rows"]
        except (Py4JJavaError, KeyError):
            # Adaptive execution discards a stage that gave no rows, and its observations with it.
            return self._source.agg(self._count).first()[0]

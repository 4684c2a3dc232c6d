"""Quote jobs over the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quotes
from ..sources.tables import read_table


def extract_quotes(spark: SparkSession, data_dir: str, table: str = "conversations") -> DataFrame:
    """Quotes of any table, its text and author columns resolved by name."""
    return quotes.extract_quotes(read_table(spark, data_dir, table))

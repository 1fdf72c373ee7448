"""Running a Spark SQL query over DataFrames.

Jobs are written as one SQL text each, with DataFrames passed as named
parameters (``{members}`` in the text). A whole plan is therefore handed to
Catalyst in one call instead of being assembled expression by expression from
the Python side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """``spark.sql(text)`` with each ``{name}`` bound to the DataFrame ``frames[name]``."""
    if not frames:
        return spark.sql(text)
    return spark.sql(text, **frames)

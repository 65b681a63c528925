"""Build small DataFrames from driver-side values, such as labels and job results."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_rows(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Embed the rows as a literal in the query plan, avoiding the Python workers ``createDataFrame`` would start."""
    schema = StructType.fromDDL(ddl)
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )

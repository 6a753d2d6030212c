"""The text tables that the operators of this package work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallyframe.session import join_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(base_dir, f"{name}.parquet"))


def with_key(table: DataFrame, key: str, columns: str) -> StructType:
    """Schema of the column ``key`` as it stands in ``table``, followed by ``columns`` in DDL form."""
    return StructType([StructField(key, table.schema[key].dataType), *StructType.fromDDL(columns).fields])

"""Tables stored as one folder per night, batch or version, empty ones included.

A frame without rows still stores its schema, so "checked, nothing found" is told
apart from "never run". Which folders exist is read from their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def folder_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def stored_parts(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values in the names of the folders ``<path>/<column>=<value>`` that were written to the end."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName().partition("=")[2] for status in found)


def part_names(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values in the names of the folders ``<path>/<column>=<value>``, finished or not."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().getName().partition("=")[2] for status in found)


def write_part(df: DataFrame, path: str, column: str, value) -> None:
    """Store ``df`` as the folder ``<path>/<column>=<value>``, replacing what that folder held."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def mark_part(spark: SparkSession, path: str, column: str, value) -> None:
    """Mark a folder that another writer filled as written to the end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}={value}/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


def read_part(spark: SparkSession, path: str, column: str, value, schema: str | T.StructType) -> DataFrame:
    """The rows of one folder, without ``column``."""
    return spark.read.schema(schema).parquet(f"{path}/{column}={value}")


def read_parts(spark: SparkSession, path: str, column: str, values: list, schema: str | T.StructType,
               kind: str) -> DataFrame:
    """The rows of several folders with ``column`` as type ``kind``; empty without any."""
    declared = T.StructType(list((T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields))
    declared = declared.add(column, kind)
    if not values:
        return spark.createDataFrame([], declared)
    return (spark.read.schema(declared).option("basePath", path)
            .parquet(*[f"{path}/{column}={value}" for value in values])
            .withColumn(column, F.col(column).cast(kind)))

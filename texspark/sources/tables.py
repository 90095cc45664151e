"""Feature tables as Parquet: one file or a folder of part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet file, or every ``*.parquet`` file of a folder (schemas merged).

    Raises for a file of another type or a folder without Parquet files.
    All part files are read, so multi-part outputs are never cut short.
    """
    fs, jpath = _fs_status(spark, path)
    if not fs.exists(jpath):
        raise FileNotFoundError(path)
    if fs.getFileStatus(jpath).isFile():
        if not path.endswith(".parquet"):
            raise ValueError(f"{path} is not a Parquet file")
        return spark.read.parquet(path)
    parts = [s for s in fs.listStatus(jpath) if s.getPath().getName().endswith(".parquet")]
    if not parts:
        raise ValueError(f"{path} holds no Parquet files")
    return spark.read.option("mergeSchema", True).option("pathGlobFilter", "*.parquet").parquet(path)


def write_feature_table(df: DataFrame, path: str) -> None:
    """Write a feature table as Parquet, replacing what the folder held."""
    df.write.mode("overwrite").parquet(path)

"""Materialization and cleanup of intermediate tables in the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import new_scratch_path, session_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be megabytes each. Small row groups and frequent size checks limit read and write memory.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a scratch table that is left in place for the caller to read."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


def write_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Write `df` to a new Parquet directory, clean up its shuffle files and read it back."""
    spark = df.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**_PARQUET_OPTIONS).parquet(table_dir)
    return spark.read.schema(df.schema).parquet(table_dir)


class ScratchSpace:
    """Context manager for temporary tables that survive executor loss and are deleted on exit.

    Only directories created by this instance are deleted.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize `df` and return a DataFrame backed by the stored copy."""
        table_dir = new_scratch_path(self._spark, label)
        table = write_table(df, table_dir)
        self._folders[table] = table_dir
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`. They must not be read afterwards."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(table))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )

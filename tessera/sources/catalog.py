"""Catalog tables over folders of files that other jobs write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_over_folder(spark: SparkSession, name: str, folder: str, schema: str | None = None, partitions: Sequence[str] = ()) -> DataFrame:
    """Create the external table ``name`` over the Parquet files in ``folder`` without copying them.

    The columns are those of ``schema``, which includes the ``partitions``, or else the files' own.
    Dropping the table leaves the files.
    """
    columns = f"({schema})" if schema else ""
    by = f"PARTITIONED BY ({', '.join(partitions)})" if schema and partitions else ""
    place = folder.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} {columns} USING parquet {by} LOCATION '{place}'")
    find_partitions(spark, name)
    return spark.table(name)


def find_partitions(spark: SparkSession, *names: str) -> None:
    """Make subfolders that were added to the tables' folders visible, also in cached views over them."""
    for name in names:
        spark.sql(f"MSCK REPAIR TABLE {name}")
        spark.catalog.refreshTable(name)


def cached_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """The result of the SQL ``query`` as the temporary view ``name``, kept in memory once it is read."""
    spark.sql(query).createOrReplaceTempView(name)
    spark.catalog.cacheTable(name)
    return spark.table(name)

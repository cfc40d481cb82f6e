"""Read and write SQL tables in the Spark catalog or an external database. Write errors always propagate."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.sources import filesystem


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Overwrite and return the catalog table ``name``, stored at ``path`` or by default in the warehouse."""
    # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
    location = {"path": filesystem.qualify_path(df.sparkSession, path)} if path else {}
    df.write.saveAsTable(name, format="parquet", mode="overwrite", **location)
    return df.sparkSession.table(name)


def query_table(spark: SparkSession, sql: str, table: str, **parameters) -> DataFrame:
    """Run parameterized ``sql`` that refers to the table as ``IDENTIFIER(:table)`` and other values as ``:name``."""
    return spark.sql(sql, args={"table": table, **parameters})


def replace_jdbc_table(
    df: DataFrame, url: str, name: str, max_connections: int = 8, **options: str
) -> None:
    """Drop and recreate a database table from ``df``, using at most ``max_connections`` JDBC connections."""
    df.write.options(numPartitions=max_connections, **options).jdbc(
        url, name, mode="overwrite"
    )


def query_jdbc(spark: SparkSession, url: str, sql: str, **options: str) -> DataFrame:
    """Push ``sql`` down to the database and return its result."""
    return spark.read.format("jdbc").options(url=url, query=sql, **options).load()

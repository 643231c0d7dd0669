"""Tables published in versions: every publication gets a folder of its own, and readers move to it in one step.

A folder counts once its writing has been completed; what a failed run leaves behind is never read. Publishing a version
again adds a folder, and the newest one stands for the version. Folders that readers may still use are never removed here.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def write_version(df: DataFrame, root: str, version: str, by: Sequence[str] = ()) -> str:
    """Write ``df`` as the newest state of ``version`` below ``root``, partitioned ``by`` columns; return its folder."""
    written = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/version={version}/written={written}"
    df.write.partitionBy(*by).parquet(path)
    return path


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern``, in order."""
    matched = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = matched.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(matched) or []
    return sorted(str(status.getPath()) for status in found)


def complete_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder that stands for each version, by version."""
    complete = [path.removesuffix("/_SUCCESS") for path in folders(spark, f"{root}/version=*/written=*/_SUCCESS")]
    return {unquote(folder.split("/version=")[-1].split("/")[0]): folder for folder in complete}


def read_versions(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all versions, with the column ``version``; ``schema`` names the columns of the table."""
    complete = complete_versions(spark, root).values()
    reader = spark.read.schema(f"{schema}, version string, written string").option("basePath", root)
    return reader.parquet(*complete).drop("written")


def point_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Let the catalog table show the rows in ``path``. A table with the same columns moves in a single step."""
    name = f"{database}.{table}"
    schema = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name):
        same_columns = spark.table(name).schema == schema
        if same_columns and spark.catalog.getTable(name).tableType == "EXTERNAL":
            spark.sql(f"ALTER TABLE `{database}`.`{table}` SET LOCATION '{path}'")
            return
        spark.sql(f"DROP TABLE `{database}`.`{table}`")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def table_root(spark: SparkSession, database: str, table: str) -> str:
    """Where the versions of a catalog table lie."""
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}_versions"

"""Catalog tables in hash partitions of a key: an update writes the partitions it touches and leaves all other files alone.

Every partition moves to its new folder in one step, so readers always find it complete. An update that stops half-way has
moved some partitions and not others; running it again finishes it, provided that applying it twice does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.sources.versions import folders, table_root, write_version

PART = "part"
PART_COUNT = "key_parts"


def _name(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def part_count(spark: SparkSession, database: str, table: str) -> int | None:
    """Into how many partitions the table's keys are dealt; null if there is no such table."""
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return None
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {_name(database, table)}").collect()}
    return int(properties[PART_COUNT]) if PART_COUNT in properties else None


def with_part(df: DataFrame, key: str, parts: int) -> DataFrame:
    """``df`` with the partition of each row's key."""
    return df.withColumn(PART, F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(parts)).cast("int"))


def _move(df: DataFrame, database: str, table: str) -> set[int]:
    """Write the partitions in ``df`` and point the table at them; return their numbers."""
    spark = df.sparkSession
    path = write_version(df.repartition(PART), table_root(spark, database, table), "latest", by=[PART])
    found = {int(folder.rsplit("=", 1)[1]): folder for folder in folders(spark, f"{path}/{PART}=*")}
    known = _partitions(spark, database, table)
    for part, folder in found.items():
        if part in known:
            spark.sql(f"ALTER TABLE {_name(database, table)} PARTITION ({PART} = {part}) SET LOCATION '{folder}'")
    if new := [f"PARTITION ({PART} = {part}) LOCATION '{found[part]}'" for part in found.keys() - known]:
        spark.sql(f"ALTER TABLE {_name(database, table)} ADD {' '.join(new)}")
    return set(found)


def _partitions(spark: SparkSession, database: str, table: str) -> set[int]:
    rows = spark.sql(f"SHOW PARTITIONS {_name(database, table)}").collect()
    return {int(row[0].rsplit("=", 1)[1]) for row in rows}


def store_parts(df: DataFrame, database: str, table: str, key: str, parts: int) -> None:
    """Replace all rows of the table. One with the same columns and at least as many partitions keeps its partitions."""
    spark = df.sparkSession
    columns = [*df.dtypes, (PART, "int")]
    kept = part_count(spark, database, table)
    if (kept or 0) < parts or spark.table(_name(database, table)).dtypes != columns:
        kept = parts
        spark.sql(f"DROP TABLE IF EXISTS {_name(database, table)}")
        declared = ", ".join(f"`{name}` {kind}" for name, kind in columns)
        spark.sql(
            f"CREATE TABLE {_name(database, table)} ({declared}) USING parquet PARTITIONED BY ({PART}) "
            f"LOCATION '{table_root(spark, database, table)}' TBLPROPERTIES ('{PART_COUNT}' = '{parts}')"
        )
    filled = _move(with_part(df, key, kept), database, table)
    for part in _partitions(spark, database, table) - filled:
        spark.sql(f"ALTER TABLE {_name(database, table)} DROP PARTITION ({PART} = {part})")


def read_parts(spark: SparkSession, database: str, table: str, keys: DataFrame | None = None) -> DataFrame:
    """The table's rows; with ``keys``, a frame of one column, only those of the partitions that hold such keys."""
    rows = spark.table(_name(database, table))
    if keys is not None:
        touched = with_part(keys, keys.columns[0], part_count(spark, database, table)).select(PART).distinct().collect()
        rows = rows.where(F.col(PART).isin([row[PART] for row in touched]))
    return rows.drop(PART)


def update_parts(df: DataFrame, database: str, table: str, key: str) -> None:
    """Replace the partitions that ``df`` has keys of; it must hold all their rows, changed or not."""
    _move(with_part(df, key, part_count(df.sparkSession, database, table)), database, table)

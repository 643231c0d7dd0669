"""Session helpers: reliable checkpoints and per-run work folders.

Jobs that read an intermediate table several times (for example the customer
metrics that feed three rankings) cut its lineage with a reliable checkpoint,
so a lost executor never forces a recomputation from the raw lines and every
pass sees exactly the same rows. The checkpoint folder is the one the cluster
names in ``spark.checkpoint.dir``; only a local session without one gets a
fresh temporary folder.
"""

from __future__ import annotations

import atexit
import logging
import os
import tempfile
import uuid

from py4j.protocol import Py4JError, Py4JNetworkError
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("custvalue")

LARGE_ROWS = {"parquet.block.size": 16 * 1024 * 1024, "parquet.page.size.row.check.min": 1}

#: Intermediate tables that this process has written, with the session that wrote them.
_written: list[tuple[SparkSession, str]] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="custvalue-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def stable(df: DataFrame, *, large_rows: bool = False) -> DataFrame:
    """Materialise ``df`` once as a Parquet table in the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, computes ``df`` in a
    single pass (``checkpoint()`` on an unpersisted frame runs its plan twice),
    and the re-read table carries real file sizes for the planner's broadcast
    and partition decisions. The table lives on the shared storage that the
    cluster names for checkpoints, so a lost executor loses nothing. It is
    removed when the process ends, or by :func:`remove_stable_tables`.

    Parquet writers hold a hundred rows before they look at their size, and readers up to 4096 rows of a
    row group. ``large_rows`` is for rows of megabytes each: the writer looks after every row, and
    row groups stay small, so that a task holds a few rows at a time however many it has.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stable")
    df.write.mode("errorifexists").options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_stable_tables() -> None:
    """Remove the tables written by :func:`stable` so far; frames that read them can no longer be used."""
    while _written:
        spark, path = _written.pop()
        try:
            table = spark._jvm.org.apache.hadoop.fs.Path(path)
            table.getFileSystem(spark._jsc.hadoopConfiguration()).delete(table, True)
        except (Py4JNetworkError, ConnectionError):
            return  # Spark's process has ended before this one
        except (Py4JError, OSError) as problem:
            log.warning("could not remove the intermediate table %s: %s", path, problem)


atexit.register(remove_stable_tables)


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A new path on the shared storage, for files that are removed when the process ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"
    _written.append((spark, path))
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, beside the checkpoints (shared storage)."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    parent = os.path.dirname(base.rstrip("/")) if "/" in base else base
    path = os.path.join(parent, "custvalue-work", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path

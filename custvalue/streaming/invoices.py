"""A compact table of customers' invoices that is kept current while feed files arrive.

The table starts from the export. Every micro-batch adds its lines, summed by customer, invoice and time, as a small
delta. After every few batches the deltas are folded into a new version of the main table, which is named by the last
batch in it. Readers take the newest complete version and the deltas after it, so their cost does not grow with
the number of batches. A batch that is run again replaces its own delta, or is part of the version already: either way
each file counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custvalue.operators.invoices import combined, invoices_of
from custvalue.sources.feed import clean_feed_lines, good_records, parse_feed, read_feed_stream
from custvalue.sources.versions import complete_versions, write_version

COLUMNS = "CustomerID bigint, InvoiceNo string, InvoiceDate timestamp_ntz, lines bigint, revenue decimal(38,4)"
FOLD_EVERY = 20
#: The version that holds the export alone; batches are numbered from 0.
EXPORT = -1


def create_invoice_table(invoices: DataFrame, table: str) -> None:
    """Start the table from the export's invoices, unless it exists."""
    if not complete_versions(invoices.sparkSession, table):
        write_version(invoices, table, _name(EXPORT))


def start_invoice_table(
    spark: SparkSession, landing: str, table: str, checkpoint: str, *, fold_every: int = FOLD_EVERY, available_now: bool = True
) -> StreamingQuery:
    """Take in arriving files; fold the deltas after every ``fold_every`` batches."""
    lines = clean_feed_lines(good_records(parse_feed(read_feed_stream(spark, landing))))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        last, _ = _newest(spark, table)
        if batch_id <= last:
            return
        invoices_of(batch).write.mode("overwrite").parquet(f"{table}/after={last}/batch_id={batch_id}")
        if batch_id - last >= fold_every:
            write_version(read_invoice_table(spark, table), table, _name(batch_id))

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_invoice_table(spark: SparkSession, table: str) -> DataFrame:
    """One row per customer, invoice and time, of the export and all files taken in so far."""
    last, folder = _newest(spark, table)
    rows = spark.read.schema(COLUMNS).parquet(folder)
    deltas = f"{table}/after={last}"
    path = spark._jvm.org.apache.hadoop.fs.Path(deltas)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        added = spark.read.schema(f"{COLUMNS}, batch_id bigint").parquet(deltas)
        rows = rows.unionByName(added.where(F.col("batch_id") > last).drop("batch_id"))
    return combined(rows)


def _name(batch_id: int) -> str:
    """Names sort like the numbers: the export's comes first."""
    return f"{batch_id + 1:012d}"


def _newest(spark: SparkSession, table: str) -> tuple[int, str]:
    name, folder = max(complete_versions(spark, table).items())
    return int(name) - 1, folder

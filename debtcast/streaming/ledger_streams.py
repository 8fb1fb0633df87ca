"""History tables kept current while export deliveries stream in.

Deliveries land as Parquet files in a folder; each stream reads that folder
with Structured Streaming and keeps a result table current. Both results
are updatable tables stored as a log of micro-batch updates: every
micro-batch writes the rows it changed into its own ``batch_id`` partition,
and the current table is the latest row per key over all partitions
(``current_*``). A micro-batch that is replayed after a failure rewrites
the same partition with the same rows, and Spark's checkpointed offsets
decide which deliveries a restarted stream still has to read, so a stop at
any point neither loses nor double counts a line.

Interest: a delivered line counts once however far apart its copies arrive,
so duplicates are dropped on a SHA-256 key of the whole row held in the
streaming state store (no watermark can bound it). The per-month sums are a
streaming aggregation in update mode. At cluster scale the state store
should be the RocksDB provider, which keeps the state on local disk with
checkpoints to the shared folder.

Securities: the kept row of a restated security depends on every row ever
delivered for it, and a snapshot's bucket stocks depend on the kept rows of
all its securities. Each micro-batch therefore appends its best row per
security to a holdings log partitioned by snapshot date, re-reads only the
snapshots it touched (partition pruning on the snapshot date), and writes
their recomputed stocks; a snapshot left without marketable stock gets a
deletion marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from debtcast.functions.calendar import fiscal_year, month_start
from debtcast.functions.classify import expense_category, security_bucket
from debtcast.functions.values import parse_plain_decimal
from debtcast.operators import securities
from debtcast.operators.interest_ledger import PUBLIC_ISSUES, RAW_COLUMNS, line_key
from debtcast.sources.tables import SCHEMAS

BATCH = "batch_id"
INTEREST_KEY = ("portfolio_id", "date", "category")
STOCK_KEY = ("portfolio_id", "record_date")
STOCK_VALUES = ("stock_short", "stock_nb", "stock_tips")

INTEREST_LOG = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("interest", T.DoubleType()),
        T.StructField(BATCH, T.LongType()),
    ]
)

STOCK_LOG = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("record_date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in STOCK_VALUES],
        T.StructField("deleted", T.BooleanType()),
        T.StructField(BATCH, T.LongType()),
    ]
)


def read_deliveries(spark: SparkSession, landing_dir: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the delivery files of ``table`` landing in ``landing_dir``, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Replace this micro-batch's partition of a log table (idempotent when the batch is replayed)."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH)
        .parquet(path)
    )


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# Interest ------------------------------------------------------------------


def interest_updates(lines: DataFrame) -> DataFrame:
    """Streaming monthly interest per portfolio and bucket from a stream of raw lines.

    Same cleaning as the batch ingest: public-issue lines with a record date,
    each distinct line once, amounts as USD millions (null for junk text).
    Emits, per micro-batch, the new totals of the months it changed.
    """
    kept = lines.where((F.col("expense_category") == PUBLIC_ISSUES) & F.col("record_date").isNotNull())
    keyed = kept.select(*RAW_COLUMNS, line_key().alias("line_key")).dropDuplicates(["line_key"])
    return keyed.groupBy(
        F.col("portfolio_id"),
        month_start(F.col("record_date")).alias("date"),
        expense_category(F.col("expense_type")).alias("category"),
    ).agg(F.coalesce(F.sum(parse_plain_decimal(F.col("amount")) / F.lit(1e6)), F.lit(0.0)).alias("interest"))


def start_interest_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    progress_dir: str,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping monthly interest by bucket current in ``table_dir``.

    ``progress_dir`` holds the stream's offsets and state; restarting with
    the same folder resumes where the last committed micro-batch ended.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what has arrived, then stop).
    """
    updates = interest_updates(read_deliveries(spark, landing_dir, "expense_lines", files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _write_batch(df, table_dir, batch_id))
        .option("checkpointLocation", progress_dir)
        .queryName("interest_ledger_stream")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_interest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current monthly interest table: the latest update of each portfolio, month and bucket."""
    log = _read_log(spark, table_dir, INTEREST_LOG)
    latest = log.groupBy(*INTEREST_KEY).agg(F.max_by(F.col("interest"), F.col(BATCH)).alias("interest"))
    return latest.select(
        "portfolio_id",
        "date",
        F.year("date").alias("calendar_year"),
        fiscal_year(F.col("date")).alias("fiscal_year"),
        F.month("date").alias("month"),
        "category",
        "interest",
    )


# Securities ----------------------------------------------------------------


def _holdings_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/holdings"


def _stocks_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/stocks"


def merge_securities_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Fold one micro-batch of raw securities rows into the holdings log and the stock table."""
    spark = batch.sparkSession
    rows = securities.eligible_securities(batch)
    # The ordering key holds all that the stocks need of a row.
    best = rows.groupBy(*securities.DEDUP_KEY).agg(F.max(securities.preference_key()).alias("pref"))
    holdings_dir = _holdings_dir(table_dir)
    # Without this, every task writes a small file for every snapshot date, and each later batch opens them all.
    by_date = best.select(*securities.DEDUP_KEY, F.struct("pref").alias("best")).hint("rebalance", "record_date")
    _write_batch(by_date, holdings_dir, batch_id, partition_by=("record_date",))

    log = spark.read.parquet(holdings_dir)
    touched = log.where(F.col(BATCH) == batch_id).select(*STOCK_KEY).distinct()
    current = (
        log.where(F.col(BATCH) <= batch_id)
        .join(touched, list(STOCK_KEY), "left_semi")
        .groupBy(*securities.DEDUP_KEY)
        .agg(F.max("best.pref").alias("pref"))
    )
    detail = current.select(*STOCK_KEY, F.col("pref.k5").alias("outstanding"), security_bucket(F.col("pref.k6")).alias("bucket"))
    stocks = securities.outstanding_by_bucket(detail)
    out = touched.join(stocks, list(STOCK_KEY), "left").select(
        *STOCK_KEY, *STOCK_VALUES, F.col("stock_short").isNull().alias("deleted")
    )
    _write_batch(out, _stocks_dir(table_dir), batch_id)


def start_outstanding_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    progress_dir: str,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping per-snapshot bucket stocks current in ``table_dir`` (see ``start_interest_stream``)."""
    deliveries = read_deliveries(spark, landing_dir, "securities_outstanding", files_per_trigger)
    writer = (
        deliveries.writeStream.foreachBatch(lambda df, batch_id: merge_securities_batch(df, batch_id, table_dir))
        .option("checkpointLocation", progress_dir)
        .queryName("outstanding_stream")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_stocks(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current stock table: the latest state of each portfolio and snapshot, deleted ones left out."""
    log = _read_log(spark, _stocks_dir(table_dir), STOCK_LOG)
    latest = log.groupBy(*STOCK_KEY).agg(
        F.max_by(F.struct(*STOCK_VALUES, "deleted"), F.col(BATCH)).alias("s")
    )
    return latest.where(~F.col("s.deleted")).select(*STOCK_KEY, *[F.col(f"s.{c}").alias(c) for c in STOCK_VALUES])


# Restated securities ---------------------------------------------------------

RESTATED_COLUMNS = (
    "portfolio_id",
    "record_date",
    "security_type",
    "security_class",
    "security_id",
    "issue_date",
    "maturity_date",
    "outstanding",
    "received_at",
)


def _latest_delivery(rows: DataFrame) -> DataFrame:
    """Per portfolio, snapshot and security the row delivered last.

    Latest is the greatest ``received_at``; ties go to the larger amount
    text, then the larger issue date, maturity date, class and type (nulls
    lowest). Rows without a real security id are not applied.
    """
    return securities.restatement_upsert(rows)


def merge_restatement_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge one delivery micro-batch into the current securities table (by key, latest delivery wins)."""
    _write_batch(_latest_delivery(batch.select(*RESTATED_COLUMNS)), table_dir, batch_id)


def _compacted_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}-compacted"


def _compacted_up_to(spark: SparkSession, table_dir: str) -> int:
    """The last micro-batch that the newest finished compaction covers, or -1."""
    pointer = _read_log(spark, f"{_compacted_dir(table_dir)}/pointer", T.StructType([T.StructField(BATCH, T.LongType())]))
    return pointer.agg(F.coalesce(F.max(BATCH), F.lit(-1))).first()[0]


def compact_securities(spark: SparkSession, table_dir: str, batch_id: int) -> None:
    """Merge the current table as of micro-batch ``batch_id`` into a new base, and point readers to it.

    Readers follow the pointer, which is written last. After a stop halfway they use the base before, and a
    repeated compaction replaces its unfinished files. Log partitions that a base covers are no longer read and may be expired.
    """
    if _compacted_up_to(spark, table_dir) >= batch_id:
        return
    _write_batch(current_securities(spark, table_dir, batch_id), f"{_compacted_dir(table_dir)}/base", batch_id)
    spark.range(1).select(F.lit(batch_id).cast("long").alias(BATCH)).write.mode("append").parquet(f"{_compacted_dir(table_dir)}/pointer")


def start_restatement_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    progress_dir: str,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start merging securities deliveries into a current table in ``table_dir`` (see ``start_interest_stream``).

    Each micro-batch stores its latest row per key; because the kept row is
    the maximum of one ordering over every delivery, the current table does
    not depend on the order or grouping of deliveries, and a replayed batch
    rewrites only its own partition. After every ``compact_every`` batches the
    table is compacted, so that readers merge at most that many partitions.
    """
    deliveries = read_deliveries(spark, landing_dir, "securities_outstanding", files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_restatement_batch(batch, batch_id, table_dir)
        if (batch_id + 1) % compact_every == 0:
            compact_securities(batch.sparkSession, table_dir, batch_id)

    writer = (
        deliveries.writeStream.foreachBatch(merge)
        .option("checkpointLocation", progress_dir)
        .queryName("securities_restatement_upsert")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_securities(spark: SparkSession, table_dir: str, batch_id: int | None = None) -> DataFrame:
    """The current securities table: one row per portfolio, snapshot and security, as of a micro-batch or the last one."""
    schema = T.StructType([f for f in SCHEMAS["securities_outstanding"].fields] + [T.StructField(BATCH, T.LongType())])
    covered = _compacted_up_to(spark, table_dir)
    base = _read_log(spark, f"{_compacted_dir(table_dir)}/base", schema).where(F.col(BATCH) == covered)
    log = _read_log(spark, table_dir, schema).where(F.col(BATCH) > covered)
    if batch_id is not None:
        log = log.where(F.col(BATCH) <= batch_id)
    return _latest_delivery(base.unionByName(log).drop(BATCH))

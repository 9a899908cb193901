"""Streaming jobs: CSV file ingest, change-feed apply, daily change counts, logged searches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.search_text import VECTOR
from reelhouse.plans import search as K
from reelhouse.plans import updates as U
from reelhouse.plans.normalize import CatalogFrames
from reelhouse.schema import CATALOG_FILE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, SEARCH_LOG_SCHEMA, UPDATE_SCHEMA
from reelhouse.session import ensure_checkpoint_dir
from reelhouse.sources.csv_files import checked_records, split_records
from reelhouse.sources.store import Store
from reelhouse.streaming.common import read_batches, write_batch


def _source(spark: SparkSession, landing: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, mode: str = "append"):
    writer = (stream.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- CSV deliveries ----------------------------------------------------------

PROCESSED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                                 T.StructField("received_at", T.TimestampType()),
                                 T.StructField("good_records", T.LongType()),
                                 T.StructField("bad_records", T.LongType()),
                                 T.StructField("batch_id", T.LongType())])
INGESTED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("file_name", T.StringType()),
                                                    T.StructField("batch_id", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                                  T.StructField("record_number", T.LongType()),
                                  T.StructField("reason", T.StringType()),
                                  T.StructField("field_count", T.IntegerType()),
                                  T.StructField("fields", T.ArrayType(T.StringType())),
                                  T.StructField("batch_id", T.LongType())])


def start_catalog_file_ingest(spark: SparkSession, landing: str, output: str, checkpoint: str,
                              available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Ingest delivered CSV files (rows of file_name, received_at, body) as they land.

    Per micro-batch: files already recorded as processed by an earlier batch
    are skipped (a file is processed once even if delivered again), the rest
    are parsed, and good records, quarantined records and the processed-file
    log are written under ``output``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.dropDuplicates(["file_name"])
        try:
            earlier = read_batches(spark, output, "processed", PROCESSED_SCHEMA).where(
                F.col("batch_id") != batch_id).select("file_name")
            files = files.join(earlier, "file_name", "left_anti")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            # No batch has recorded processed files yet.
        files = files.checkpoint(eager=True)
        good, bad, counts = split_records(files, checked_records(files).checkpoint(eager=True))
        write_batch(good, output, "raw_titles", batch_id)
        write_batch(bad, output, "quarantine", batch_id)
        processed = counts.join(files.select("file_name", "received_at"), "file_name")
        write_batch(processed.select("file_name", "received_at", "good_records", "bad_records"),
                    output, "processed", batch_id)

    return _start(_source(spark, landing, CATALOG_FILE_SCHEMA, max_files), handle, checkpoint, available_now)


def ingested_records(spark: SparkSession, output: str) -> DataFrame:
    """Good records ingested so far, in the raw schema plus file_name."""
    return read_batches(spark, output, "raw_titles", INGESTED_SCHEMA).drop("batch_id")


def ingest_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, "quarantine", QUARANTINE_SCHEMA).drop("batch_id")


# --- change feed -------------------------------------------------------------

UPDATE_QUARANTINE_SCHEMA = T.StructType([T.StructField("update_id", T.LongType()),
                                         T.StructField("show_id", T.StringType()),
                                         T.StructField("bad_date", T.BooleanType()),
                                         T.StructField("bad_duration", T.BooleanType()),
                                         T.StructField("batch_id", T.LongType())])

#: Dataset and table of the store that hold the streamed catalog: the record, the message
#: it came from (NULL for loaded records that no message has touched yet) and its kind.
CATALOG, STATE = "streamed_catalog", "title_state"
STATE_COLUMNS = ("last_update_id", "_sent_at", "_change")


def _publish(store: Store, state: DataFrame) -> None:
    run = store.new_run(CATALOG)
    written = run.write(state, STATE)
    run.publish({STATE: written.count()})


def load_catalog(base: DataFrame, output: str) -> None:
    """Store the catalog that the change feed starts from, unless an earlier start already did."""
    store = Store(base.sparkSession, output)
    if not store.current(CATALOG):
        _publish(store, base.select(*RAW_COLUMNS, F.lit(None).cast("long").alias("last_update_id"),
                                    F.lit(None).cast("timestamp").alias("_sent_at"), F.lit(None).cast("string").alias("_change")))


def upsert_winners(winners: DataFrame, output: str) -> None:
    """Merge one batch's winning messages into the stored catalog.

    A stored row and a message compete by (sent_at, update_id); loaded records
    have no message and lose to any.  Deletes are kept, so that an older upsert
    arriving later cannot bring the title back.  The merged catalog is
    published as a new run: a stop before that leaves the catalog as it was,
    and merging the same messages again changes nothing.
    """
    if winners.isEmpty():
        return
    store = Store(winners.sparkSession, output)
    incoming = winners.select(*RAW_COLUMNS, F.col("update_id").alias("last_update_id"),
                              F.col("sent_at").alias("_sent_at"), F.col("change").alias("_change"))
    record = [c for c in RAW_COLUMNS if c != "show_id"]
    best = F.max(F.struct("_sent_at", "last_update_id", "_change", *record))
    merged = store.read(CATALOG, STATE).unionByName(incoming).groupBy("show_id").agg(best.alias("_m"))
    _publish(store, merged.select("show_id", *[f"_m.{c}" for c in (*record, *STATE_COLUMNS)]))


def start_catalog_updates(spark: SparkSession, landing: str, base: DataFrame, output: str, checkpoint: str,
                          available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Apply change-feed messages to a stored catalog as they arrive.

    The base catalog is stored once under ``output``.  Per micro-batch the
    valid messages are reduced to one winner per title (greatest sent_at, then
    update_id; repeated deliveries cannot change a maximum) and merged into
    the stored catalog; invalid upserts go to the quarantine.  A late message
    competes by its sent_at, so it replaces a newer-arrived one only if it was
    sent later.  Every batch writes the catalog anew, so let large catalogs
    gather many messages per batch.
    """
    ensure_checkpoint_dir(spark)
    load_catalog(base, output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(U.update_quarantine(batch), output, "quarantine", batch_id)
        upsert_winners(U.winning_messages(batch), output)

    return _start(_source(spark, landing, UPDATE_SCHEMA, max_files), handle, checkpoint, available_now)


def current_catalog(spark: SparkSession, output: str) -> DataFrame:
    """The stored catalog without deleted titles (same result as the batch merge)."""
    stored = Store(spark, output).read(CATALOG, STATE)
    return (stored.where(F.col("_change").isNull() | (F.col("_change") == "upsert"))
            .select(*RAW_COLUMNS, "last_update_id"))


def update_quarantine_log(spark: SparkSession, output: str) -> DataFrame:
    return (read_batches(spark, output, "quarantine", UPDATE_QUARANTINE_SCHEMA)
            .drop("batch_id").dropDuplicates(["update_id"]))


# --- search index ------------------------------------------------------------

INDEX_CHANGE_SCHEMA = T.StructType([T.StructField("show_id", T.StringType()), T.StructField("sent_at", T.TimestampType()),
                                    T.StructField("update_id", T.LongType()), T.StructField("change", T.StringType()),
                                    T.StructField("batch_id", T.LongType())])
VECTOR_SEGMENT_SCHEMA = T.StructType([T.StructField("show_id", T.StringType()), T.StructField("search_vector", VECTOR),
                                      T.StructField("batch_id", T.LongType())])
POSTING_SEGMENT_SCHEMA = T.StructType([T.StructField("term", T.StringType()), T.StructField("show_id", T.StringType()),
                                       T.StructField("positions", T.ArrayType(T.IntegerType())), T.StructField("batch_id", T.LongType())])


def _latest_changes(spark: SparkSession, output: str) -> DataFrame:
    """The change that each title's index entries follow, and the batch that holds them."""
    try:
        log = read_batches(spark, output, "index_changes", INDEX_CHANGE_SCHEMA)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], INDEX_CHANGE_SCHEMA)
    best = log.groupBy("show_id").agg(F.max(F.struct("sent_at", "update_id", "change", "batch_id")).alias("_w"))
    return best.select("show_id", "_w.*")


def start_search_index_updates(spark: SparkSession, landing: str, output: str, checkpoint: str,
                               available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep a search index current as change messages arrive.

    Each micro-batch adds a segment with the vectors and postings of the titles
    it really changes; nothing else is stemmed or rewritten.  The segment counts
    once its list of changed titles is written, which is last, so a search sees
    a title's old or new terms and never a mix, and a stop loses nothing.
    """
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = _latest_changes(spark, output)
        if not known.where(F.col("batch_id") == batch_id).isEmpty():
            return  # run again after a stop: its segment is complete
        known = known.select("show_id", F.struct("sent_at", "update_id").alias("_known"))
        changed = (U.winning_messages(batch).join(known, "show_id", "left")
                   .where(F.col("_known").isNull() | (F.struct("sent_at", "update_id") > F.col("_known"))).drop("_known")
                   .checkpoint(eager=True))
        titles = CatalogFrames(changed.where("change = 'upsert'").select(*RAW_COLUMNS)).titles
        vectors = K.search_terms(titles).checkpoint(eager=True)
        write_batch(vectors, output, "search_terms", batch_id)
        write_batch(K.search_postings(vectors), output, "search_postings", batch_id)
        write_batch(changed.select("show_id", "sent_at", "update_id", "change"), output, "index_changes", batch_id)

    return _start(_source(spark, landing, UPDATE_SCHEMA, max_files), handle, checkpoint, available_now)


def _current_entries(spark: SparkSession, base: DataFrame, output: str, table: str, schema: T.StructType) -> DataFrame:
    changes = _latest_changes(spark, output)
    untouched = base.join(changes.select("show_id"), "show_id", "left_anti")
    if changes.isEmpty():
        return untouched.select(*base.columns)
    segments = read_batches(spark, output, table, schema)
    current = segments.join(changes.where("change = 'upsert'").select("show_id", "batch_id"), ["show_id", "batch_id"])
    return untouched.select(*base.columns).unionByName(current.select(*base.columns))


def current_search_postings(spark: SparkSession, base: DataFrame, output: str) -> DataFrame:
    """The postings of the index built before the stream (``base``) with all changes since."""
    return _current_entries(spark, base, output, "search_postings", POSTING_SEGMENT_SCHEMA)


def current_search_terms(spark: SparkSession, base: DataFrame, output: str) -> DataFrame:
    """The search vectors of the index built before the stream (``base``) with all changes since."""
    return _current_entries(spark, base, output, "search_terms", VECTOR_SEGMENT_SCHEMA)


# --- daily change counts -----------------------------------------------------

COUNTS_SCHEMA = T.StructType([T.StructField("sent_day", T.DateType()), T.StructField("change", T.StringType()),
                              T.StructField("messages", T.LongType()), T.StructField("batch_id", T.LongType())])


def start_daily_change_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                              available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep distinct-message counts per UTC sent day and kind as the feed streams in.

    Repeated deliveries are dropped by their ``update_id``.  There is no
    watermark: a message that reaches the stream weeks late, in whatever
    order, still counts in its sent day, and a repeat is known however late it
    comes.  So the state keeps one id per message, spread over the shuffle
    partitions, and one row per day and kind.  Each batch writes the counts it
    changed.
    """
    stream = (_source(spark, landing, UPDATE_SCHEMA, max_files)
              .dropDuplicates(["update_id"])
              .groupBy(U.utc_day("sent_at").alias("sent_day"), "change")
              .agg(F.count(F.lit(1)).alias("messages")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, "counts", batch_id)

    return _start(stream, handle, checkpoint, available_now, mode="update")


def daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Latest count of each (sent_day, change): the row of its most recent batch."""
    log = read_batches(spark, output, "counts", COUNTS_SCHEMA)
    latest = log.groupBy("sent_day", "change").agg(F.max(F.struct("batch_id", "messages")).alias("_l"))
    return latest.select("sent_day", "change", F.col("_l.messages").alias("messages"))


# --- logged searches ---------------------------------------------------------

ANSWER_SCHEMA = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("term_count", T.IntegerType()),
                              T.StructField("match_count", T.LongType()), T.StructField("batch_id", T.LongType())])


def start_search_answers(spark: SparkSession, landing: str, postings: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = None,
                         counts: DataFrame | None = None) -> StreamingQuery:
    """Answer logged searches as they arrive against a stored postings table and its term counts (stream-static)."""
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(K.search_log_answers(batch, postings, counts), output, "answers", batch_id)

    return _start(_source(spark, landing, SEARCH_LOG_SCHEMA, max_files), handle, checkpoint, available_now)


def search_answers(spark: SparkSession, output: str) -> DataFrame:
    """One answer per query id (a query delivered twice is answered once)."""
    log = read_batches(spark, output, "answers", ANSWER_SCHEMA)
    first = log.groupBy("query_id").agg(F.min(F.struct("batch_id", "term_count", "match_count")).alias("_a"))
    return first.select("query_id", F.col("_a.term_count").alias("term_count"),
                        F.col("_a.match_count").alias("match_count"))

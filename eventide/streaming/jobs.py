"""Checkpointed Structured Streaming jobs.

Every job reads its input with ``readStream`` and a declared schema, applies
the same DataFrame functions as the batch path, and writes through sinks that
resume from their checkpoint after a stop without losing or repeating output:

* ingest outputs (event store, reading store, quarantine tables), written per
  micro-batch under the batch id after one classification of the batch, so a
  replay rewrites only its own files;
* file sinks (exactly once through the sink's commit log) for the fan-out copies;
* partial aggregates, where late rows may still change the result (rollups, live
  metrics, alert windows): each batch adds its own, reads group them per key.

``run_*`` functions process what is available now (``availableNow``) and
return; on a cluster the same writers run with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import alerts as A
from eventide.operators import ingest as I
from eventide.operators import readings as R
from eventide.session import count_files, is_directory, list_names, path_exists
from eventide.sources.batches import BatchTable
from eventide.sources.event_store import event_table
from eventide.sources.messages import json_object_rows
from eventide.sources.reading_store import reading_table
from eventide.streaming.aggregates import Aggregates


# A micro-batch takes at most so much input, however much has gathered while a stream stood still.
BYTES_PER_BATCH = 16 << 30


def run_available(writer) -> None:
    """Start a stream that processes what is available now, and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet`` read as a stream with a declared schema.

    The table may be a folder of part files (new files are picked up as they
    land) or a single file.  When it holds fewer files than the cluster has
    cores, rows are redistributed so per-row parsing uses every core; a table of
    many files keeps its natural splits.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    # The source takes one limit or the other.
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if is_directory(spark, path):
        stream = reader.parquet(path)
        files = count_files(spark, f"{path}/*.parquet")
    else:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
        files = 1
    if files < spark.sparkContext.defaultParallelism:
        stream = stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def stream_folder(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Every Parquet file of a folder (for instance a file sink's output) as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _append(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None, fmt: str = "parquet"):
    writer = df.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available(writer)


# ---------------------------------------------------------------------------
# Ingest


def run_ingest_events(raw_stream: DataFrame, out: str) -> None:
    """Posted messages to the event store ``out``: events and collectd metric records, and a quarantine table of each.

    Each message is parsed once.  A micro-batch owns its folder, so a replay writes the same rows again.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        items = I.message_items(batch).persist()
        try:
            events, records = I.classify_event_items(items), I.classify_collectd_items(items)
            accepted = F.col("reason").isNull()
            stored = events.filter(accepted).select(*I.EVENT_COLUMNS[:-1], F.col("item").alias("body")).unionByName(
                records.filter(accepted).select(*I.COLLECTD_COLUMNS, I.utc_date(F.col("event_ts")).alias("event_date")),
                allowMissingColumns=True,
            )
            # Spark decides how many tasks write a busy collection, and joins small partitions.
            event_table(out).write(stored.hint("rebalance", "collection", "event_date"), batch_id)
            for name, rows in (("rejects", events), ("metric_rejects", records)):
                refused = rows.filter(~accepted).select("msg_id", "elem", "reason")
                refused.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
        finally:
            items.unpersist()

    run_available(raw_stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/_checkpoints/ingest"))


def run_ingest_readings(readings_stream: DataFrame, sensors: DataFrame, out: str) -> None:
    """Sensor readings to the reading store ``out`` and a quarantine table.

    The registry is a static DataFrame joined to every micro-batch.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = R.classify_readings(batch, sensors).persist()
        try:
            stored = classified.filter(F.col("reason").isNull()).select(*R.STORED_COLUMNS)
            reading_table(out).write(stored.hint("rebalance", "date").sortWithinPartitions("date", "id"), batch_id)
            rejects = classified.filter(F.col("reason").isNotNull()).select("arrival_seq", "reason")
            rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
        finally:
            classified.unpersist()

    run_available(readings_stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/_checkpoints/readings"))


TOPIC_READING_SCHEMA = "sensor_name string, id string, date date, measurement_time timestamp, measurement_value double"


def topic_reading_table(out: str) -> BatchTable:
    return BatchTable(out, "readings", "topic", TOPIC_READING_SCHEMA, ("date",))


def run_topic_readings(messages: DataFrame, out: str) -> None:
    """Readings that arrive as the JSON values of a topic's messages, to a table by date.

    ``messages`` needs a ``value`` (text or bytes); keys play no part.  Values that
    aren't JSON objects go to the table ``unreadable`` and don't stop the stream.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        # Each write reads the messages itself: held in memory, a task's share would be many times its size in the topic.
        rows = json_object_rows(batch, TOPIC_READING_SCHEMA)
        readings = rows.filter(F.col("row").isNotNull()).select("row.*")
        topic_reading_table(out).write(readings.hint("rebalance", "date"), batch_id)
        rows.filter(F.col("row").isNull()).select("value").write.mode("overwrite").parquet(f"{out}/unreadable/batch_id={batch_id}")

    run_available(messages.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/_checkpoints/topic"))


# ---------------------------------------------------------------------------
# Aggregates


def latest_table(out: str) -> Aggregates:
    """Stored readings by sensor and second; the latest arrival wins."""
    schema = "id string, measurement_time timestamp, date date, arrival_seq bigint, sensor_name string, measurement_value double"
    return Aggregates(
        BatchTable(out, "latest", "latest", schema, ("date",)), ("id", "measurement_time"), {"arrival_seq": "max"},
        latest=("sensor_name", "measurement_value"), latest_by="arrival_seq",
    )


def run_latest_reading(stored_stream: DataFrame, out: str) -> Aggregates:
    table = latest_table(out)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.select("id", "measurement_time", "date", "arrival_seq", "sensor_name", "measurement_value"), batch_id)

    run_available(stored_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{out}/_checkpoints/latest"))
    return table


def rollup_table(out: str) -> Aggregates:
    schema = (
        "id string, window_start timestamp, date date, sensor_name string, measurement_time timestamp, "
        "min double, max double, count bigint, sum double"
    )
    return Aggregates(
        BatchTable(out, "rollups", "rollups", schema, ("date",)), ("id", "window_start"),
        {"sensor_name": "any", "measurement_time": "max", "min": "min", "max": "max", "count": "sum", "sum": "sum"},
    )


def run_sensor_rollup(stored_stream: DataFrame, out: str, seconds: int = R.ROLLUP_SECONDS) -> Aggregates:
    """15-second rollups upserted per micro-batch; late readings update their window."""
    table = rollup_table(out)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.add(R.rollup_partials(batch, seconds), batch_id)

    run_available(stored_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{out}/_checkpoints/rollups"))
    return table


def metric_table(out: str) -> Aggregates:
    schema = "window_start timestamp, date date, doc_count bigint, count bigint, min double, max double, sum double"
    return Aggregates(
        BatchTable(out, "metric", "metric", schema, ("date",)), ("window_start",),
        {"doc_count": "sum", "count": "sum", "min": "min", "max": "max", "sum": "sum"},
    )


def metric_partials(events: DataFrame, field_number, seconds: int) -> DataFrame:
    x = field_number.cast("double")
    return (
        events.select(A.window_start(F.col("event_ts"), seconds).alias("window_start"), x.alias("x"))
        .groupBy("window_start")
        .agg(
            F.count("*").alias("doc_count"),
            F.count("x").alias("count"),
            F.min("x").alias("min"),
            F.max("x").alias("max"),
            F.sum("x").alias("sum"),
        )
        .withColumn("date", I.utc_date(F.col("window_start")))
    )


def run_live_metric(events_stream: DataFrame, value, out: str, seconds: int = A.WINDOW_SECONDS) -> Aggregates:
    """A dashboard metric per tumbling interval, upserted as intervals fill."""
    table = metric_table(out)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.add(metric_partials(batch, value, seconds), batch_id)

    run_available(events_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{out}/_checkpoints/metric"))
    return table


def term_table(out: str) -> Aggregates:
    schema = "window_start timestamp, term string, date date, count bigint"
    return Aggregates(BatchTable(out, "terms", "terms", schema, ("date",)), ("window_start", "term"), {"count": "sum"})


def run_live_terms(events_stream: DataFrame, terms, out: str, seconds: int = A.WINDOW_SECONDS) -> Aggregates:
    """Term counts per tumbling interval (each distinct term once per event), upserted as intervals fill.

    Read the current top terms of every interval with :func:`live_top_terms`.
    A live match count is :func:`run_live_metric` with a value that is 1 for
    matching events (its ``count``).
    """
    table = term_table(out)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        partials = (
            batch.select(A.window_start(F.col("event_ts"), seconds).alias("window_start"), F.array_distinct(terms).alias("t"))
            .select("window_start", F.explode("t").alias("term"))
            .groupBy("window_start", "term")
            .agg(F.count("*").alias("count"))
            .withColumn("date", I.utc_date(F.col("window_start")))
        )
        table.add(partials, batch_id)

    run_available(events_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{out}/_checkpoints/terms"))
    return table


def live_top_terms(spark: SparkSession, table: Aggregates, k: int = 10) -> DataFrame:
    """The ``k`` most frequent terms of every interval so far: ``window_start, term, count, rank``."""
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("term"))
    ranked = table.read(spark).select("window_start", "term", "count").withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k)


# ---------------------------------------------------------------------------
# Alerts


def alert_state_table(out: str) -> Aggregates:
    schema = f"rule_id string, window_start timestamp, date date, {A.PARTIAL_SCHEMA}"
    return Aggregates(BatchTable(out, "state", "alerts", schema, ("date",)), tuple(A.PARTIAL_KEYS), A.PARTIAL_MERGES)


def _at(micros: int):
    return F.timestamp_micros(F.lit(micros))


def _fired(
    spark: SparkSession,
    state: Aggregates,
    rules: DataFrame,
    after: int | None,
    upto: int,
    seconds: int,
    touched: DataFrame | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """The firing windows that end in ``(after, upto]`` (epoch micros) and, when given, the
    ``touched`` windows before them that a late row of batch ``batch_id`` has just updated."""
    step = seconds * 1_000_000
    closed_until = F.col("window_start") <= _at(upto - step)
    dates = F.col("date") <= F.to_date(_at(upto - step))
    if after is not None:
        dates = dates & (F.col("date") >= F.to_date(_at(after)))
    newly_closed = F.col("window_start") >= _at(after) if after is not None else F.lit(True)
    candidates = state.read(spark, dates, batch_id).filter(closed_until & newly_closed)
    if touched is not None and after is not None:
        touched_dates = [r[0] for r in touched.select("date").distinct().collect()]
        late = (
            state.read(spark, F.col("date").isin(touched_dates), batch_id)
            .join(touched.select(*A.PARTIAL_KEYS).distinct(), A.PARTIAL_KEYS, "left_semi")
            .filter(closed_until & ~newly_closed)
        )
        candidates = candidates.unionByName(late)
    return A.fire(candidates.drop("date"), rules, seconds)


def _emit(spark: SparkSession, fired: DataFrame, out: str, tag: str) -> None:
    """Write, as emission ``tag``, the firing windows that no other emission holds."""
    if path_exists(spark, f"{out}/alerts"):
        # Windows emitted by other emissions; this emission's own earlier attempt is replaced.
        others = spark.read.parquet(f"{out}/alerts").filter(F.col("emit") != tag)
        fired = fired.join(others.select(*A.PARTIAL_KEYS), A.PARTIAL_KEYS, "left_anti")
    # Each emission owns its folder; a replay of the same batch rewrites only that folder.
    fired.write.mode("overwrite").parquet(f"{out}/alerts/emit={tag}")


_PROGRESS_SCHEMA = "batch_id long, max_event_us long, emitted_through_us long"


def _progress(spark: SparkSession, out: str, batch_id: int | None = None) -> tuple[int | None, int | None]:
    """Latest event time seen and emission bound so far.

    Each record is cumulative, so the previous batch's record suffices; where it
    is missing, and at a drain, every record is read once.
    """
    path = f"{out}/progress"
    previous = f"{path}/batch={batch_id - 1}" if batch_id else None
    if previous is not None and path_exists(spark, previous):
        source = spark.read.schema(_PROGRESS_SCHEMA).parquet(previous)
    elif path_exists(spark, path):
        source = spark.read.parquet(path)
    else:
        return None, None
    row = source.agg(F.max("max_event_us"), F.max("emitted_through_us")).first()
    return row[0], row[1]


def _record(spark: SparkSession, out: str, batch_id: int, seen: int, emitted: int) -> None:
    row = spark.createDataFrame([(batch_id, seen, emitted)], _PROGRESS_SCHEMA)
    row.write.mode("overwrite").parquet(f"{out}/progress/batch={batch_id}")


def run_alert_stream(
    raw_stream: DataFrame,
    rules: DataFrame,
    out: str,
    lateness_seconds: int = 6 * 3600,
    seconds: int = A.WINDOW_SECONDS,
    drain: bool = True,
) -> None:
    """Evaluate alert rules on the event stream; each firing window is appended once.

    Micro-batches fold per-rule window partials into a state table.  A window is
    emitted when the event-time watermark (latest event time seen minus
    ``lateness_seconds``) passes its end, so late rows inside the lateness still
    count.  Each emission is written under its batch id, so a replayed batch
    rewrites rather than repeats.

    ``drain`` also writes the firing windows that are still open once the
    available input is processed (end of a replay or a planned stop).  These are
    provisional: the next drain evaluates all open windows anew, with the rows
    that came since, and its result takes the place of the last one's.
    """
    spark = raw_stream.sparkSession
    state = alert_state_table(out)
    step = seconds * 1_000_000

    def process(batch: DataFrame, batch_id: int) -> None:
        events = A.alert_events(I.accepted_events(batch), I.collectd_records(batch))
        partials = A.window_partials(events, rules, seconds).withColumn("date", I.utc_date(F.col("window_start")))
        fresh = state.add(partials, batch_id)
        seen, emitted = _progress(spark, out, batch_id)
        # The latest event time of the batch, to the window: the end of its last window of current events.
        last_start = fresh.filter(F.col("events") > 0).agg(F.max(F.unix_micros("window_start"))).first()[0]
        batch_max = None if last_start is None else last_start + step
        latest = max([t for t in (seen, batch_max) if t is not None], default=None)
        if latest is None:
            return
        upto = (latest - lateness_seconds * 1_000_000) // step * step
        upto = upto if emitted is None else max(upto, emitted)
        _emit(spark, _fired(spark, state, rules, emitted, upto, seconds, fresh, batch_id), out, f"b{batch_id}")
        _record(spark, out, batch_id, latest, upto)

    run_available(raw_stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/_checkpoints/alerts"))
    if drain:
        _, emitted = _progress(spark, out)
        last = state.read(spark).agg(F.max(F.unix_micros("window_start"))).first()[0]
        if last is not None:
            number = 1 + max(_drains(spark, out), default=0)
            _fired(spark, state, rules, emitted, last + step, seconds).write.parquet(f"{out}/open_alerts/drain={number}")


def _drains(spark: SparkSession, out: str) -> list[int]:
    """The numbers of the drains whose provisional alerts were begun."""
    path = f"{out}/open_alerts"
    return [int(name.split("=")[1]) for name in list_names(spark, path)] if path_exists(spark, path) else []


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every alert so far, one per rule and window: those of closed windows and the last drain's provisional ones."""
    schema = "rule_id string, window_start timestamp, window_end timestamp, observed double, threshold double"
    path = f"{out}/alerts"
    closed = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    closed = closed.select(*A.ALERT_COLUMNS)
    done = [n for n in _drains(spark, out) if path_exists(spark, f"{out}/open_alerts/drain={n}/_SUCCESS")]
    if not done:
        return closed
    still_open = spark.read.schema(schema).parquet(f"{out}/open_alerts/drain={max(done)}")
    return closed.unionByName(still_open.join(closed.select(*A.PARTIAL_KEYS), A.PARTIAL_KEYS, "left_anti"))


# ---------------------------------------------------------------------------
# Fan-out


def run_event_fanout(events_stream: DataFrame, out: str) -> None:
    """Copy every event with its channel to a topic and to an archive.

    The message bus is modelled as a JSON-lines folder (a Kafka sink takes the
    same DataFrame with ``format("kafka")``); the archive is Parquet.  Each sink
    is its own streaming query with its own checkpoint, so either can stop and
    resume without affecting the other.
    """
    copies = events_stream.select("msg_id", "elem", F.col("collection").alias("channel"), "body")
    _append(copies, f"{out}/topic", f"{out}/_checkpoints/topic", fmt="json")
    _append(copies, f"{out}/archive", f"{out}/_checkpoints/archive")

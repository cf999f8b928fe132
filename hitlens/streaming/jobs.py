"""Streaming jobs: ingest, running aggregates, spike alerts, per-key state.

Every ``start_*`` function takes streaming DataFrames (see
``hitlens.streaming.sources.log_stream``), output and checkpoint folders and
a trigger, starts the queries and returns them. The default trigger
``{"availableNow": True}`` processes what has landed in several micro-batches
and stops. A long-running service passes ``{"processingTime": "1 minute"}``.

State and late rows: running aggregates keep one state row per minute or per
5-minute bucket and, by default, use no watermark, so hits that arrive days
late still update their minute. That state grows with the time span, not
with traffic; pass ``lateness`` (for example ``"3 days"``) to bound it.
Per-session and per-address state grows with the number of keys; on a
cluster use the RocksDB state store provider. No job holds all of a key's rows
of a micro-batch in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from hitlens.functions.flags import declared_positive
from hitlens.functions.timeparts import MICROS_PER_SECOND, utc_date
from hitlens.operators import sequences as S
from hitlens.operators import spikes as K
from hitlens.operators.common import count_true, ratio
from hitlens.operators.iforest import IsolationForestModel
from hitlens.plans.ingest import TYPED_COLUMNS
from hitlens.streaming.sinks import Changelog

DEFAULT_TRIGGER = {"availableNow": True}
#: Earlier spike reports that stay for readers that have not finished.
KEPT_REPORTS = 10

# Functions of this module run in Python workers. Pickling them by value lets
# executors run them even where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _writer(df: DataFrame, checkpoint: str, trigger, mode: str = "append"):
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)))


def wait_for(queries) -> None:
    """Block until every query has stopped; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()


# ---------------------------------------------------------------- ingest

def start_log_ingest(current: DataFrame, legacy: DataFrame, out_dir: str, checkpoint_dir: str,
                     trigger=None) -> list[StreamingQuery]:
    """Append both layouts to ``out_dir/log`` partitioned by date, and rows
    without a readable time to ``out_dir/quarantine``, each exactly once.

    Both inputs must carry ``ts_text`` (``log_stream(..., keep_ts_text=True)``)
    so quarantined rows keep their raw time.
    """
    base, ckpt = out_dir.rstrip("/"), checkpoint_dir.rstrip("/")
    dated = current.unionByName(legacy).withColumn("date", utc_date("ts"))
    good = dated.filter(F.col("ts").isNotNull()).select(*TYPED_COLUMNS)
    bad = dated.filter(F.col("ts").isNull()).drop("date")
    log = (_writer(good, f"{ckpt}/log", trigger).format("parquet").partitionBy("date")
           .option("path", f"{base}/log").start())
    quarantine = (_writer(bad, f"{ckpt}/quarantine", trigger).format("parquet")
                  .option("path", f"{base}/quarantine").start())
    return [log, quarantine]


# ------------------------------------------------------ running aggregates

def _with_lateness(stream: DataFrame, lateness: str | None) -> DataFrame:
    """Bound aggregation state with a watermark when a lateness is given.

    Spark then drops rows arriving later than ``lateness`` behind the newest
    time seen, and forgets the state of buckets older than that. Without it
    every bucket is kept and no late row is lost. The aggregates group by
    ``window(ts, ...)``, which Spark recognises as event time (a derived
    bucket column would not be), and its windows are aligned to the epoch
    like the batch buckets.
    """
    return stream.withWatermark("ts", lateness) if lateness else stream


def minute_page_views(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Running page views per UTC minute of a log stream."""
    stream = _with_lateness(stream, lateness)
    return (stream.filter((F.col("event") == K.PAGE_VIEW) & F.col("ts").isNotNull())
            .groupBy(F.window("ts", "1 minute").alias("_w"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("_w.start").alias("ts"), "requests"))


def start_minute_page_views(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                            trigger=None, lateness: str | None = None) -> list[StreamingQuery]:
    """Keep page views per minute in the changelog ``out_dir``; minutes that
    receive late rows get a new, larger value."""
    log = Changelog(out_dir, ["ts"])
    q = (_writer(minute_page_views(stream, lateness), checkpoint_dir, trigger, "update")
         .foreachBatch(log.write_batch).start())
    return [q]


def interval_features_stream(stream: DataFrame, minutes: int = 5, rsd: float = 0.02,
                             lateness: str | None = None) -> DataFrame:
    """Running 5-minute bucket features; distinct addresses by HyperLogLog++."""
    stream = _with_lateness(stream, lateness)
    is_bot = declared_positive("ua_is_bot")
    agg = (stream.filter(F.col("ts").isNotNull())
           .groupBy(F.window("ts", f"{minutes} minutes").alias("_w"))
           .agg(F.count("ip").alias("requests"),
                F.approx_count_distinct("ip", rsd).cast("long").alias("unique_ips"),
                count_true(is_bot).alias("bot_count"), count_true(~is_bot).alias("human_count")))
    return agg.select(F.col("_w.start").alias("time_interval"), "requests", "unique_ips",
                      ratio(F.col("bot_count"), F.col("bot_count") + F.col("human_count")).alias("bot_ratio"),
                      "bot_count", "human_count")


def start_interval_features(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                            trigger=None, lateness: str | None = None) -> list[StreamingQuery]:
    """Keep 5-minute bucket features in the changelog ``out_dir``."""
    log = Changelog(out_dir, ["time_interval"])
    q = (_writer(interval_features_stream(stream, lateness=lateness), checkpoint_dir, trigger,
                 "update")
         .foreachBatch(log.write_batch).start())
    return [q]


def start_isolation_scoring(stream: DataFrame, model: IsolationForestModel, out_dir: str,
                            checkpoint_dir: str, trigger=None) -> list[StreamingQuery]:
    """Score updated 5-minute buckets with a forest fitted earlier in batch.

    The threshold is the one fitted with the model, so a bucket's flag does
    not depend on which other buckets have arrived.
    """
    log = Changelog(out_dir, ["time_interval"])

    def score(updates: DataFrame, batch_id: int) -> None:
        log.write_batch(model.flag(updates), batch_id)

    q = (_writer(interval_features_stream(stream), checkpoint_dir, trigger, "update")
         .foreachBatch(score).start())
    return [q]


def start_spike_matches(stream: DataFrame, schedule: DataFrame, out_dir: str, checkpoint_dir: str,
                        order: int = K.NEIGHBOUR_ROWS, trigger=None) -> list[StreamingQuery]:
    """After each micro-batch, report every local-maximum minute of the series
    so far with the programmes on air.

    Minute counts go to ``out_dir/minutes``. The full current set of spike
    minutes is written to ``out_dir/spikes`` under the batch id, so a late
    row that turns a spike into a non-spike removes it, and a replayed batch
    rewrites the same set. The series has one row per minute of the time
    span, so recomputing it per batch is bounded.
    """
    base = out_dir.rstrip("/")
    minutes = Changelog(f"{base}/minutes", ["ts"])
    spikes = Changelog(f"{base}/spikes", ["ts"], merge_every=None)

    def report(updates: DataFrame, batch_id: int) -> None:
        minutes.write_batch(updates, batch_id)
        spark = updates.sparkSession
        series = K.local_maxima(minutes.latest(spark), order)
        peaks = series.filter(F.col("local_max").isNotNull())
        matched = K.match_schedule(peaks, schedule).select("ts", "requests", "matched_shows")
        spikes.write_batch(matched, batch_id)
        spikes.remove_before(spark, batch_id - KEPT_REPORTS)

    q = (_writer(minute_page_views(stream), checkpoint_dir, trigger, "update")
         .foreachBatch(report).start())
    return [q]


# --------------------------------------------------------- per-key state

COUNTER_OUTPUT = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("session_id", T.StringType()),
    T.StructField("row_seq", T.LongType()), T.StructField("event_index", T.LongType()),
    T.StructField("page_view_order_number", T.LongType()),
    T.StructField("previous_number", T.LongType()), T.StructField("delta", T.LongType()),
    T.StructField("anomaly_type", T.StringType()),
])
SESSION_END = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("session_id", T.StringType()),
    T.StructField("last_number", T.LongType()), T.StructField("rows", T.LongType()),
])


def start_page_counter_anomalies(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                                 trigger=None) -> list[StreamingQuery]:
    """Write each counter reset and skip once to the table ``out_dir``.

    A micro-batch goes through the batch check, which splits large sessions. Each
    session's last counter and number of rows are kept in the checkpoint folder,
    and the next micro-batch goes on from there. Rows must arrive in ``row_seq``
    order across micro-batches; within one they are sorted.
    """
    keys = ["user_id", "session_id"]
    found = Changelog(out_dir, schema=COUNTER_OUTPUT)
    ends = Changelog(f"{checkpoint_dir.rstrip('/')}/session-ends", keys, SESSION_END)

    def check(rows: DataFrame, batch_id: int) -> None:
        before = ends.latest(rows.sparkSession, before=batch_id)
        last = F.max_by("page_view_order_number", "row_seq").alias("last_number")
        now = rows.groupBy(*keys).agg(last, F.count(F.lit(1)).alias("new_rows"))
        earlier = before.withColumnRenamed("last_number", "earlier_number")
        ends.write_batch(now.join(earlier, keys, "left").select(
            *keys, "last_number", (F.col("new_rows") + F.coalesce("rows", F.lit(0))).alias("rows")), batch_id)
        steps = S.ordered_steps(rows, keys, "row_seq", "page_view_order_number")
        # Only the first row of a session and its breaks need to know what came before the batch.
        delta = F.col("page_view_order_number") - F.col("previous_value")
        some = steps.filter((F.col("event_index") == 0) | (delta < 0) | (delta > 1)).join(earlier, keys, "left")
        found.write_batch(S.counter_breaks(some.withColumns({
            "previous_value": F.coalesce("previous_value", "earlier_number"),
            "event_index": F.col("event_index") + F.coalesce("rows", F.lit(0))})), batch_id)

    return [_writer(S.counter_rows(stream), checkpoint_dir, trigger).foreachBatch(check).start()]


ALERT_OUTPUT = T.StructType([
    T.StructField("ip", T.StringType()), T.StructField("alert_row_seq", T.LongType()),
    T.StructField("alert_ts", T.TimestampType()),
])
ADDRESS_TOTAL = T.StructType([T.StructField("ip", T.StringType()), T.StructField("requests", T.LongType())])
ADDRESS_COUNT = T.StructType([*ADDRESS_TOTAL.fields, T.StructField("earlier", T.LongType())])


def _alert_tables(out_dir: str) -> tuple[Changelog, Changelog]:
    out = out_dir.rstrip("/")
    return Changelog(f"{out}/alerts", schema=ALERT_OUTPUT), Changelog(f"{out}/totals", ["ip"], ADDRESS_TOTAL)


def start_hidden_bot_alerts(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                            threshold: int = 100, trigger=None) -> list[StreamingQuery]:
    """Write each address's alert once to ``out_dir/alerts``, on the row with which its
    count passes ``threshold``, and keep all addresses' running totals in ``out_dir/totals``.

    The alerts count requests for themselves, in the checkpoint folder, so they don't
    depend on how far the totals are.
    """
    ckpt = checkpoint_dir.rstrip("/")
    found, running = _alert_tables(out_dir)
    counted = Changelog(f"{ckpt}/address-counts", ["ip"], ADDRESS_COUNT)

    def alert(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        before = counted.latest(spark, before=batch_id).select("ip", F.col("requests").alias("earlier"))
        earlier = F.coalesce("earlier", F.lit(0))
        counted.write_batch(rows.groupBy("ip").agg(F.count(F.lit(1)).alias("new")).join(before, "ip", "left").select(
            "ip", (F.col("new") + earlier).alias("requests"), earlier.alias("earlier")), batch_id)
        passing = (spark.read.schema(ADDRESS_COUNT).parquet(counted.batch_path(batch_id))
                   .filter((F.col("earlier") <= threshold) & (F.col("requests") > threshold))
                   .select("ip", (threshold + 1 - F.col("earlier")).alias("nth")))
        # No alert needs more of an address's rows, so most stay where they are read.
        nth = F.row_number().over(Window.partitionBy("ip").orderBy("row_seq"))
        first = rows.withColumn("nth", nth).filter(F.col("nth") <= threshold + 1)
        found.write_batch(first.join(passing, ["ip", "nth"]).select(
            "ip", F.col("row_seq").alias("alert_row_seq"), F.col("ts").alias("alert_ts")), batch_id)

    known = stream.filter(F.col("ip").isNotNull())
    alerts = _writer(known.select("ip", "row_seq", "ts"), f"{ckpt}/alerts", trigger).foreachBatch(alert).start()
    counts = known.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    totals = _writer(counts, f"{ckpt}/totals", trigger, "update").foreachBatch(running.write_batch).start()
    return [alerts, totals]


BURST_STATE = T.StructType([T.StructField("alerted", T.BooleanType()), T.StructField("times", T.BinaryType())])


def _bursts(times: np.ndarray, limit: int, length: int) -> bool:
    """Whether more than ``limit`` of the times lie within ``length``."""
    times = np.sort(times)
    return len(times) > limit and bool((times[limit:] - times[:-limit] < length).any())


def _until_burst(rows: np.ndarray, limit: int, length: int) -> tuple[np.ndarray, bool]:
    """The rows (file position, time) in file order, up to the one that makes them a burst, if any does."""
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    if not _bursts(rows[:, 1], limit, length):
        return rows, False
    calm, burst = limit, len(rows)
    while burst - calm > 1:
        middle = (calm + burst) // 2
        calm, burst = (calm, middle) if _bursts(rows[:middle, 1], limit, length) else (middle, burst)
    return rows[:burst], True


def _burst_watcher(limit: int, seconds: int, with_timer: bool):
    length = seconds * 1_000_000

    def watch(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        alerted, kept = state.get if state.exists else (False, b"")
        if state.hasTimedOut:
            state.remove()
            return
        if alerted:
            return
        # Rows seen earlier come before all others. While an address is calm, it has few rows in any minute.
        times = np.frombuffer(kept, np.int64)
        rows = np.stack([np.full(len(times), -1), times], axis=1)
        for pdf in batches:
            at = pdf["at"].to_numpy(np.int64)
            rows, alerted = _until_burst(np.concatenate([rows, np.stack([pdf["row_seq"].to_numpy(np.int64), at], axis=1)]), limit, length)
        if alerted:
            state.update((True, b""))
            yield pd.DataFrame({"ip": [key[0]], "alert_row_seq": rows[-1:, 0], "alert_ts": pd.to_datetime(rows[-1:, 1], unit="us", utc=True)})
            return
        times = rows[:, 1]
        if with_timer:
            watermark = state.getCurrentWatermarkMs()
            times = times[times > watermark * 1000 - length]
            state.setTimeoutTimestamp(max(int(times.max(initial=0)) // 1000, watermark) + seconds * 1000)
        state.update((False, times.tobytes()))
    return watch


def burst_alert_stream(stream: DataFrame, limit: int = 100, seconds: int = 60, lateness: str | None = None) -> DataFrame:
    """One alert per address, on the row with which more than ``limit`` of its requests lie within ``seconds``.

    Late rows count at their own time. The state has the times of an address's rows
    until it alerts. With ``lateness``, rows later than that are dropped, and a timer
    removes the times that no row can meet any more.
    """
    if limit < 1 or seconds < 1:
        raise ValueError("limit and seconds must be positive")
    rows = _with_lateness(stream.filter("ip is not null and ts is not null").select("ip", "row_seq", "ts"), lateness)
    return rows.withColumn("at", F.unix_micros("ts")).groupBy("ip").applyInPandasWithState(
        _burst_watcher(limit, seconds, lateness is not None), ALERT_OUTPUT, BURST_STATE, "append",
        GroupStateTimeout.EventTimeTimeout if lateness else GroupStateTimeout.NoTimeout)


def first_bursts(rows: DataFrame, limit: int, seconds: int) -> DataFrame:
    """The row with which each address first has more than ``limit`` rows within ``seconds``, as ``ip, alert_row_seq, alert_ts``.

    ``rows`` has ``ip, row_seq, at``, with times in microseconds. Rows without a ``row_seq``
    were read before all others. Each period of ``seconds`` is looked at together with the
    next one, so an address of any size spreads over many tasks.
    """
    length = seconds * MICROS_PER_SECOND
    period = F.col("at") - F.pmod("at", F.lit(length))
    # Once a period has one row more than the limit, the address has burst, and later rows don't matter.
    read = F.row_number().over(Window.partitionBy("ip", "period").orderBy("row_seq"))
    early = rows.withColumn("period", period).withColumn("nth", read).filter(F.col("nth") <= limit + 1)
    both = early.withColumn("begins", F.explode(F.array("period", F.col("period") - length)))
    periods = Window.partitionBy("ip", "begins")
    busy = both.withColumn("n", F.count(F.lit(1)).over(periods)).filter(F.col("n") > limit)
    ahead = periods.orderBy("at").rangeBetween(0, length - 1)
    within = busy.select("ip", F.collect_list(F.struct("row_seq", "at")).over(ahead).alias("within")).filter(F.size("within") > limit)
    return (within.groupBy("ip").agg(F.min(F.sort_array("within")[limit]).alias("row"))
            .select("ip", F.col("row.row_seq").alias("alert_row_seq"), F.timestamp_micros("row.at").alias("alert_ts")))


REQUEST_TIME = T.StructType([T.StructField("ip", T.StringType()), T.StructField("at", T.LongType())])


def start_burst_alerts(stream: DataFrame, out_dir: str, checkpoint_dir: str, limit: int = 100, seconds: int = 60,
                       lateness: str | None = None, trigger=None) -> list[StreamingQuery]:
    """Write each address's burst alert once to ``out_dir``; see ``burst_alert_stream``.

    Without ``lateness``, all addresses of a micro-batch are searched at once, and the times of
    calm ones are kept in the checkpoint folder. With it, each address has a state and a timer.
    """
    if lateness:
        alerts = burst_alert_stream(stream, limit, seconds, lateness)
        return [_writer(alerts, checkpoint_dir, trigger).foreachBatch(Changelog(out_dir, schema=ALERT_OUTPUT).write_batch).start()]
    if limit < 1 or seconds < 1:
        raise ValueError("limit and seconds must be positive")
    found = Changelog(out_dir, ["ip"], ALERT_OUTPUT)
    times = Changelog(f"{checkpoint_dir.rstrip('/')}/request-times", schema=REQUEST_TIME)

    def watch(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        alerted = found.latest(spark, before=batch_id).select("ip")
        earlier = times.rows(spark, before=batch_id).join(rows.select("ip").distinct(), "ip", "left_semi")
        seen = rows.unionByName(earlier, allowMissingColumns=True).join(alerted, "ip", "left_anti")
        found.write_batch(first_bursts(seen, limit, seconds), batch_id)
        times.write_batch(rows.select("ip", "at").join(found.latest(spark).select("ip"), "ip", "left_anti"), batch_id)

    rows = stream.filter("ip is not null and ts is not null").select("ip", "row_seq", F.unix_micros("ts").alias("at"))
    return [_writer(rows, checkpoint_dir, trigger).foreachBatch(watch).start()]


def read_burst_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``ip, alert_row_seq, alert_ts`` of the addresses that have alerted."""
    return Changelog(out_dir, schema=ALERT_OUTPUT).rows(spark)


def read_counter_anomalies(spark: SparkSession, out_dir: str) -> DataFrame:
    """The anomalies a counter stream has written; empty before the first one."""
    return Changelog(out_dir, schema=COUNTER_OUTPUT).rows(spark)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alerted address with its alert row and latest total."""
    alerts, totals = _alert_tables(out_dir)
    return alerts.rows(spark).join(totals.latest(spark), "ip")

"""Streaming forms of the change-event operators.

State is kept per key (watcher for ordered operators, watcher and cookie for move
pairing), and results are emitted once the watermark passes them. Events that arrive
later than that leave the stream; they, and those that a stopped stream still holds, are
worked in afterwards by the `corrected_*` functions. These redo only the hours, batches
and cookies that such an event belongs to, so the whole result is that of the batch operators.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from quarry.operators import changes as C
from quarry.operators.changes import REPEAT_FIELDS, pair_group
from quarry.session import ship_with_tasks
from quarry.streaming.sources import read_sink, read_stream, run_to_end, stream_paths

ship_with_tasks(sys.modules[__name__])

FIELDS = REPEAT_FIELDS
SKIP_OUT = ("event_id long, watcher_id long, ts timestamp, event_type string, src_path string, "
            "dest_path string, is_directory boolean, is_synthetic boolean, kept boolean")
SKIP_STATE = "pending string, last string"


def _ms(ts) -> int:
    return int(pd.Timestamp(ts).value // 1_000_000)


def _skip_repeats_state(key, pdfs, state):
    """Buffer a watcher's events; release those at or below the watermark in (ts, event_id)
    order, flagging each as kept unless it equals the previous released event."""
    pending, last = [], None
    if state.exists:
        pending_json, last_json = state.get
        pending = json.loads(pending_json)
        last = json.loads(last_json) if last_json else None
    for pdf in pdfs:
        for r in pdf.to_dict("records"):
            rec = {k: (None if (isinstance(v, float) and pd.isna(v)) else v) for k, v in r.items()}
            rec["ts"] = pd.Timestamp(r["ts"]).isoformat()
            pending.append(rec)
    wm = state.getCurrentWatermarkMs()
    pending.sort(key=lambda r: (r["ts"], r["event_id"]))
    out, keep = [], []
    for r in pending:
        if wm > 0 and _ms(r["ts"]) <= wm:
            sig = [r.get(f) for f in FIELDS]
            r["kept"] = last is None or sig != last
            last = sig
            out.append(r)
        else:
            keep.append(r)
    if keep:
        state.update((json.dumps(keep, default=str), json.dumps(last) if last is not None else None))
        state.setTimeoutTimestamp(max(_ms(keep[0]["ts"]), wm + 1))
    elif last is not None:
        state.update(("[]", json.dumps(last)))
    if out:
        df = pd.DataFrame(out)[["event_id", "watcher_id", "ts", "event_type", "src_path", "dest_path", "is_directory",
                                "is_synthetic", "kept"]]
        df["ts"] = pd.to_datetime(df["ts"], format="ISO8601")
        yield df


def skip_repeats_stream(events: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Stream of released events with a `kept` flag (drop repeats: keep only kept = true)."""
    ev = (events.select("event_id", "watcher_id", F.col("ts").cast("timestamp").alias("ts"), "event_type",
                        "src_path", "dest_path", "is_directory", "is_synthetic")
          .withWatermark("ts", delay))
    return ev.groupBy("watcher_id").applyInPandasWithState(
        _skip_repeats_state, SKIP_OUT, SKIP_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def unseen(events: DataFrame, event_ids: DataFrame) -> DataFrame:
    """Events that a stream has not emitted: late ones and those it still holds."""
    return events.join(event_ids.select("event_id"), "event_id", "left_anti")


def corrected_repeats(events: DataFrame, released: DataFrame) -> DataFrame:
    """Events that don't repeat their watcher's previous one, from a stream's output and all events so far.

    Hours of a watcher with unseen events, and the next hour of each, are judged anew; all others are taken as released.
    """
    events = events.withColumn("ts", F.col("ts").cast("timestamp")).select(*[c for c in released.columns if c != "kept"])
    redone = C.mark_repeats(events, changed=unseen(events, released))
    untouched = released.join(redone.select("event_id"), "event_id", "left_anti")
    return untouched.unionByName(redone).where("kept").drop("kept")


def skip_repeats_job(spark: SparkSession, base_dir: str, sink: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Stream fs_events through repeat removal, then work in what came late or is still buffered."""
    if sink is None:
        sink, checkpoint = stream_paths(spark, "skip_repeats", base_dir)
    run_to_end(skip_repeats_stream(read_stream(spark, base_dir, "fs_events")), sink, checkpoint)
    events = spark.read.parquet(f"{base_dir.rstrip('/')}/fs_events.parquet")
    kept = corrected_repeats(events, read_sink(spark, sink, SKIP_OUT))
    return kept.select("event_id", "watcher_id", F.col("ts").cast("timestamp_ntz").alias("ts"), "event_type",
                       "src_path", "dest_path")


SESSION_OUT = ("watcher_id long, batch_start timestamp, batch_end timestamp, n_events long, "
               "event_ids array<long>")


def debounce_stream(events: DataFrame, interval_seconds: float = 5.0, delay: str = "1 hour") -> DataFrame:
    """Quiet-interval batches per watcher as an event-time session window; each batch is
    emitted once the watermark passes its end."""
    ev = (events.select("watcher_id", "event_id", F.col("ts").cast("timestamp").alias("ts"))
          .withWatermark("ts", delay))
    gap = f"{int(interval_seconds * 1_000_000)} microseconds"
    return (ev.groupBy("watcher_id", F.session_window("ts", gap))
            .agg(F.min("ts").alias("batch_start"), F.max("ts").alias("batch_end"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.sort_array(F.collect_list(F.struct("ts", "event_id"))).alias("ids"))
            .select("watcher_id", "batch_start", "batch_end", "n_events",
                    F.transform("ids", lambda s: s["event_id"]).alias("event_ids")))


def corrected_batches(events: DataFrame, emitted: DataFrame, interval_seconds: float = 5.0) -> DataFrame:
    """Quiet-interval batches of all events, from a stream's output and all events so far.

    An unseen event can extend a batch, join two, or be in none. Unseen events and the emitted batches within an interval of
    one of them are taken apart and batched anew with the batches that these then reach; all others are taken as emitted.
    """
    rest = unseen(events, emitted.select(F.explode("event_ids").alias("event_id"))).select("watcher_id", "event_id", "ts")
    emitted = emitted.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("batch_start", "batch_end")})
    reach = F.expr(f"INTERVAL '{interval_seconds}' SECOND")
    # Both sides are cut into hours, so that a busy watcher's batches aren't compared with all its unseen events.
    hours = F.explode(F.sequence(F.date_trunc("hour", F.col("batch_start") - reach), F.date_trunc("hour", F.col("batch_end") + reach),
                                 F.expr("INTERVAL 1 HOUR"))).alias("hour")
    near = emitted.select("watcher_id", "batch_start", "batch_end", hours).join(
        rest.select("watcher_id", F.date_trunc("hour", "ts").alias("hour"), "ts"), ["watcher_id", "hour"])
    near = near.where((F.col("ts") >= F.col("batch_start") - reach) & (F.col("ts") <= F.col("batch_end") + reach))
    touched = near.select("watcher_id", "batch_start").distinct()
    # Emitted batches lie more than an interval apart, so only unseen events can join them, and each of the joined ones is near one.
    opened = emitted.join(touched, ["watcher_id", "batch_start"], "left_semi").select(F.explode("event_ids").alias("event_id"))
    again = events.join(opened, "event_id", "left_semi").select("watcher_id", "event_id", "ts").unionByName(rest)
    untouched = emitted.join(touched, ["watcher_id", "batch_start"], "left_anti")
    return untouched.unionByName(C.debounce_sessions(again, interval_seconds).select(*emitted.columns))


def debounce_job(spark: SparkSession, base_dir: str, interval_seconds: float = 5.0, sink: str | None = None,
                 checkpoint: str | None = None) -> DataFrame:
    """Stream fs_events into quiet-interval batches, then work in what came late or is still held."""
    if sink is None:
        sink, checkpoint = stream_paths(spark, "debounce_sessions", base_dir, str(interval_seconds))
    run_to_end(debounce_stream(read_stream(spark, base_dir, "fs_events"), interval_seconds), sink, checkpoint)
    events = spark.read.parquet(f"{base_dir.rstrip('/')}/fs_events.parquet")
    return corrected_batches(events, read_sink(spark, sink, SESSION_OUT), interval_seconds)


PAIR_OUT = ("watcher_id long, cookie long, event_type string, src_path string, dest_path string, "
            "is_directory boolean, ts timestamp, from_id long, to_id long")
PAIR_STATE = "pending string"


def _pair_state(key, pdfs, state, max_gap_seconds: float = 0.5):
    """Hold one (watcher, cookie) group until the watermark is max_gap past its last half,
    then pair it greedily and release it."""
    pending = json.loads(state.get[0]) if state.exists else []
    for pdf in pdfs:
        for r in pdf.to_dict("records"):
            r["ts"] = pd.Timestamp(r["ts"]).isoformat()
            pending.append(r)
    wm = state.getCurrentWatermarkMs()
    last_ms = max(_ms(r["ts"]) for r in pending)
    due = last_ms + int(max_gap_seconds * 1000)
    cols = ["watcher_id", "cookie", "event_type", "src_path", "dest_path", "is_directory", "ts", "from_id", "to_id"]
    if wm > 0 and wm >= due:
        state.remove()
        pdf = pd.DataFrame(pending)
        pdf["ts"] = pd.to_datetime(pdf["ts"], format="ISO8601")
        yield pair_group(pdf, max_gap_seconds)[cols]
        return
    state.update((json.dumps(pending, default=str),))
    state.setTimeoutTimestamp(max(due, wm + 1))


def pair_moves_stream(events: DataFrame, delay: str = "1 hour") -> DataFrame:
    halves = C.move_halves(events).withColumn("ts", F.col("ts").cast("timestamp")).withWatermark("ts", delay)
    paired = halves.where(F.col("cookie").isNotNull()).groupBy("watcher_id", "cookie").applyInPandasWithState(
        _pair_state, PAIR_OUT, PAIR_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    # Halves without a cookie never pair: they pass straight through, holding no state.
    return paired.unionByName(C.unpairable(halves))


def corrected_pairs(events: DataFrame, emitted: DataFrame) -> DataFrame:
    """Moves of all events, from a stream's output and all events so far. Cookies with unseen halves are paired anew."""
    key = ["watcher_id", "cookie"]
    used = emitted.select(F.explode(F.array("from_id", "to_id")).alias("event_id")).where("event_id is not null")
    halves = events.where(F.col("event_type").isin("moved_from", "moved_to"))
    rest = unseen(halves, used)
    touched = rest.where("cookie is not null").select(*key).distinct()
    again = halves.join(touched, key, "left_semi").unionByName(rest.where("cookie is null").select(*halves.columns))
    untouched = emitted.join(touched, key, "left_anti").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    return untouched.unionByName(C.pair_moves(again))


def pair_moves_job(spark: SparkSession, base_dir: str, sink: str | None = None,
                   checkpoint: str | None = None) -> DataFrame:
    """Stream move halves into pairs, then work in what came late or is still held."""
    if sink is None:
        sink, checkpoint = stream_paths(spark, "pair_moves", base_dir)
    run_to_end(pair_moves_stream(read_stream(spark, base_dir, "fs_events")), sink, checkpoint)
    events = spark.read.parquet(f"{base_dir.rstrip('/')}/fs_events.parquet")
    return corrected_pairs(events, read_sink(spark, sink, PAIR_OUT)).drop("from_id", "to_id")

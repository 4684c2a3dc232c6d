"""Structured Streaming jobs: live activity totals and live click-window features.

Both read a table folder as a stream of appended Parquet files, keep a
keyed aggregation in checkpointed state (update mode), and hand each
micro-batch to an idempotent upsert sink. A run with ``availableNow``
processes everything present and stops; running again with the same
checkpoint resumes where it stopped and counts nothing twice.

Neither stream sets a watermark: sessions may be backdated without limit and
click rows carry course days, not event times, so no lateness bound would be
safe. State therefore grows with the keys (ids seen; learner-subject-days;
enrolment-days); on a cluster use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_CUTOFF
from ..functions.text import squish
from ..operators import features as feat
from ..operators.activity import daily_subject_minutes
from ..operators.joins import small_side
from ..operators.timer import sessions_from_timer, timer_sessions
from ..sources.bundles import data_key
from ..sources.schemas import ENROLMENT_KEYS
from ..sources.storage import latest_version, stable_path, version_path, write_snapshot
from ..sources.tables import required_present, stream_table
from .sinks import UpsertSink

ACTIVITY_KEY = ["user_id", "subject", "session_date"]


def _run(stream: DataFrame, sink: UpsertSink, checkpoint: str) -> None:
    query = (stream.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: sink.write_batch(df, batch_id))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _run_totals(stream: DataFrame, sink: UpsertSink, checkpoint: str) -> None:
    """Run an aggregation into its totals table and merge old batches of the table."""
    _run(stream, sink, checkpoint)
    sink.merge(stream.sparkSession)


def live_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, de-duplicated sessions aggregated per learner, subject and day (streaming)."""
    sessions = stream_table(spark, data_dir, "study_sessions")
    valid = (sessions.withColumn("subject", squish(F.col("subject")))
             .where(F.col("user_id").isNotNull() & (F.col("duration_minutes") > 0)
                    & F.col("subject").isNotNull() & (F.col("subject") != "")
                    & F.col("session_date").isNotNull())
             .dropDuplicates(["id"]))
    return daily_subject_minutes(valid)


def live_activity(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Run the live activity stream over what has arrived and return the totals table."""
    base = stable_path(spark, "streams", name or f"live_activity-{data_key(data_dir)}")
    sink = UpsertSink(f"{base}/totals", ACTIVITY_KEY)
    _run_totals(live_activity_stream(spark, data_dir), sink, f"{base}/checkpoint")
    out = sink.read(spark)
    if out is None:
        return spark.createDataFrame([], "user_id long, subject string, session_date date, "
                                         "minutes long, sessions long, last_created_at timestamp")
    return out.select(*ACTIVITY_KEY, "minutes", "sessions", "last_created_at")


def _timer_totals(clicks: DataFrame) -> DataFrame:
    """What the timer adds to each learner's subjects and days, from all of their clicks."""
    saved = (sessions_from_timer(timer_sessions(clicks)).withColumn("subject", squish(F.col("subject")))
             .where("subject <> ''"))
    return daily_subject_minutes(saved)


def live_timer_totals(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Daily totals of logged and timer sessions, from both streams as far as they have arrived.

    A late click can change or undo sessions that were counted before, so new
    clicks are added to a stored log, and the logs of the learners they belong
    to are replayed from it. All others keep their totals. The totals name the
    last batch of clicks they cover: after a failure the next run replays the
    learners of every batch since.
    """
    name = name or f"live_timer_totals-{data_key(data_dir)}"
    base = stable_path(spark, "streams", name)
    logged = live_activity(spark, data_dir, f"{name}/logged")
    sink = UpsertSink(f"{base}/clicks", ["event_id"])
    _run(stream_table(spark, data_dir, "timer_events"), sink, f"{base}/clicks_checkpoint")

    stored = latest_version(spark, f"{base}/timer")
    timer = spark.read.parquet(stored) if stored else None
    covered = -1 if timer is None else timer.agg(F.max("covered")).first()[0]
    covered = -1 if covered is None else covered
    batches = sink.parts(spark)
    new = [path for n, path in batches if n > covered]
    if new:
        learners = small_side(spark.read.parquet(*new).select("user_id").distinct())
        clicks = spark.read.parquet(*[path for _, path in batches]).drop("_batch")
        found = _timer_totals(clicks.join(learners, "user_id", "left_semi"))
        if timer is not None:
            found = found.unionByName(timer.drop("covered").join(learners, "user_id", "left_anti"))
        timer = write_snapshot(found.withColumn("covered", F.lit(batches[-1][0])),
                               version_path(f"{base}/timer"))
        sink.merge(spark)
    if timer is None:
        timer = logged.limit(0)
    n = lambda c: F.coalesce(c, F.lit(0))
    timer = timer.select(*ACTIVITY_KEY, F.col("minutes").alias("timer_minutes"),
                         F.col("sessions").alias("timer_sessions"),
                         F.col("last_created_at").alias("last_saved_at"))
    totals = logged.join(timer, ACTIVITY_KEY, "full").select(
        *ACTIVITY_KEY, (n("minutes") + n("timer_minutes")).alias("minutes"),
        (n("sessions") + n("timer_sessions")).alias("sessions"),
        n("timer_minutes").alias("timer_minutes"), n("timer_sessions").alias("timer_sessions"),
        F.greatest("last_created_at", "last_saved_at").alias("last_created_at"))
    return write_snapshot(totals, version_path(f"{base}/totals"))


def daily_clicks_stream(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    kept = stream_table(spark, data_dir, "student_vle").where(required_present("student_vle"))
    if cutoff is not None:
        kept = kept.where(F.col("date") <= cutoff)
    return kept.groupBy(*ENROLMENT_KEYS, "date").agg(
        F.sum("sum_click").cast("long").alias("day_clicks"))


def streaming_click_windows(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF,
                            name: str | None = None) -> DataFrame:
    """Keep per-enrolment, per-day click totals current from the click stream; derive the
    window and engagement features from them."""
    base = stable_path(spark, "streams",
                       name or f"click_windows-{data_key(data_dir)}-cutoff{int(cutoff)}")
    sink = UpsertSink(f"{base}/daily", [*ENROLMENT_KEYS, "date"])
    _run_totals(daily_clicks_stream(spark, data_dir, cutoff), sink, f"{base}/checkpoint")
    daily = sink.read(spark)
    if daily is None:
        daily = spark.createDataFrame([], "code_module string, code_presentation string, "
                                          "id_student long, date int, day_clicks long")
    return feat.click_features_from_daily(daily, cutoff)


def live_click_sessions(spark: SparkSession, data_dir: str, pause: int = 14, name: str | None = None) -> DataFrame:
    """Each enrolment's spells of activity and the silence after them, from the clicks so far.

    The stream keeps clicks per enrolment and day, which bounds its state by the
    length of a course. Spells are read from these days after each run, so a late
    click may lengthen a spell or join two.
    """
    base = stable_path(spark, "streams", name or f"click_sessions-{data_key(data_dir)}")
    sink = UpsertSink(f"{base}/daily", [*ENROLMENT_KEYS, "date"])
    _run_totals(daily_clicks_stream(spark, data_dir), sink, f"{base}/checkpoint")
    daily = sink.read(spark)
    if daily is None:
        daily = spark.createDataFrame([], "code_module string, code_presentation string, "
                                          "id_student long, date int, day_clicks long")
    return write_snapshot(feat.click_spells(daily, pause), version_path(f"{base}/spells"))

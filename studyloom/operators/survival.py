"""How long students stay enrolled, fair to those whose last day is not known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.schemas import COURSE_KEYS, ENROLMENT_KEYS


def withdrawal_survival(labels: DataFrame, clicks: DataFrame) -> DataFrame:
    """The share still enrolled after each day of each course run.

    An enrolment leaves on its ``date_unregistration``. A withdrawal without one
    counts as enrolled up to its latest click and then drops out of the count, so
    it is not taken for a leaver of a certain day (the product-limit estimate).
    All others stay to the last day: the run's length or, where that is unknown,
    its latest click.

    Enrolments are counted by day first, so the running totals read a row per
    run and day, however many students a run has.
    """
    seen = clicks.groupBy(*ENROLMENT_KEYS).agg(F.max("date").alias("last_click"))
    run_seen = seen.groupBy(*COURSE_KEYS).agg(F.max("last_click").alias("run_last_click"))
    left, unknown = F.col("date_unregistration"), F.col("final_result") == "Withdrawn"
    ends = (labels.join(seen, ENROLMENT_KEYS, "left").groupBy(
        *COURSE_KEYS, "module_presentation_length",
        F.when(left.isNotNull(), left).when(unknown, F.coalesce("last_click", F.lit(-1))).alias("end"),
        left.isNotNull().alias("leaves")).agg(F.count("*").alias("n")))
    runs = (ends.groupBy(*COURSE_KEYS)
            .agg(F.max("module_presentation_length").alias("length"),
                 F.sum(F.when(F.col("end").isNull() | (F.col("end") >= 0), F.col("n")).otherwise(0)).alias("start"))
            .join(run_seen, COURSE_KEYS, "left")
            .withColumn("last_day", F.coalesce("length", "run_last_click")).where("last_day >= 0"))
    days = runs.select(*COURSE_KEYS, "start", F.explode(F.sequence(F.lit(0), "last_day")).alias("day"))
    gone = (ends.where("end >= 0").groupBy(*COURSE_KEYS, F.col("end").alias("day"))
            .agg(F.sum("n").alias("gone"), F.sum(F.when(F.col("leaves"), F.col("n")).otherwise(0)).alias("leavers")))
    before = Window.partitionBy(*COURSE_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    to_day = before.rowsBetween(Window.unboundedPreceding, 0)
    counted = (days.join(gone, [*COURSE_KEYS, "day"], "left").fillna(0, ["gone", "leavers"])
               .withColumn("enrolled", F.col("start") - F.coalesce(F.sum("gone").over(before), F.lit(0))))
    stay = F.when(F.col("enrolled") == 0, F.lit(1.0)).otherwise(1 - F.col("leavers") / F.col("enrolled"))
    return counted.withColumn("stay", stay).select(
        *COURSE_KEYS, F.col("day").cast("int").alias("day"), F.col("enrolled").cast("long").alias("enrolled"),
        F.col("leavers").cast("long").alias("leavers"), F.product("stay").over(to_day).alias("still_enrolled"))

"""Study time by the deadline that it prepared for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import keyed_running_totals

KEY = ["user_id", "subject"]


def deadline_preparation(valid_sessions: DataFrame, valid_items: DataFrame) -> DataFrame:
    """What each learner studied for each due date of a subject.

    A session prepares for the next due date of its subject, on its own day or
    later; without one ahead it is left out. Subjects are compared in lower case.

    Sessions and due dates are each reduced to a row per day and read from the
    latest day back, carrying the nearest due date along. The running totals
    split the log of a very active learner over several tasks.
    """
    own = lambda df: df.withColumn("subject", F.lower("subject"))
    days = own(valid_sessions).groupBy(*KEY, F.col("session_date").alias("day")).agg(
        F.sum("duration_minutes").cast("long").alias("minutes"), F.count("*").alias("sessions"))
    due = own(valid_items).groupBy(*KEY, F.col("due_date").alias("day")).agg(F.count("*").alias("items"))
    both = (due.withColumn("nearest", -F.unix_date("day")).unionByName(days, allowMissingColumns=True)
            .withColumn("is_due", F.col("items").isNotNull()).withColumn("one", F.lit(1)))
    # the nearest due date ahead is the earliest so far, so its negative is the largest
    read = keyed_running_totals(both, KEY, [F.desc("day"), F.desc("is_due")], ["one"], maxima=["nearest"])
    studied = (read.where("not is_due and max_nearest is not null")
               .withColumn("due_date", F.date_from_unix_date(-F.col("max_nearest"))))
    week = F.col("day") >= F.date_sub("due_date", 6)
    studied = studied.groupBy(*KEY, "due_date").agg(
        F.sum("minutes").alias("minutes"), F.sum("sessions").alias("sessions"), F.count("*").alias("study_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum(F.when(week, F.col("minutes"))).alias("last_week_minutes"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (due.withColumnRenamed("day", "due_date").join(studied, [*KEY, "due_date"], "left")
            .select(*KEY, "due_date", "items", zero("minutes"), zero("sessions"), zero("study_days"),
                    "first_day", "last_day", zero("last_week_minutes")))

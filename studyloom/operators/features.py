"""Point-in-time course features, one row per enrolment, as of a course-day cutoff.

The cutoff is an inclusive course day (day 0 is the course start). Facts after
it never reach a feature. Fact tables are filtered before any join or
aggregation, so the filter reaches the Parquet scan. Reference tables
(assessments, sites, courses) are broadcast behind a size check. Click
features are computed in two aggregation levels -- per enrolment and day, then
per enrolment -- and clicks per activity type in one, so the shuffles move
partial sums, never raw click rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.schemas import COURSE_KEYS, ENROLMENT_KEYS
from .joins import small_side

AT_RISK_RESULTS = ("Fail", "Withdrawn")

# Activity types of the online-environment sites, in feature-column order.
# Types found in the data beyond these get columns after them, sorted by name.
KNOWN_ACTIVITY_TYPES = (
    "forumng", "homepage", "oucontent", "page", "quiz", "resource", "subpage", "url",
    "glossary", "wiki page", "live-session", "folder", "survey", "data-set",
)
# The eight activity types a stored risk profile carries.
PROFILE_ACTIVITY_TYPES = KNOWN_ACTIVITY_TYPES[:8]


def activity_column(activity_type: str) -> str:
    """Feature column of an activity type: space and hyphen become underscores."""
    return "vle_activity_" + activity_type.replace(" ", "_").replace("-", "_")


def activity_types(vle: DataFrame) -> list[str]:
    """Known types first, then any other type present in the (fixed-size) site table."""
    present = {r[0] for r in vle.select("activity_type").distinct().collect() if r[0] is not None}
    extra = sorted(present - set(KNOWN_ACTIVITY_TYPES))
    return list(KNOWN_ACTIVITY_TYPES) + extra


# ---------------------------------------------------------------------------
# Enrolments and labels

def enrolment_labels(student_info: DataFrame, registration: DataFrame, courses: DataFrame,
                     cutoff: int = 60) -> DataFrame:
    """One labelled row per enrolment with registration facts and course length."""
    students = student_info.dropDuplicates(ENROLMENT_KEYS)
    reg = registration.dropDuplicates(ENROLMENT_KEYS)
    course_len = small_side(courses.dropDuplicates(COURSE_KEYS))
    joined = (students.join(reg, ENROLMENT_KEYS, "left")
              .join(course_len, COURSE_KEYS, "left"))
    return joined.select(
        *ENROLMENT_KEYS, "gender", "region", "highest_education", "imd_band", "age_band",
        "disability", "num_of_prev_attempts", "studied_credits", "final_result",
        "date_registration", "date_unregistration", "module_presentation_length",
        F.col("final_result").isin(*AT_RISK_RESULTS).cast("int").alias("at_risk"),
        F.abs("date_registration").cast("int").alias("registration_days_before_start"),
        (F.col("date_unregistration").isNotNull()
         & (F.col("date_unregistration") <= cutoff)).cast("int")
        .alias("has_unregistered_by_cutoff"),
    )


# ---------------------------------------------------------------------------
# Assessments

def submission_facts(student_assessment: DataFrame, assessments: DataFrame,
                     cutoff: int = 60) -> DataFrame:
    """Distinct submissions made by the cutoff, joined to their assessment."""
    subs = student_assessment.where(F.col("date_submitted") <= cutoff).distinct()
    meta = small_side(assessments.dropDuplicates(["id_assessment"]).select(
        "id_assessment", *COURSE_KEYS, "assessment_type", "date", "weight"))
    j = subs.join(meta, "id_assessment", "left")
    return j.select(
        "id_assessment", "id_student", "date_submitted", "is_banked", "score",
        *COURSE_KEYS, "assessment_type", "date", "weight",
        (F.col("score") * F.col("weight")).alias("weighted_score"),
        (F.col("date").isNotNull() & (F.col("date_submitted") > F.col("date")))
        .cast("int").alias("is_late"),
        (F.col("date") - F.col("date_submitted")).alias("days_before_due"),
    )


def _exact_sum(column) -> F.Column:
    """The sum of doubles with up to nine decimals, the same in any order of the rows."""
    return F.sum(F.col(column).cast("decimal(28,9)")).cast("double")


def assessment_features(facts: DataFrame) -> DataFrame:
    """Submission statistics per enrolment (known assessments only).

    Scores and weights are summed as decimals, so the result does not depend on
    how the input is split or ordered. The weighted mean is divided as decimals
    too (of six places), so rounding never lifts it above the largest score.
    """
    known = facts.where(F.col("code_module").isNotNull())
    agg = known.groupBy(*ENROLMENT_KEYS).agg(
        F.count(F.lit(1)).alias("assessment_submissions"),
        (_exact_sum("score") / F.count("score")).alias("assessment_score_mean"),
        F.min("score").alias("assessment_score_min"),
        F.max("score").alias("assessment_score_max"),
        _exact_sum("weight").alias("assessment_weight_sum"),
        F.coalesce(_exact_sum("weighted_score"), F.lit(0.0)).alias("assessment_weighted_score_sum"),
        F.sum("is_late").cast("long").alias("assessment_late_count"),
        F.avg("days_before_due").alias("assessment_days_before_due_mean"),
        F.sum("is_banked").cast("long").alias("assessment_banked_count"),
    )
    return agg.withColumn(
        "assessment_weighted_score_mean",
        F.when(F.col("assessment_weight_sum") != 0,
               (F.col("assessment_weighted_score_sum").cast("decimal(18,6)")
                / F.col("assessment_weight_sum").cast("decimal(18,6)")).cast("double")))


def assessments_due(assessments: DataFrame, cutoff: int = 60) -> DataFrame:
    """Number of assessments of each course due by the cutoff."""
    return (assessments.dropDuplicates(["id_assessment"])
            .where(F.col("date").isNotNull() & (F.col("date") <= cutoff))
            .groupBy(*COURSE_KEYS).agg(F.count(F.lit(1)).alias("assessments_due_by_cutoff")))


def assessment_completion(features: DataFrame, assessments: DataFrame,
                          cutoff: int = 60) -> DataFrame:
    due = small_side(assessments_due(assessments, cutoff))
    j = (features.select(*ENROLMENT_KEYS, "assessment_submissions")
         .join(due, COURSE_KEYS, "left")
         .fillna(0, subset=["assessments_due_by_cutoff"]))
    return j.select(
        *ENROLMENT_KEYS, "assessment_submissions", "assessments_due_by_cutoff",
        F.when(F.col("assessments_due_by_cutoff") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("assessment_submissions") / F.col("assessments_due_by_cutoff"))
        .alias("assessment_completion_ratio"))


# ---------------------------------------------------------------------------
# Clicks

def click_facts(student_vle: DataFrame, vle: DataFrame, cutoff: int = 60) -> DataFrame:
    """Every click row up to the cutoff with its site's activity type (null if unknown)."""
    sites = small_side(vle.dropDuplicates(["id_site", *COURSE_KEYS])
                       .select("id_site", *COURSE_KEYS, "activity_type"))
    clicks = student_vle.where(F.col("date") <= cutoff)
    return (clicks.join(sites, ["id_site", *COURSE_KEYS], "left")
            .select(*ENROLMENT_KEYS, "id_site", "date", "sum_click", "activity_type"))


def daily_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per enrolment and day."""
    return clicks.groupBy(*ENROLMENT_KEYS, "date").agg(F.sum("sum_click").cast("long").alias("day_clicks"))


def _window_sums(cutoff: int) -> list[Column]:
    d, c = F.col("date"), F.col("day_clicks")

    def within(cond):
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("long")
    return [
        F.sum(c).cast("long").alias("vle_total_clicks"),
        within(d < 0).alias("vle_clicks_pre_course"),
        within((d >= 0) & (d <= 13)).alias("vle_clicks_first_14"),
        within((d >= 0) & (d <= 29)).alias("vle_clicks_first_30"),
        within((d >= cutoff - 13) & (d <= cutoff)).alias("vle_clicks_recent_14"),
    ]


def _engagement() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("vle_active_days"),
        F.avg("day_clicks").alias("vle_mean_clicks_active_day"),
        F.max("day_clicks").alias("vle_max_clicks_active_day"),
    ]


def click_features_from_daily(daily: DataFrame, cutoff: int = 60) -> DataFrame:
    """Window sums and daily engagement from per-(enrolment, day) click totals."""
    return daily.groupBy(*ENROLMENT_KEYS).agg(*_window_sums(cutoff), *_engagement())


def click_windows(student_vle: DataFrame, cutoff: int = 60) -> DataFrame:
    daily = daily_clicks(student_vle.where(F.col("date") <= cutoff))
    return daily.groupBy(*ENROLMENT_KEYS).agg(*_window_sums(cutoff))


def daily_engagement(student_vle: DataFrame, cutoff: int = 60) -> DataFrame:
    daily = daily_clicks(student_vle.where(F.col("date") <= cutoff))
    return daily.groupBy(*ENROLMENT_KEYS).agg(*_engagement())


def activity_pivot(facts: DataFrame, types: list[str], by=tuple(ENROLMENT_KEYS)) -> DataFrame:
    """Clicks per activity type, one column per type (known sites only)."""
    known = facts.where(F.col("activity_type").isNotNull())
    return (known.groupBy(*by).agg(
        *[F.coalesce(F.sum(F.when(F.col("activity_type") == t, F.col("sum_click"))), F.lit(0))
          .cast("long").alias(activity_column(t)) for t in types]))


def click_totals(facts: DataFrame, types: list[str], cutoffs) -> tuple[DataFrame, DataFrame]:
    """Clicks per day, and per activity type, from which ``click_features`` sums up any of the cutoffs.

    An enrolment has many days, so only one number is kept for each. The many columns
    of the types have a row per enrolment and cutoff: the first that counts the clicks.
    """
    first = F.coalesce(*[F.when(F.col("date") <= c, F.lit(int(c))) for c in sorted(cutoffs)])
    return daily_clicks(facts), activity_pivot(facts.withColumn("date", first), types, [*ENROLMENT_KEYS, "date"])


def click_features(daily: DataFrame, by_type: DataFrame, types: list[str], cutoff: int = 60) -> DataFrame:
    """All click features of an enrolment at a cutoff, from the two tables of ``click_totals``."""
    counted = F.col("date") <= cutoff
    pivot = by_type.where(counted).groupBy(*ENROLMENT_KEYS).agg(
        *[F.sum(activity_column(t)).alias(activity_column(t)) for t in types])
    return click_features_from_daily(daily.where(counted), cutoff).join(pivot, ENROLMENT_KEYS, "left")


# ---------------------------------------------------------------------------
# The training frame

ASSESSMENT_COLUMNS = [
    "assessment_submissions", "assessment_score_mean", "assessment_score_min",
    "assessment_score_max", "assessment_weight_sum", "assessment_weighted_score_sum",
    "assessment_late_count", "assessment_days_before_due_mean", "assessment_banked_count",
    "assessment_weighted_score_mean", "assessments_due_by_cutoff",
    "assessment_completion_ratio",
]
CLICK_COLUMNS = [
    "vle_total_clicks", "vle_clicks_pre_course", "vle_clicks_first_14", "vle_clicks_first_30",
    "vle_clicks_recent_14", "vle_active_days", "vle_mean_clicks_active_day",
    "vle_max_clicks_active_day",
]
LABEL_COLUMNS = [
    *ENROLMENT_KEYS, "gender", "region", "highest_education", "imd_band", "age_band",
    "disability", "num_of_prev_attempts", "studied_credits", "final_result",
    "date_registration", "date_unregistration", "module_presentation_length", "at_risk",
    "registration_days_before_start", "has_unregistered_by_cutoff",
]
def click_spells(daily: DataFrame, pause: int = 14) -> DataFrame:
    """Spells of days with clicks, at most ``pause`` days apart, and how long the silence after each was.

    ``daily`` has one row per enrolment and day, so a window holds the days of one
    course. The silence after an enrolment's last spell runs to the latest click of
    anyone in the course run; a spell is closed once it exceeds the pause.
    """
    days = Window.partitionBy(*ENROLMENT_KEYS).orderBy("date")
    new = F.coalesce(F.col("date") - F.lag("date").over(days) > pause, F.lit(True))
    spells = (daily.withColumn("new", new.cast("int")).withColumn("spell_no", F.sum("new").over(days).cast("int"))
              .groupBy(*ENROLMENT_KEYS, "spell_no")
              .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"),
                   F.count("*").alias("active_days"), F.sum("day_clicks").alias("clicks")))
    latest = small_side(daily.groupBy(*COURSE_KEYS).agg(F.max("date").alias("latest")))
    after = F.coalesce(F.lead("first_day").over(Window.partitionBy(*ENROLMENT_KEYS).orderBy("spell_no")), "latest")
    return (spells.join(latest, COURSE_KEYS).withColumn("silent_days", after - F.col("last_day"))
            .select(*ENROLMENT_KEYS, "spell_no", "first_day", "last_day", "active_days", "clicks", "silent_days",
                    (F.col("silent_days") > pause).alias("closed")))


CATEGORICAL_FEATURES = ["code_module", "code_presentation", "gender", "region",
                        "highest_education", "imd_band", "age_band", "disability"]


def training_frame(labels: DataFrame, facts: DataFrame, assessments: DataFrame,
                   clicks: tuple[DataFrame, DataFrame], types: list[str], cutoff: int = 60) -> DataFrame:
    """Every feature left-joined to the labelled enrolments, with zero fills.

    ``clicks`` are the tables of ``click_totals``. All sides are keyed by enrolment,
    so the left joins share one hash partitioning of the enrolment key.
    """
    feats = assessment_features(facts)
    completion = assessment_completion(feats, assessments, cutoff).drop("assessment_submissions")
    type_cols = [activity_column(t) for t in types]
    vle = click_features(*clicks, types, cutoff).select(*ENROLMENT_KEYS, *CLICK_COLUMNS, *type_cols)
    frame = (labels.join(feats, ENROLMENT_KEYS, "left")
             .join(completion, ENROLMENT_KEYS, "left")
             .join(vle, ENROLMENT_KEYS, "left"))
    zero_cols = ASSESSMENT_COLUMNS + CLICK_COLUMNS + type_cols
    label_cols = [F.coalesce(F.col(c), F.lit("Unknown")).alias(c) if c == "imd_band"
                  else F.col(c) for c in LABEL_COLUMNS]
    return frame.select(
        *label_cols,
        *[F.coalesce(F.col(c), F.lit(0).cast(frame.schema[c].dataType)).alias(c)
          for c in zero_cols],
    )


def numeric_features(frame: DataFrame) -> list[str]:
    """The model's numeric inputs, in frame order (40 with the known site types)."""
    skip = set(CATEGORICAL_FEATURES) | {"id_student", "final_result", "date_unregistration",
                                        "at_risk"}
    return [f.name for f in frame.schema.fields if f.name not in skip]

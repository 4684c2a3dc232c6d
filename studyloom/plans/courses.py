"""Course jobs: load the seven course tables and build point-in-time features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_CUTOFF
from ..operators import features as feat
from ..operators import suggestions, survival
from ..sources.schemas import COURSE_TABLES
from ..sources.storage import latest_version, new_path, stable_path, version_path, write_snapshot
from ..sources.tables import check_present, fingerprint, read_checked, read_valid, required_present


def course_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven course tables with declared schemas, rows breaking promises removed."""
    return read_valid(spark, data_dir, COURSE_TABLES)


def read_course_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, rows failing their schema and distinct rows, per course table.

    Each table is grouped on all its columns once (identical rows merge,
    map-side first); the three counts come from that one aggregation.
    """
    check_present(spark, data_dir, COURSE_TABLES)
    parts = []
    for name in COURSE_TABLES:
        df = read_checked(spark, data_dir, name)
        cols = df.columns
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(grouped.agg(
            F.lit(name).alias("table_name"),
            F.sum("_n").cast("long").alias("rows_read"),
            F.coalesce(F.sum(F.when(~(required_present(name) & F.col("fits")), F.col("_n"))), F.lit(0))
            .cast("long").alias("rows_bad"),
            F.count(F.lit(1)).alias("distinct_rows")))
    return reduce(DataFrame.unionByName, parts)


def enrolment_labels(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    t = course_tables(spark, data_dir)
    return feat.enrolment_labels(t["student_info"], t["student_registration"], t["courses"],
                                 cutoff)


def submission_facts(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    t = course_tables(spark, data_dir)
    return feat.submission_facts(t["student_assessment"], t["assessments"], cutoff)


def assessment_features(spark: SparkSession, data_dir: str,
                        cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    t = course_tables(spark, data_dir)
    return feat.assessment_features(
        feat.submission_facts(t["student_assessment"], t["assessments"], cutoff))


def assessment_completion(spark: SparkSession, data_dir: str,
                          cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    t = course_tables(spark, data_dir)
    feats = feat.assessment_features(
        feat.submission_facts(t["student_assessment"], t["assessments"], cutoff))
    return feat.assessment_completion(feats, t["assessments"], cutoff)


def click_facts(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    t = course_tables(spark, data_dir)
    return feat.click_facts(t["student_vle"], t["vle"], cutoff)


def click_windows(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    t = course_tables(spark, data_dir)
    return feat.click_windows(t["student_vle"], cutoff)


def daily_engagement(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    t = course_tables(spark, data_dir)
    return feat.daily_engagement(t["student_vle"], cutoff)


def activity_pivot(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    t = course_tables(spark, data_dir)
    types = feat.activity_types(t["vle"])
    return feat.activity_pivot(feat.click_facts(t["student_vle"], t["vle"], cutoff), types)


def _click_totals(tables: dict[str, DataFrame], cutoffs) -> tuple[DataFrame, DataFrame]:
    clicks = feat.click_facts(tables["student_vle"], tables["vle"], max(cutoffs))
    return feat.click_totals(clicks, feat.activity_types(tables["vle"]), cutoffs)


def build_training_frame(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF,
                         clicks: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The feature table as a plan (not yet written); ``clicks`` are stored click totals, if there are any."""
    t = course_tables(spark, data_dir)
    types = feat.activity_types(t["vle"])
    labels = feat.enrolment_labels(t["student_info"], t["student_registration"], t["courses"],
                                   cutoff)
    facts = feat.submission_facts(t["student_assessment"], t["assessments"], cutoff)
    return feat.training_frame(labels, facts, t["assessments"], clicks or _click_totals(t, [cutoff]), types, cutoff)


def _frame_root(spark: SparkSession, data_dir: str, cutoff: int) -> str:
    key = fingerprint(spark, data_dir, COURSE_TABLES, f"cutoff={int(cutoff)}")
    return stable_path(spark, "features", "risk_training_frame", f"cutoff={int(cutoff)}", key)


def risk_training_frame(spark: SparkSession, data_dir: str,
                        cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Build the feature table and store it as a new version recording its cutoff.

    Versions live under a key of the cutoff and the input files, so readers
    (``feature_table``) only ever reuse a table built from the same inputs.
    """
    frame = build_training_frame(spark, data_dir, cutoff)
    return write_snapshot(frame, version_path(_frame_root(spark, data_dir, cutoff)))


def feature_table(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """The stored feature table for these inputs and cutoff, building it if there is none."""
    latest = latest_version(spark, _frame_root(spark, data_dir, cutoff))
    if latest:
        return spark.read.parquet(latest)
    return risk_training_frame(spark, data_dir, cutoff)


def store_feature_tables(spark: SparkSession, data_dir: str, cutoffs) -> None:
    """Store the feature table of each cutoff that has none, reading the clicks once for all of them."""
    missing = [c for c in dict.fromkeys(cutoffs) if not latest_version(spark, _frame_root(spark, data_dir, c))]
    if len(missing) > 1:
        clicks = tuple(write_snapshot(totals, new_path(spark, "features", "click_totals"))
                       for totals in _click_totals(course_tables(spark, data_dir), missing))
        for cutoff in missing:
            write_snapshot(build_training_frame(spark, data_dir, cutoff, clicks),
                           version_path(_frame_root(spark, data_dir, cutoff)))


def approx_feature_medians(spark: SparkSession, data_dir: str,
                           cutoff: int = DEFAULT_CUTOFF, accuracy: int = 2_000) -> DataFrame:
    """Approximate medians of every numeric feature in one pass over the feature table.

    ``percentile_approx`` keeps a bounded sketch per feature, so no value list
    is ever gathered in one task; its rank error is at most ``n / accuracy``.
    """
    frame = feature_table(spark, data_dir, cutoff)
    cols = feat.numeric_features(frame)
    wide = frame.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m{i}")
                       for i, c in enumerate(cols)],
                     *[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', CAST(m{i} AS DOUBLE), n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {stack}) AS (feature, median_approx, n)")


def course_engagement_summary(spark: SparkSession, data_dir: str,
                              cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Per course run at the cutoff: enrolments, outcome shares and engagement means.

    Read from the stored feature table, one aggregation keyed by course.
    """
    frame = feature_table(spark, data_dir, cutoff)
    submitted = F.col("assessment_submissions") > 0
    return frame.groupBy("code_module", "code_presentation").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.avg(F.col("at_risk").cast("double")).alias("at_risk_share"),
        F.avg(F.col("has_unregistered_by_cutoff").cast("double")).alias("unregistered_share"),
        F.avg(F.col("vle_total_clicks").cast("double")).alias("mean_clicks"),
        F.avg((F.col("vle_total_clicks") == 0).cast("double")).alias("inactive_share"),
        F.avg(F.col("assessment_submissions").cast("double")).alias("mean_submissions"),
        F.avg(F.when(submitted, F.col("assessment_score_mean"))).alias("mean_score"))


def withdrawal_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course run and day, the share of enrolments that have not left by then."""
    t = course_tables(spark, data_dir)
    labels = feat.enrolment_labels(t["student_info"], t["student_registration"], t["courses"])
    return survival.withdrawal_survival(labels, t["student_vle"])


def site_suggestions(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF, n: int = 5) -> DataFrame:
    """Sites for each enrolment to open next, learned from the clicks up to the cutoff."""
    t = read_valid(spark, data_dir, ["student_vle", "vle"])
    run = new_path(spark, "suggestions")
    opened = write_snapshot(suggestions.opened_sites(t["student_vle"].where(F.col("date") <= cutoff), t["vle"]),
                            f"{run}/opened")
    shared = write_snapshot(suggestions.shared_use(opened), f"{run}/shared")
    return suggestions.suggest_sites(opened, shared, t["vle"], n)

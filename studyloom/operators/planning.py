"""Chapter expansion, chapter state and the greedy multi-day study planner.

The planner is sequential within a learner -- each block depends on the
budget left that day, and each day on the progress of the days before -- so
it cannot be a window. It is written as a fold with Spark's higher-order
functions: an outer ``aggregate`` over the plan days and, per day, an inner
``aggregate`` over that day's ranking of the learner's chapters. Everything
runs inside the JVM; parallelism comes from learners. A learner's chapter
array is bounded by the ``item_limit`` upcoming items it is built from.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.scoring import IMPORTANCE_LEVELS, clamp, lookup
from ..functions.text import squish

CHAPTER_STATUSES = ("not_started", "studying", "weak", "complete")
MIN_BLOCK_MINUTES = 15
BREAK_MINUTES = 5
BREAK_AFTER_MINUTES_LEFT = 20
MAX_HEAVY_BLOCKS = 2
FINISHED_MIN_SCORE = 70


# ---------------------------------------------------------------------------
# Chapters

def explode_chapters(items: DataFrame) -> DataFrame:
    """One row per chapter of each item: split on commas and semicolons, squish, drop blanks."""
    pieces = F.filter(F.transform(F.split(F.col("chapters"), "[,;]"), lambda p: squish(p)),
                      lambda p: p != "")
    titles = F.when(F.size(pieces) > 0, pieces).otherwise(F.array(F.col("title")))
    rest = [c for c in items.columns if c not in ("user_id", "id", "title")]
    exploded = items.select("user_id", "id", *rest, F.size(titles).alias("chapters_in_item"),
                            F.posexplode(titles).alias("_i", "_title"))
    no = (F.col("_i") + 1).cast("int")
    return exploded.select(
        "user_id", F.col("id").alias("item_id"), no.alias("chapter_no"),
        F.concat(F.lit("academic:"), F.col("id").cast("string"), F.lit(":chapter:"),
                 no.cast("string")).alias("chapter_id"),
        F.col("_title").alias("title"), *rest, "chapters_in_item")


def _saved(col: str) -> Column:
    """A saved value counts only if it is present and non-zero."""
    c = F.col(f"_saved.{col}")
    return F.when(c.isNotNull() & (c != 0), c)


def chapter_state(upcoming: DataFrame, subject_minutes: DataFrame,
                  progress: DataFrame) -> DataFrame:
    """Derived chapter state, with saved progress overriding the derived values.

    ``upcoming``: positioned valid items; ``subject_minutes``: all-time minutes
    per (user_id, subject); ``progress``: the reconciled saved progress (own
    rows carry the learner's id, shared rows a null id).
    """
    chapters = explode_chapters(upcoming)
    own = progress.where(F.col("user_id").isNotNull()).select(
        "user_id", "chapter_id", F.struct(*[c for c in progress.columns
                                            if c not in ("user_id", "chapter_id")]).alias("_own"))
    shared = progress.where(F.col("user_id").isNull()).select(
        "chapter_id", F.struct(*[c for c in progress.columns
                                 if c not in ("user_id", "chapter_id")]).alias("_shared"))
    j = (chapters.join(subject_minutes.select("user_id", "subject", "total_minutes"),
                       ["user_id", "subject"], "left")
         .join(own, ["user_id", "chapter_id"], "left")
         .join(shared, ["chapter_id"], "left")
         .withColumn("_saved", F.coalesce("_own", "_shared")))
    c = clamp(F.col("confidence_percent"), 0, 100)
    base = clamp(F.ceil(c / 20), 1, 5).cast("int")
    imp = lookup(F.col("importance"), IMPORTANCE_LEVELS, 3)
    m = F.coalesce(F.col("total_minutes"), F.lit(0))
    derived_diff = clamp(6 - base + F.when(imp >= 4, 1).otherwise(0), 1, 5)
    diff = F.coalesce(_saved("difficulty"), derived_diff).cast("int")
    est = F.coalesce(_saved("estimated_total_minutes"), 25 + 15 * diff).cast("int")
    past = F.coalesce(_saved("past_study_minutes"),
                      F.least(F.floor(m / F.col("chapters_in_item")), est)).cast("int")
    saved_finished = F.coalesce(F.col("_saved.is_finished"), F.lit(False))
    status = (F.when(saved_finished | (past >= est), F.lit("complete"))
              .otherwise(F.coalesce(F.col("_saved.progress_status"), F.lit("not_started"))))
    return j.select(
        "user_id", "chapter_id", "item_id", "item_pos", "chapter_no", "title", "subject",
        "due_date",
        F.coalesce(_saved("confidence_level"), base).cast("int").alias("confidence_level"),
        imp.cast("int").alias("importance_level"),
        diff.alias("difficulty"),
        est.alias("estimated_total_minutes"),
        past.alias("past_study_minutes"),
        status.alias("progress_status"),
        (status == "complete").alias("is_finished"))


# ---------------------------------------------------------------------------
# Scores, methods and block lengths, as SQL text over a chapter.
#
# ``p`` is the prefix of the chapter's fields: "" for the columns of a row,
# "c." for a struct bound to the lambda variable ``c``. The same text serves
# row-level jobs (chapter_scores, chapter_methods) and the planner fold, which
# is parsed once by Spark instead of being assembled call by call.

def _clamp(x: str, lo: int, hi: int) -> str:
    return f"least(greatest({x}, {lo}), {hi})"


def _status_sql(p: str) -> str:
    known = ", ".join(f"'{s}'" for s in CHAPTER_STATUSES)
    return (f"(CASE WHEN {p}progress_status IN ({known}) THEN {p}progress_status "
            f"ELSE 'not_started' END)")


def score_sql(p: str, day: str) -> str:
    """Seven-term planning score (unrounded double); terms added in a fixed order."""
    d = f"datediff({p}due_date, {day})"
    st = _status_sql(p)
    ints = " + ".join([
        f"(CASE WHEN {d} <= 0 THEN 60 ELSE greatest(0, 52 - {d} * 6) END)",
        f"(6 - {_clamp(p + 'confidence_level', 1, 5)}) * 12",
        f"{_clamp(p + 'importance_level', 1, 5)} * 10",
        f"(CASE WHEN {p}is_finished OR {st} = 'complete' THEN -35 ELSE 30 END)",
        f"(CASE {st} WHEN 'studying' THEN 12 WHEN 'weak' THEN 32 WHEN 'complete' THEN -30 "
        f"ELSE 24 END)",
    ])
    coverage = (f"greatest({p}estimated_total_minutes - {p}past_study_minutes, 0) "
                f"/ greatest({p}estimated_total_minutes, 1) * 35")
    return (f"(CAST({ints} AS DOUBLE) + {coverage} "
            f"+ {_clamp(p + 'difficulty', 1, 5)} * 6)")


def method_sql(p: str) -> str:
    conf = _clamp(p + "confidence_level", 1, 5)
    imp = _clamp(p + "importance_level", 1, 5)
    st = _status_sql(p)
    return (f"(CASE WHEN {st} = 'complete' THEN 'spaced review' "
            f"WHEN {st} = 'weak' AND {imp} >= 4 THEN 'active recall + quiz' "
            f"WHEN {st} = 'weak' THEN 'active recall + explanation' "
            f"WHEN {imp} >= 4 AND {conf} <= 2 THEN 'active recall + quiz' "
            f"WHEN {st} = 'not_started' OR NOT {p}is_finished THEN 'learning + summary' "
            f"WHEN {conf} <= 2 THEN 'active recall + explanation' "
            f"WHEN {conf} = 3 THEN 'practice questions' ELSE 'spaced review' END)")


def heavy_sql(p: str) -> str:
    return f"({p}difficulty >= 4 OR {p}confidence_level <= 2)"


def block_sql(p: str, budget: str) -> str:
    """Block length for the chapter with ``budget`` minutes left that day."""
    r = (f"least(greatest({p}estimated_total_minutes - {p}past_study_minutes, "
         f"{MIN_BLOCK_MINUTES}), {budget})")
    return (f"CAST(CASE WHEN {budget} < 30 THEN least({budget}, 25) "
            f"WHEN {heavy_sql(p)} THEN {_clamp(r, 25, 45)} "
            f"WHEN {p}confidence_level >= 4 OR {p}is_finished THEN {_clamp(r, 15, 25)} "
            f"ELSE {_clamp(r, 25, 35)} END AS INT)")


def planning_score(day) -> Column:
    return F.expr(score_sql("", day))


def chapter_scores(state: DataFrame, plan_day) -> DataFrame:
    day = f"DATE '{as_date(plan_day).isoformat()}'"
    return state.select("user_id", "chapter_id", F.expr(day).alias("plan_day"),
                        F.expr(score_sql("", day)).alias("score"))


def chapter_methods(state: DataFrame, budget: int = 120) -> DataFrame:
    return state.select("user_id", "chapter_id", F.expr(method_sql("")).alias("method"),
                        F.expr(heavy_sql("")).alias("is_heavy"),
                        F.expr(block_sql("", str(int(budget)))).alias("block_minutes"))


# ---------------------------------------------------------------------------
# The planner

_CHAPTER_FIELDS = ["item_pos", "chapter_no", "chapter_id", "due_date", "confidence_level",
                   "importance_level", "difficulty", "estimated_total_minutes",
                   "past_study_minutes", "progress_status", "is_finished"]

_ROW = ("struct<day:date,seq:int,kind:string,chapter_id:string,minutes:int,"
        "method:string,score:double,progress_status:string>")
_PLACED = "struct<i:int,minutes:int>"


def _day_plan_sql(chapters: str, day: str, budget: int) -> str:
    """One day's blocks, breaks and placed minutes: rank, then an inner fold."""
    ranked = (f"array_sort(transform({chapters}, (c, i) -> named_struct("
              f"'s', {score_sql('c.', day)}, 'i', i, 'c', c)), "
              f"(l, r) -> CASE WHEN l.s > r.s THEN -1 WHEN l.s < r.s THEN 1 "
              f"WHEN l.i < r.i THEN -1 WHEN l.i > r.i THEN 1 ELSE 0 END)")
    init = (f"named_struct('budget', {int(budget)}, 'heavy', 0, "
            f"'rows', CAST(array() AS array<{_ROW}>), 'placed', CAST(array() AS array<{_PLACED}>))")
    left = "st.budget - len"
    with_break = f"({left} >= {BREAK_AFTER_MINUTES_LEFT})"
    block = (f"named_struct('day', {day}, 'seq', size(st.rows) + 1, 'kind', 'block', "
             f"'chapter_id', x.c.chapter_id, 'minutes', len, 'method', {method_sql('x.c.')}, "
             f"'score', bround(x.s, 2), 'progress_status', {_status_sql('x.c.')})")
    pause = (f"named_struct('day', {day}, 'seq', size(st.rows) + 2, 'kind', 'break', "
             f"'chapter_id', CAST(NULL AS STRING), 'minutes', {BREAK_MINUTES}, "
             f"'method', CAST(NULL AS STRING), 'score', CAST(NULL AS DOUBLE), "
             f"'progress_status', CAST(NULL AS STRING))")
    placed = (f"named_struct("
              f"'budget', {left} - CASE WHEN {with_break} THEN {BREAK_MINUTES} ELSE 0 END, "
              f"'heavy', st.heavy + CASE WHEN {heavy_sql('x.c.')} THEN 1 ELSE 0 END, "
              f"'rows', concat(st.rows, CASE WHEN {with_break} THEN array({block}, {pause}) "
              f"ELSE array({block}) END), "
              f"'placed', concat(st.placed, array(named_struct('i', x.i, 'minutes', len))))")
    skip = (f"st.budget < {MIN_BLOCK_MINUTES} "
            f"OR (x.c.is_finished AND x.s < {FINISHED_MIN_SCORE}) "
            f"OR ({heavy_sql('x.c.')} AND st.heavy >= {MAX_HEAVY_BLOCKS})")
    step = (f"(st, x) -> CASE WHEN {skip} THEN st "
            f"ELSE transform(array({block_sql('x.c.', 'st.budget')}), len -> {placed})[0] END")
    return f"aggregate({ranked}, {init}, {step})"


def _advance_sql(chapters: str, placed: str) -> str:
    """Carry a day's placed minutes into the chapters' state."""
    minutes = f"aggregate({placed}, 0, (m, q) -> m + CASE WHEN q.i = j THEN q.minutes ELSE 0 END)"
    past = "c2.past_study_minutes + mm"
    done = f"({past} >= c2.estimated_total_minutes)"
    fields = []
    for f in _CHAPTER_FIELDS:
        if f == "past_study_minutes":
            fields.append(f"'{f}', {past}")
        elif f == "is_finished":
            fields.append(f"'{f}', c2.is_finished OR {done}")
        elif f == "progress_status":
            fields.append(f"'{f}', CASE WHEN {done} THEN 'complete' "
                          f"WHEN c2.progress_status = 'not_started' THEN 'studying' "
                          f"ELSE c2.progress_status END")
        else:
            fields.append(f"'{f}', c2.{f}")
    updated = f"named_struct({', '.join(fields)})"
    return (f"transform({chapters}, (c2, j) -> transform(array({minutes}), "
            f"mm -> CASE WHEN mm = 0 THEN c2 ELSE {updated} END)[0])")


def _plan_sql(days: str, budget: int) -> str:
    init = f"named_struct('chapters', chapters, 'out', CAST(array() AS array<{_ROW}>))"
    day_plan = _day_plan_sql("acc.chapters", "dd", budget)
    after = (f"named_struct('chapters', {_advance_sql('acc.chapters', 'pl.placed')}, "
             f"'out', concat(acc.out, pl.rows))")
    return f"aggregate({days}, {init}, (acc, dd) -> transform(array({day_plan}), pl -> {after})[0]).out"


def study_plan(state: DataFrame, start, end=None, budget: int = 120,
               end_col: str | None = None) -> DataFrame:
    """Day-by-day blocks and breaks per learner from ``start`` to ``end`` (inclusive).

    ``end`` is a date for every learner, or ``end_col`` names a per-learner end
    date column of ``state``. A learner whose end is before the start gets no rows.
    """
    start_sql = f"DATE '{as_date(start).isoformat()}'"
    chapters = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in _CHAPTER_FIELDS])))
    aggs = [chapters.alias("chapters")]
    if end_col:
        aggs.append(F.max(end_col).alias("_end"))
    per_user = state.groupBy("user_id").agg(*aggs)
    end_sql = "_end" if end_col else f"DATE '{as_date(end).isoformat()}'"
    days = (f"CASE WHEN {end_sql} >= {start_sql} THEN sequence({start_sql}, {end_sql}) "
            f"ELSE CAST(array() AS array<date>) END")
    plan = per_user.select("user_id", F.expr(_plan_sql(days, budget)).alias("rows"))
    return plan.select("user_id", F.inline("rows"))


def adaptive_plan(state: DataFrame, as_of, budget: int = 120, horizon_days: int = 7) -> DataFrame:
    limit = as_date(as_of) + _dt.timedelta(days=max(horizon_days - 1, 0))
    with_end = state.withColumn("_due_cap", F.least(F.col("due_date"), F.lit(limit)))
    # max over a learner's chapters of least(due, limit) == least(max due, limit)
    return study_plan(with_end, as_of, budget=budget, end_col="_due_cap")


def plan_days(state: DataFrame, plan: DataFrame, as_of, horizon_days: int = 7) -> DataFrame:
    """Per learner and plan day: study minutes, blocks and breaks, empty days included."""
    start = as_date(as_of)
    limit = start + _dt.timedelta(days=max(horizon_days - 1, 0))
    ends = (state.groupBy("user_id").agg(F.max("due_date").alias("_last_due"))
            .withColumn("_end", F.least("_last_due", F.lit(limit)))
            .where(F.col("_end") >= F.lit(start)))
    days = ends.select("user_id", F.explode(F.sequence(F.lit(start), F.col("_end"))).alias("day"))
    per_day = plan.groupBy("user_id", "day").agg(
        F.sum(F.when(F.col("kind") == "block", F.col("minutes"))).cast("long").alias("study_minutes"),
        F.count_if(F.col("kind") == "block").cast("int").alias("blocks"),
        F.count_if(F.col("kind") == "break").cast("int").alias("breaks"))
    return (days.join(per_day, ["user_id", "day"], "left")
            .select("user_id", "day",
                    F.coalesce("study_minutes", F.lit(0)).cast("long").alias("study_minutes"),
                    F.coalesce("blocks", F.lit(0)).cast("int").alias("blocks"),
                    F.coalesce("breaks", F.lit(0)).cast("int").alias("breaks")))

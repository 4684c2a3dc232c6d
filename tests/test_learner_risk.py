"""Risk reports without a model, learners' risk parts, retention, and pushed-down dates."""

import pytest
from studyloom.plans import activity, check_sql, courses, risk

from .compare import assert_same


def test_every_enrolment_has_a_report_without_a_model(spark, odd):
    rows = risk.risk_report(spark, odd, model=None)
    enrolments = courses.risk_training_frame(spark, odd).count()
    assert rows.count() == rows.where(
        "status = 'missing_model' and probability is null and risk_label = 'unknown'"
        " and size(drivers) between 1 and 4").count() == enrolments


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_retention_matches_its_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(activity.learner_retention(spark, data), data, check_sql("learner_retention"), tol=1e-9)


@pytest.mark.parametrize("job", [activity.today_totals, activity.month_minutes, activity.xp_levels,
                                 activity.weekly_activity, activity.weekly_subject_totals])
def test_dates_are_filtered_in_the_scan(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(session_date" in plan or "EqualTo(session_date" in plan

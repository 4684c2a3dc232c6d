import pytest

from studyloom.plans import activity, check_sql, courses

from .compare import assert_same

JOBS = {
    "weekly_goal_progress": activity.weekly_goal_progress,
    "course_engagement_summary": courses.course_engagement_summary,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_check_sql(spark, request, name, where):
    data = request.getfixturevalue(where)
    assert_same(JOBS[name](spark, data), data, check_sql(name), tol=1e-9)

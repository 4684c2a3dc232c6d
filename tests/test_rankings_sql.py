import pytest

from studyloom.plans import check_sql, planner, rankings

from .compare import assert_same

JOBS = {
    "subject_priorities": rankings.subject_priorities,
    "next_best_action": rankings.next_best_action,
    "deadline_triage": rankings.deadline_triage,
    "subject_triage": rankings.subject_triage,
    "neglected_subjects": rankings.neglected_subjects,
    "deadline_priorities": rankings.deadline_priorities,
    "subject_goal_priorities": rankings.subject_goal_priorities,
    "chapter_priorities": rankings.chapter_priorities,
    "top_priorities": rankings.top_priorities,
    "explode_chapters": planner.explode_chapters,
    "chapter_state": planner.chapter_state,
    "chapter_scores": planner.chapter_scores,
    "chapter_methods": planner.chapter_methods,
}


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_forced_plan_matches_check_sql(spark, request, where):
    data = request.getfixturevalue(where)
    assert_same(rankings.daily_forced_plan(spark, data), data, check_sql("daily_forced_plan"))

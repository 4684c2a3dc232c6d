"""Profile refreshes over several course days, and the test of the model on coming terms."""

from studyloom.operators import features
from studyloom.plans import courses, risk
from studyloom.sources.schemas import SCHEMAS


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_clicks_are_read_once_for_all_cutoffs(spark, tmp_path, monkeypatch):
    run = ("A", "2014J")
    tables = {
        "courses": [(*run, 240)], "assessments": [(*run, 1, "TMA", 20, 10.0)],
        "vle": [(*run, 1, "quiz"), (*run, 2, "url")],
        "student_info": [(*run, i, "F", "North", "A Level", None, "0-35", "N", 0, 60, "Pass") for i in (1, 2, 3)],
        "student_registration": [(*run, i, -20, None) for i in (1, 2, 3)],
        "student_assessment": [(1, 1, 18, 0, 70.0)],
        "student_vle": [(*run, s, site, day, 1 + day % 7) for s in (1, 2) for site in (1, 2, 9)
                        for day in range(-5 * s, 100, 3 * s + site % 2)] + [(*run, 1, 1, 1, 4)] * 2,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    cutoffs, read = (20, 25, 60, 90), []
    alone = {c: _rows(courses.build_training_frame(spark, str(tmp_path), c)) for c in cutoffs}
    facts = features.click_facts
    monkeypatch.setattr(features, "click_facts", lambda *a: read.append(a[2]) or facts(*a))
    assert risk.risk_profile_history(spark, str(tmp_path), cutoffs).count() == 3
    assert read == [90]
    assert {c: _rows(courses.feature_table(spark, str(tmp_path), c)) for c in cutoffs} == alone


def test_every_term_but_the_first_is_foreseen(spark, sf001):
    rows = risk.risk_backtest(spark, sf001, trees=10).collect()
    frame = courses.feature_table(spark, sf001)
    sizes = {r[0]: r[1] for r in frame.groupBy("code_presentation").count().collect()}
    assert [r.code_presentation for r in rows] == sorted(sizes)[1:]
    for r in rows:
        assert r.test_rows == sizes[r.code_presentation] == r.tn + r.fp + r.fn + r.tp
        assert r.train_rows > 0 and r.roc_auc > 0.6

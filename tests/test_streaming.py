"""Streams equal their batch results, also when stopped and restarted mid-way."""

import os

import pyarrow.parquet as pq

from studyloom.plans import activity, check_sql, courses
from studyloom.streaming import jobs
from studyloom.streaming.sinks import UpsertSink

from .compare import assert_same


def _split_table(src_dir, name, dst_dir, parts):
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_live_activity_survives_restart(spark, odd, tmp_path):
    parts = _split_table(odd, "study_sessions", str(tmp_path), 4)
    for path, chunk in parts[:2]:
        pq.write_table(chunk, path)
    first = jobs.live_activity(spark, str(tmp_path), name="restart-test")
    assert first.count() > 0
    for path, chunk in parts[2:]:
        pq.write_table(chunk, path)
    resumed = jobs.live_activity(spark, str(tmp_path), name="restart-test")
    again = jobs.live_activity(spark, str(tmp_path), name="restart-test")
    batch = activity.daily_subject_minutes(spark, odd)
    assert _rows(resumed) == _rows(batch)
    assert _rows(again) == _rows(batch)


def test_click_windows_stream_equals_batch(spark, odd, tmp_path):
    parts = _split_table(odd, "student_vle", str(tmp_path), 3)
    for path, chunk in parts[:1]:
        pq.write_table(chunk, path)
    jobs.streaming_click_windows(spark, str(tmp_path), name="clicks-test")
    for path, chunk in parts[1:]:
        pq.write_table(chunk, path)
    got = jobs.streaming_click_windows(spark, str(tmp_path), name="clicks-test")
    keys = ["code_module", "code_presentation", "id_student"]
    want = courses.click_windows(spark, odd).join(courses.daily_engagement(spark, odd), keys)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_timer_sessions_count_at_once_in_any_order(spark, odd, tmp_path):
    clicks = _split_table(odd, "timer_events", str(tmp_path), 4)
    logged = _split_table(odd, "study_sessions", str(tmp_path), 2)
    # the latest clicks arrive first, so later files change sessions counted before
    for path, chunk in clicks[2:] + logged[:1]:
        pq.write_table(chunk, path)
    jobs.live_timer_totals(spark, str(tmp_path), name="timer-test")
    for path, chunk in clicks[:2] + logged[1:]:
        pq.write_table(chunk, path)
    got = jobs.live_timer_totals(spark, str(tmp_path), name="timer-test")
    assert _rows(jobs.live_timer_totals(spark, str(tmp_path), name="timer-test")) == _rows(got)
    assert_same(got, odd, check_sql("live_timer_totals"))


def test_merged_batches_hold_the_same_table(spark, tmp_path):
    sink = UpsertSink(str(tmp_path / "totals"), ["k"])
    for batch in range(4):
        sink.write_batch(spark.createDataFrame([(batch % 2, batch), (9, batch)], "k long, v long"), batch)
    before = _rows(sink.read(spark))
    sink.merge(spark, least=3)
    assert len(sink.parts(spark)) == 1 and _rows(sink.read(spark)) == before == [(0, 2), (1, 3), (9, 3)]
    sink.write_batch(spark.createDataFrame([(0, 7)], "k long, v long"), 4)
    assert _rows(sink.read(spark)) == [(0, 7), (1, 3), (9, 3)]


def test_click_spells_follow_the_stream(spark, odd, tmp_path):
    parts = _split_table(odd, "student_vle", str(tmp_path), 3)
    for part in (parts[2:], parts[:2]):      # late rows may join spells
        for path, chunk in part:
            pq.write_table(chunk, path)
        found = jobs.live_click_sessions(spark, str(tmp_path), name="spells-test")
    clicks, latest = {}, {}
    for r in pq.read_table(os.path.join(odd, "student_vle.parquet")).to_pylist():
        key = (r["code_module"], r["code_presentation"], r["id_student"])
        if None in key or None in (r["date"], r["sum_click"], r["id_site"]):
            continue
        days = clicks.setdefault(key, {})
        days[r["date"]] = days.get(r["date"], 0) + r["sum_click"]
        latest[key[:2]] = max(latest.get(key[:2], r["date"]), r["date"])
    plain = []
    for key, days in clicks.items():
        spells = []
        for day in sorted(days):
            if spells and day - spells[-1][-1] <= 14:
                spells[-1].append(day)
            else:
                spells.append([day])
        for i, s in enumerate(spells):
            silent = (spells[i + 1][0] if i + 1 < len(spells) else latest[key[:2]]) - s[-1]
            plain.append((*key, i + 1, s[0], s[-1], len(s), sum(days[d] for d in s), silent, silent > 14))
    assert _rows(found) == sorted(plain, key=repr)

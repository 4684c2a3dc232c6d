-- Each learner's greedy study plan from the reference day to the earlier of the last
-- upcoming due date and six days later, budget 120 minutes a day.
WITH valid_sessions AS (
    SELECT * FROM (
        SELECT DISTINCT ON (id) id, user_id, regexp_replace(regexp_replace(coalesce(subject, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS subject,
               duration_minutes, session_date, created_at
        FROM study_sessions
    )
    WHERE user_id IS NOT NULL AND subject <> '' AND duration_minutes > 0
      AND session_date IS NOT NULL
),
learners AS (
    SELECT user_id FROM study_sessions WHERE user_id IS NOT NULL
    UNION SELECT user_id FROM academic_items WHERE user_id IS NOT NULL
    UNION SELECT user_id FROM study_subjects WHERE user_id IS NOT NULL
),
clean_items AS (
    SELECT id, user_id,
           regexp_replace(regexp_replace(coalesce(title, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS title,
           CASE WHEN regexp_replace(regexp_replace(coalesce(subject_name, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') = '' THEN regexp_replace(regexp_replace(coalesce(title, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') ELSE regexp_replace(regexp_replace(coalesce(subject_name, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') END AS subject,
           lower(regexp_replace(item_kind, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS item_kind,
           regexp_replace(regexp_replace(coalesce(exam_type, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS exam_type,
           regexp_replace(regexp_replace(coalesce(chapters, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS chapters,
           lower(regexp_replace(importance, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS importance,
           confidence_percent, due_date, created_at
    FROM academic_items
),
valid_items AS (
    SELECT * FROM clean_items
    WHERE user_id IS NOT NULL AND title <> '' AND item_kind IN ('exam', 'project')
      AND importance IN ('critical', 'high', 'medium', 'low')
      AND confidence_percent BETWEEN 0 AND 100 AND due_date IS NOT NULL
      AND NOT (item_kind = 'exam' AND exam_type = '')
),
upcoming AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY due_date, created_at, id) AS item_pos
        FROM valid_items
    ) WHERE item_pos <= 8
),
totals AS (
    SELECT user_id, subject, sum(duration_minutes) AS m, max(session_date) AS last_date
    FROM valid_sessions GROUP BY user_id, subject
),
week AS (
    SELECT user_id, subject, sum(duration_minutes) AS wk
    FROM valid_sessions WHERE session_date >= DATE '2024-02-05' GROUP BY user_id, subject
),
cs AS (
    SELECT id, user_id, regexp_replace(regexp_replace(coalesce(name, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS name, lower(regexp_replace(priority, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS priority,
           confidence_percent, coalesce(weekly_goal_minutes, 0) AS goal, created_at
    FROM study_subjects
),
ds AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, name ORDER BY created_at DESC, id DESC) AS k
        FROM cs
        WHERE user_id IS NOT NULL AND name <> '' AND priority IN ('critical', 'high', 'medium', 'low')
          AND confidence_percent BETWEEN 0 AND 100 AND goal >= 0
    ) WHERE k = 1
),
subj AS (
    SELECT ds.*, row_number() OVER (PARTITION BY ds.user_id ORDER BY created_at, id) AS subject_pos,
           greatest(goal - coalesce(w.wk, 0), 0) AS gap,
           CAST(DATE '2024-02-07' - t.last_date AS INTEGER) AS s
    FROM ds
    LEFT JOIN week w ON w.user_id = ds.user_id AND w.subject = ds.name
    LEFT JOIN totals t ON t.user_id = ds.user_id AND t.subject = ds.name
),
items AS (
    SELECT u.*, CAST(u.due_date - DATE '2024-02-07' AS INTEGER) AS d, coalesce(t.m, 0) AS m
    FROM upcoming u LEFT JOIN totals t ON t.user_id = u.user_id AND t.subject = u.subject
),
prog_raw AS (
    SELECT user_id, id, updated_at, regexp_replace(chapter_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS chapter_id,
           CASE WHEN confidence_level IS NULL OR confidence_level = 0 THEN 1 ELSE confidence_level END AS confidence_level,
           CASE WHEN coalesce(is_finished, false) THEN 'complete'
                WHEN replace(replace(lower(regexp_replace(progress_status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '-', '_'), ' ', '_') IN ('not_started', 'studying', 'weak', 'complete') THEN replace(replace(lower(regexp_replace(progress_status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '-', '_'), ' ', '_')
                ELSE 'not_started' END AS progress_status,
           coalesce(is_finished, false) OR replace(replace(lower(regexp_replace(progress_status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '-', '_'), ' ', '_') = 'complete' AS is_finished,
           coalesce(past_study_minutes, 0) AS past_study_minutes, estimated_total_minutes, difficulty
    FROM study_chapter_progress
),
prog AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, chapter_id ORDER BY updated_at DESC, id DESC) AS k
        FROM prog_raw WHERE chapter_id IS NOT NULL AND chapter_id <> ''
    ) WHERE k = 1
),
split AS (
    SELECT i.*, list_filter(list_transform(string_split_regex(i.chapters, '[,;]'),
                lambda x: regexp_replace(regexp_replace(coalesce(x, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')),
                lambda x: x <> '') AS pieces
    FROM items i
),
lists AS (
    SELECT *, CASE WHEN len(pieces) > 0 THEN pieces ELSE [title] END AS lst FROM split
),
chapters AS (
    SELECT user_id, id AS item_id, item_pos, subject, due_date, importance, confidence_percent, m,
           len(lst) AS n, unnest(lst) AS ctitle, generate_subscripts(lst, 1) AS chapter_no
    FROM lists
),
joined AS (
    SELECT c.*, 'academic:' || c.item_id || ':chapter:' || c.chapter_no AS chapter_id,
           CASE WHEN o.chapter_id IS NOT NULL THEN o.confidence_level ELSE sh.confidence_level END AS s_conf,
           CASE WHEN o.chapter_id IS NOT NULL THEN o.difficulty ELSE sh.difficulty END AS s_diff,
           CASE WHEN o.chapter_id IS NOT NULL THEN o.estimated_total_minutes ELSE sh.estimated_total_minutes END AS s_est,
           CASE WHEN o.chapter_id IS NOT NULL THEN o.past_study_minutes ELSE sh.past_study_minutes END AS s_past,
           CASE WHEN o.chapter_id IS NOT NULL THEN o.progress_status ELSE sh.progress_status END AS s_status,
           CASE WHEN o.chapter_id IS NOT NULL THEN o.is_finished ELSE sh.is_finished END AS s_fin,
           least(greatest(ceil(least(greatest(c.confidence_percent, 0), 100) / 20), 1), 5) AS base,
           (CASE c.importance WHEN 'critical' THEN 5 WHEN 'high' THEN 4 WHEN 'medium' THEN 3 WHEN 'low' THEN 2 ELSE 3 END) AS imp
    FROM chapters c
    LEFT JOIN prog o ON o.user_id = c.user_id AND o.chapter_id = 'academic:' || c.item_id || ':chapter:' || c.chapter_no
    LEFT JOIN prog sh ON sh.user_id IS NULL AND sh.chapter_id = 'academic:' || c.item_id || ':chapter:' || c.chapter_no
),
d1 AS (
    SELECT *, CAST(coalesce(nullif(s_diff, 0), least(greatest(6 - base + CASE WHEN imp >= 4 THEN 1 ELSE 0 END, 1), 5)) AS INTEGER) AS difficulty
    FROM joined
),
d2 AS (SELECT *, CAST(coalesce(nullif(s_est, 0), 25 + 15 * difficulty) AS INTEGER) AS est FROM d1),
d3 AS (SELECT *, CAST(coalesce(nullif(s_past, 0), least(m // n, est)) AS INTEGER) AS past FROM d2),
state AS (
    SELECT user_id, chapter_id, item_id, CAST(item_pos AS INTEGER) AS item_pos,
           CAST(chapter_no AS INTEGER) AS chapter_no, ctitle AS title, subject, due_date,
           CAST(coalesce(nullif(s_conf, 0), base) AS INTEGER) AS confidence_level,
           CAST(imp AS INTEGER) AS importance_level, difficulty,
           est AS estimated_total_minutes, past AS past_study_minutes,
           CASE WHEN coalesce(s_fin, false) OR past >= est THEN 'complete'
                ELSE coalesce(s_status, 'not_started') END AS progress_status
    FROM d3
),
cstate AS (SELECT *, progress_status = 'complete' AS is_finished FROM state),
per_user AS (
    SELECT user_id,
           list({'item_pos': item_pos, 'chapter_no': chapter_no, 'chapter_id': chapter_id, 'due_date': due_date, 'confidence_level': confidence_level, 'importance_level': importance_level, 'difficulty': difficulty, 'estimated_total_minutes': estimated_total_minutes, 'past_study_minutes': past_study_minutes, 'progress_status': progress_status, 'is_finished': is_finished} ORDER BY item_pos, chapter_no) AS chapters,
           least(max(due_date), DATE '2024-02-07' + 6) AS plan_end
    FROM cstate GROUP BY user_id
),
with_days AS (
    SELECT user_id, chapters,
           CASE WHEN plan_end >= DATE '2024-02-07'
                THEN list_transform(range(0, CAST(plan_end - DATE '2024-02-07' AS BIGINT) + 1), lambda o: CAST(DATE '2024-02-07' + CAST(o AS INTEGER) AS DATE))
                ELSE []::DATE[] END AS days
    FROM per_user
),
plans AS (SELECT user_id, list_reduce(days, lambda acc, dd: list_transform([list_reduce(list_sort(list_transform(acc.chapters, lambda c, i: {'k': -(CAST((CASE WHEN (c.due_date - dd) <= 0 THEN 60 ELSE greatest(0, 52 - (c.due_date - dd) * 6) END) + (6 - least(greatest(c.confidence_level, 1), 5)) * 12 + least(greatest(c.importance_level, 1), 5) * 10 + (CASE WHEN c.is_finished OR (CASE WHEN c.progress_status IN ('not_started', 'studying', 'weak', 'complete') THEN c.progress_status ELSE 'not_started' END) = 'complete' THEN -35 ELSE 30 END) + (CASE (CASE WHEN c.progress_status IN ('not_started', 'studying', 'weak', 'complete') THEN c.progress_status ELSE 'not_started' END) WHEN 'studying' THEN 12 WHEN 'weak' THEN 32 WHEN 'complete' THEN -30 ELSE 24 END) AS DOUBLE) + greatest(c.estimated_total_minutes - c.past_study_minutes, 0) / greatest(c.estimated_total_minutes, 1) * 35 + least(greatest(c.difficulty, 1), 5) * 6), 'i': i, 'c': c})), lambda st, x: CASE WHEN st.budget < 15 OR (x.c.is_finished AND -x.k < 70) OR ((x.c.difficulty >= 4 OR x.c.confidence_level <= 2) AND st.heavy >= 2) THEN st ELSE list_transform([CAST(CASE WHEN st.budget < 30 THEN least(st.budget, 25) WHEN (x.c.difficulty >= 4 OR x.c.confidence_level <= 2) THEN least(greatest(least(greatest(x.c.estimated_total_minutes - x.c.past_study_minutes, 15), st.budget), 25), 45) WHEN x.c.confidence_level >= 4 OR x.c.is_finished THEN least(greatest(least(greatest(x.c.estimated_total_minutes - x.c.past_study_minutes, 15), st.budget), 15), 25) ELSE least(greatest(least(greatest(x.c.estimated_total_minutes - x.c.past_study_minutes, 15), st.budget), 25), 35) END AS INTEGER)], lambda len: {'budget': (st.budget - len) - CASE WHEN ((st.budget - len) >= 20) THEN 5 ELSE 0 END, 'heavy': st.heavy + CASE WHEN (x.c.difficulty >= 4 OR x.c.confidence_level <= 2) THEN 1 ELSE 0 END, 'rows': CASE WHEN ((st.budget - len) >= 20) THEN list_concat(st.rows, [{'day': dd, 'seq': CAST(len(st.rows) + 1 AS INTEGER), 'kind': 'block', 'chapter_id': x.c.chapter_id, 'minutes': len, 'method': (CASE WHEN (CASE WHEN x.c.progress_status IN ('not_started', 'studying', 'weak', 'complete') THEN x.c.progress_status ELSE 'not_started' END) = 'complete' THEN 'spaced review' WHEN (CASE WHEN x.c.progress_status IN ('not_started', 'studying', 'weak', 'complete') THEN x.c.progress_status ELSE 'not_started' END) = 'weak' AND least(greatest(x.c.importance_level, 1), 5) >= 4 THEN 'active recall + quiz' WHEN (CASE WHEN x.c.progress_status IN ('not_started', 'studying', 'weak', 'complete') THEN x.c.progress_status ELSE 'not_started' END) = 'weak' THEN 'active recall + explanation' WHEN least(greatest(x.c.importance_level, 1), 5) >= 4 AND least(greatest(x.c.confidence_level, 1), 5) <= 2 THEN 'active recall + quiz' WHEN (CASE WHEN x.c.progress_status IN ('not_started', 'studying', 'weak', 'complete') THEN x.c.progress_status ELSE 'not_started' END) = 'not_started' OR NOT x.c.is_finished THEN 'learning + summary' WHEN least(greatest(x.c.confidence_level, 1), 5) <= 2 THEN 'active recall + explanation' WHEN least(greatest(x.c.confidence_level, 1), 5) = 3 THEN 'practice questions' ELSE 'spaced review' END), 'score': round_even(-x.k, 2), 'progress_status': (CASE WHEN x.c.progress_status IN ('not_started', 'studying', 'weak', 'complete') THEN x.c.progress_status ELSE 'not_started' END)}::STRUCT(day DATE, seq INTEGER, kind VARCHAR, chapter_id VARCHAR, minutes INTEGER, method VARCHAR, score DOUBLE, progress_status VARCHAR), {'day': dd, 'seq': CAST(len(st.rows) + 2 AS INTEGER), 'kind': 'break', 'chapter_id': NULL, 'minutes': 5, 'method': NULL, 'score': NULL, 'progress_status': NULL}::STRUCT(day DATE, seq INTEGER, kind VARCHAR, chapter_id VARCHAR, minutes INTEGER, method VARCHAR, score DOUBLE, progress_status VARCHAR)]) ELSE list_concat(st.rows, [{'day': dd, 'seq': CAST(len(st.rows) + 1 AS INTEGER), 'kind': 'block', 'chapter_id': x.c.chapter_id, 'minutes': len, 'method': (CASE WHEN (CASE WHEN x.c.progress_status IN ('not_started', 'studying', 'weak', 'complete') THEN x.c.progress_status ELSE 'not_started' END) = 'complete' THEN 'spaced review' WHEN (CASE WHEN x.c.progress_status IN ('not_started', 'studying', 'weak', 'complete') THEN x.c.progress_status ELSE 'not_started' END) = 'weak' AND least(greatest(x.c.importance_level, 1), 5) >= 4 THEN 'active recall + quiz' WHEN (CASE WHEN x.c.progress_status IN ('not_started', 'studying', 'weak', 'complete') THEN x.c.progress_status ELSE 'not_started' END) = 'weak' THEN 'active recall + explanation' WHEN least(greatest(x.c.importance_level, 1), 5) >= 4 AND least(greatest(x.c.confidence_level, 1), 5) <= 2 THEN 'active recall + quiz' WHEN (CASE WHEN x.c.progress_status IN ('not_started', 'studying', 'weak', 'complete') THEN x.c.progress_status ELSE 'not_started' END) = 'not_started' OR NOT x.c.is_finished THEN 'learning + summary' WHEN least(greatest(x.c.confidence_level, 1), 5) <= 2 THEN 'active recall + explanation' WHEN least(greatest(x.c.confidence_level, 1), 5) = 3 THEN 'practice questions' ELSE 'spaced review' END), 'score': round_even(-x.k, 2), 'progress_status': (CASE WHEN x.c.progress_status IN ('not_started', 'studying', 'weak', 'complete') THEN x.c.progress_status ELSE 'not_started' END)}::STRUCT(day DATE, seq INTEGER, kind VARCHAR, chapter_id VARCHAR, minutes INTEGER, method VARCHAR, score DOUBLE, progress_status VARCHAR)]) END, 'placed': list_concat(st.placed, [{'i': x.i, 'minutes': len}::STRUCT(i BIGINT, minutes INTEGER)])})[1] END, {'budget': 120, 'heavy': 0, 'rows': []::STRUCT(day DATE, seq INTEGER, kind VARCHAR, chapter_id VARCHAR, minutes INTEGER, method VARCHAR, score DOUBLE, progress_status VARCHAR)[], 'placed': []::STRUCT(i BIGINT, minutes INTEGER)[]})], lambda pl: {'chapters': list_transform(acc.chapters, lambda c2, j: list_transform([list_reduce(pl.placed, lambda m, q: m + CASE WHEN q.i = j THEN q.minutes ELSE 0 END, 0)], lambda mm: CASE WHEN mm = 0 THEN c2 ELSE {'item_pos': c2.item_pos, 'chapter_no': c2.chapter_no, 'chapter_id': c2.chapter_id, 'due_date': c2.due_date, 'confidence_level': c2.confidence_level, 'importance_level': c2.importance_level, 'difficulty': c2.difficulty, 'estimated_total_minutes': c2.estimated_total_minutes, 'past_study_minutes': c2.past_study_minutes + mm, 'progress_status': CASE WHEN (c2.past_study_minutes + mm >= c2.estimated_total_minutes) THEN 'complete' WHEN c2.progress_status = 'not_started' THEN 'studying' ELSE c2.progress_status END, 'is_finished': c2.is_finished OR (c2.past_study_minutes + mm >= c2.estimated_total_minutes)} END)[1]), 'out': list_concat(acc.out, pl.rows)})[1], {'chapters': chapters, 'out': []::STRUCT(day DATE, seq INTEGER, kind VARCHAR, chapter_id VARCHAR, minutes INTEGER, method VARCHAR, score DOUBLE, progress_status VARCHAR)[]}).out AS rows FROM with_days),
flat AS (SELECT user_id, unnest(rows) AS r FROM plans)
SELECT user_id, r.day AS day, r.seq AS seq, r.kind AS kind, r.chapter_id AS chapter_id, r.minutes AS minutes,
       r.method AS method, r.score AS score, r.progress_status AS progress_status
FROM flat

-- 0..100 priority of each upcoming item with urgency and next step.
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
dl AS (
    SELECT user_id, id AS item_id, title, CAST(item_pos AS INTEGER) AS item_pos, d AS days_left,
           CAST(least(greatest(round_even(CAST((CASE WHEN d <= 0 THEN 42 WHEN d = 1 THEN 38 WHEN d = 2 THEN 32 ELSE greatest(0, 28 - 3 * d) END) + (CASE importance WHEN 'critical' THEN 28 WHEN 'high' THEN 20 WHEN 'medium' THEN 12 WHEN 'low' THEN 6 ELSE 0 END) AS DOUBLE) + CAST(100 - confidence_percent AS DOUBLE) * CAST(0.34 AS DOUBLE) - least(m // 25, 10), 0), 0), 100) AS INTEGER) AS score,
           CASE WHEN d < 0 THEN 'overdue' WHEN d = 0 THEN 'today' WHEN d = 1 THEN 'tomorrow' ELSE 'in_days' END AS urgency,
           CASE WHEN d <= 1 THEN 'timed_block' WHEN confidence_percent < 55 THEN 'weakest_chapter'
                WHEN item_kind = 'project' THEN 'riskiest_deliverable' ELSE 'practice' END AS next_step
    FROM items
)
SELECT * FROM dl

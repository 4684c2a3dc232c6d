-- Up to three forced entries per learner by tier: the first two crucial deadlines, then
-- subjects by triage, other deadlines, neglected subjects and the remaining crucial ones.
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
scored AS (
    SELECT *, (CASE WHEN d <= 0 THEN 100 WHEN d = 1 THEN 90 WHEN d = 2 THEN 70 ELSE greatest(0, 58 - 6 * d) END)
              + (CASE importance WHEN 'critical' THEN 45 WHEN 'high' THEN 32 WHEN 'medium' THEN 18 WHEN 'low' THEN 8 ELSE 0 END) + (100 - confidence_percent) - least(m // 20, 20) AS score,
           d <= 1 OR (importance IN ('critical', 'high') AND d <= 3) OR (confidence_percent <= 45 AND d <= 4) AS crucial
    FROM items
),
sscored AS (
    SELECT *, (CASE priority WHEN 'critical' THEN 45 WHEN 'high' THEN 32 WHEN 'medium' THEN 18 WHEN 'low' THEN 8 ELSE 0 END) + (100 - confidence_percent) + least(gap // 10, 35)
              + (CASE WHEN s IS NULL THEN 18 ELSE least(7 * greatest(s, 0), 28) END) AS score
    FROM subj
),
dt AS (
    SELECT user_id, title, subject, d AS days_left, crucial,
           row_number() OVER (PARTITION BY user_id ORDER BY crucial DESC, d, score DESC, lower(title), item_pos) AS rank
    FROM scored
),
sbt AS (
    SELECT user_id, name, gap, s, confidence_percent,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, lower(name), subject_pos) AS rank
    FROM sscored
),
ng AS (
    SELECT user_id, subject, last_date,
           row_number() OVER (PARTITION BY user_id ORDER BY last_date, m, lower(subject), subject) AS rank
    FROM totals
),
cands AS (
    SELECT user_id, CASE WHEN crucial AND cr <= 2 THEN 0 WHEN crucial THEN 4 ELSE 2 END AS tier, rank AS pos,
           'deadline' AS source, subject, title,
           CASE WHEN days_left <= 0 THEN 'due_now' WHEN days_left = 1 THEN 'due_tomorrow' ELSE 'due_soon' END AS reason
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, crucial ORDER BY rank) AS cr FROM dt)
    UNION ALL
    SELECT user_id, 1, rank, 'subject', name, name,
           CASE WHEN gap > 0 AND confidence_percent < 70 THEN 'goal_gap_low_confidence'
                WHEN gap > 0 THEN 'goal_gap' WHEN s IS NULL THEN 'no_sessions_yet'
                WHEN s >= 2 THEN 'not_studied_recently' ELSE 'keep_warm' END
    FROM sbt
    UNION ALL
    SELECT user_id, 3, rank, 'history', subject, subject,
           CASE WHEN DATE '2024-02-07' - last_date >= 2 THEN 'not_studied_recently' ELSE 'keep_warm' END
    FROM ng
),
kept AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, lower(subject) ORDER BY tier, pos) AS f
                   FROM cands)
    WHERE tier = 0 OR f = 1
),
picked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY tier, pos) AS slot FROM kept)
SELECT user_id, CAST(slot AS INTEGER) AS slot, source, subject, title,
       CAST([50, 35, 25][slot] AS INTEGER) AS minutes,
       ['hardest_work', 'review', 'active_recall'][slot] AS focus, reason
FROM picked WHERE slot <= 3

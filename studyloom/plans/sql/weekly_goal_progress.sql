-- Weekly goal progress per learner and subject; on track if at least 3/7 of the goal by Wednesday.
WITH valid_sessions AS (
    SELECT * FROM (
        SELECT DISTINCT ON (id) id, user_id, regexp_replace(regexp_replace(coalesce(subject, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS subject,
               duration_minutes, session_date, created_at
        FROM study_sessions
    )
    WHERE user_id IS NOT NULL AND subject <> '' AND duration_minutes > 0
      AND session_date IS NOT NULL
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
)
SELECT ds.user_id, ds.name, CAST(goal AS INTEGER) AS weekly_goal_minutes,
       CAST(coalesce(w.wk, 0) AS BIGINT) AS week_minutes,
       CAST(greatest(goal - coalesce(w.wk, 0), 0) AS BIGINT) AS remaining_minutes,
       CASE WHEN goal > 0 THEN least(coalesce(w.wk, 0) / goal, 1.0) END AS goal_share,
       coalesce(w.wk, 0) * 7 >= goal * 3 AS on_track
FROM ds LEFT JOIN week w ON w.user_id = ds.user_id AND w.subject = ds.name

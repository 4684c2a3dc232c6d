-- One flat row per learner with today's totals, month minutes, level, title and streak.
WITH valid_sessions AS (
    SELECT * FROM (
        SELECT DISTINCT ON (id) id, user_id, regexp_replace(regexp_replace(coalesce(subject, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS subject,
               duration_minutes, session_date, created_at
        FROM study_sessions
    )
    WHERE user_id IS NOT NULL AND subject <> '' AND duration_minutes > 0
      AND session_date IS NOT NULL
), learners AS (
    SELECT user_id FROM study_sessions WHERE user_id IS NOT NULL
    UNION SELECT user_id FROM academic_items WHERE user_id IS NOT NULL
    UNION SELECT user_id FROM study_subjects WHERE user_id IS NOT NULL
),
days AS (SELECT DISTINCT user_id, session_date AS d FROM valid_sessions WHERE session_date <= DATE '2024-02-07'),
isl AS (SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS g FROM days),
runs AS (SELECT user_id, max(d) AS run_end, count(*) AS n FROM isl GROUP BY user_id, g),
streak AS (
    SELECT user_id, max(n) AS n FROM runs
    WHERE run_end = DATE '2024-02-07' OR run_end = DATE '2024-02-07' - 1 GROUP BY user_id
),
t AS (
    SELECT l.user_id,
           CAST(coalesce(sum(v.duration_minutes) FILTER (WHERE v.session_date = DATE '2024-02-07'), 0) AS BIGINT) AS today_minutes,
           CAST(count(v.id) FILTER (WHERE v.session_date = DATE '2024-02-07') AS BIGINT) AS today_sessions,
           CAST(coalesce(sum(v.duration_minutes) FILTER (WHERE year(v.session_date) = year(DATE '2024-02-07')
                AND month(v.session_date) = month(DATE '2024-02-07')), 0) AS BIGINT) AS month_minutes,
           CAST(count(v.id) AS BIGINT) AS sessions_total
    FROM learners l LEFT JOIN valid_sessions v ON v.user_id = l.user_id
    GROUP BY l.user_id
)
SELECT t.user_id, today_minutes, today_sessions, month_minutes, month_minutes AS xp,
       CAST(floor(month_minutes / 500) + 1 AS INTEGER) AS level,
       CASE WHEN month_minutes >= 1800 THEN 'Master of Consistency'
            WHEN month_minutes >= 900 THEN 'Study Beast'
            WHEN month_minutes >= 300 THEN 'Focused Learner'
            ELSE 'Beginner' END AS title,
       CAST(coalesce(s.n, 0) AS INTEGER) AS streak_days, sessions_total
FROM t LEFT JOIN streak s ON s.user_id = t.user_id

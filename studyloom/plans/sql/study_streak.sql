-- Run of consecutive study days ending today, or yesterday when today is empty.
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
runs AS (SELECT user_id, max(d) AS run_end, count(*) AS n FROM isl GROUP BY user_id, g)
SELECT l.user_id, CAST(coalesce(max(r.n), 0) AS INTEGER) AS streak_days
FROM learners l LEFT JOIN runs r
  ON r.user_id = l.user_id AND (r.run_end = DATE '2024-02-07' OR r.run_end = DATE '2024-02-07' - 1)
GROUP BY l.user_id

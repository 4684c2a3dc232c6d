-- Logged subjects per learner from most neglected.
WITH valid_sessions AS (
    SELECT * FROM (
        SELECT DISTINCT ON (id) id, user_id, regexp_replace(regexp_replace(coalesce(subject, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS subject,
               duration_minutes, session_date, created_at
        FROM study_sessions
    )
    WHERE user_id IS NOT NULL AND subject <> '' AND duration_minutes > 0
      AND session_date IS NOT NULL
),
t AS (SELECT user_id, subject, max(session_date) AS last_date, CAST(sum(duration_minutes) AS BIGINT) AS total_minutes
      FROM valid_sessions GROUP BY user_id, subject)
SELECT user_id, subject, last_date, total_minutes,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY last_date, total_minutes, lower(subject), subject) AS INTEGER) AS rank
FROM t

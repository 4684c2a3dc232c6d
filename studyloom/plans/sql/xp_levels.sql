-- Experience points (this month's minutes), level and title.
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
m AS (
    SELECT l.user_id, CAST(coalesce(sum(v.duration_minutes), 0) AS BIGINT) AS xp
    FROM learners l LEFT JOIN valid_sessions v
      ON v.user_id = l.user_id
     AND year(v.session_date) = year(DATE '2024-02-07') AND month(v.session_date) = month(DATE '2024-02-07')
    GROUP BY l.user_id
)
SELECT user_id, xp, CAST(floor(xp / 500) + 1 AS INTEGER) AS level,
       CASE WHEN xp >= 1800 THEN 'Master of Consistency'
            WHEN xp >= 900 THEN 'Study Beast'
            WHEN xp >= 300 THEN 'Focused Learner'
            ELSE 'Beginner' END AS title
FROM m

-- Minutes and sessions on the reference day, zero for learners without any.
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
)
SELECT l.user_id,
       CAST(coalesce(sum(v.duration_minutes), 0) AS BIGINT) AS today_minutes,
       CAST(count(v.id) AS BIGINT) AS today_sessions
FROM learners l LEFT JOIN valid_sessions v
  ON v.user_id = l.user_id AND v.session_date = DATE '2024-02-07'
GROUP BY l.user_id

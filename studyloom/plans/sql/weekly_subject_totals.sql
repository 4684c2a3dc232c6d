-- Minutes per subject from Monday of the reference week onward.
WITH valid_sessions AS (
    SELECT * FROM (
        SELECT DISTINCT ON (id) id, user_id, regexp_replace(regexp_replace(coalesce(subject, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS subject,
               duration_minutes, session_date, created_at
        FROM study_sessions
    )
    WHERE user_id IS NOT NULL AND subject <> '' AND duration_minutes > 0
      AND session_date IS NOT NULL
)
SELECT user_id, subject, CAST(sum(duration_minutes) AS BIGINT) AS week_minutes
FROM valid_sessions
WHERE session_date >= DATE '2024-02-07' - CAST(isodow(DATE '2024-02-07') - 1 AS INTEGER)
GROUP BY user_id, subject

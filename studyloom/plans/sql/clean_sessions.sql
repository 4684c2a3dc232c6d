-- Sessions with a squished subject and the first broken rule.
WITH cs AS (
    SELECT id, user_id, regexp_replace(regexp_replace(coalesce(subject, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS subject, duration_minutes, session_date, created_at
    FROM (SELECT DISTINCT ON (id) * FROM study_sessions)
)
SELECT *, CASE WHEN subject = '' THEN 'empty_subject'
               WHEN duration_minutes IS NULL OR duration_minutes <= 0 THEN 'bad_minutes'
               WHEN session_date IS NULL THEN 'bad_date' END AS reject_reason
FROM cs

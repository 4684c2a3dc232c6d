-- Owned sessions, newest first, with a position and null minutes as 0.
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY session_date DESC, created_at DESC, id DESC) AS INTEGER) AS pos,
       id, subject, coalesce(duration_minutes, 0) AS duration_minutes, session_date, created_at
FROM (SELECT DISTINCT ON (id) * FROM study_sessions WHERE user_id IS NOT NULL)

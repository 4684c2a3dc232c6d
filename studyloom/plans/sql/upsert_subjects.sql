-- Subjects upserted by (owner, squished name): first id and time, latest settings.
WITH c AS (
    SELECT id, user_id, regexp_replace(regexp_replace(coalesce(name, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS name, lower(regexp_replace(priority, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS priority,
           confidence_percent, coalesce(weekly_goal_minutes, 0) AS weekly_goal_minutes,
           regexp_replace(regexp_replace(coalesce(notes, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS notes, created_at
    FROM study_subjects
),
v AS (
    SELECT * FROM c
    WHERE user_id IS NOT NULL AND name <> '' AND priority IN ('critical', 'high', 'medium', 'low')
      AND confidence_percent BETWEEN 0 AND 100 AND weekly_goal_minutes >= 0
)
SELECT user_id, name,
       arg_min(id, (created_at, id)) AS id,
       arg_max(priority, (created_at, id)) AS priority,
       arg_max(confidence_percent, (created_at, id)) AS confidence_percent,
       arg_max(weekly_goal_minutes, (created_at, id)) AS weekly_goal_minutes,
       arg_max(notes, (created_at, id)) AS notes,
       min(created_at) AS created_at
FROM v GROUP BY user_id, name

-- Subjects with squished names, lower-cased priority and the first broken rule.
WITH c AS (
    SELECT id, user_id, regexp_replace(regexp_replace(coalesce(name, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS name, lower(regexp_replace(priority, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS priority,
           confidence_percent, coalesce(weekly_goal_minutes, 0) AS weekly_goal_minutes,
           regexp_replace(regexp_replace(coalesce(notes, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS notes, created_at
    FROM study_subjects
)
SELECT *, CASE WHEN name = '' THEN 'empty_name'
               WHEN priority IS NULL OR priority NOT IN ('critical', 'high', 'medium', 'low') THEN 'bad_priority'
               WHEN confidence_percent IS NULL OR confidence_percent < 0 OR confidence_percent > 100 THEN 'bad_confidence'
               WHEN weekly_goal_minutes < 0 THEN 'negative_goal' END AS reject_reason
FROM c

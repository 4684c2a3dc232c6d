-- Rows per learner table and outcome: valid, out of scope, or the first broken rule.
SELECT 'study_sessions' AS table_name, CASE WHEN user_id IS NULL THEN 'out_of_scope' ELSE coalesce(reject_reason, 'valid') END AS outcome, count(*) AS rows FROM (
WITH cs AS (
    SELECT id, user_id, regexp_replace(regexp_replace(coalesce(subject, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS subject, duration_minutes, session_date, created_at
    FROM (SELECT DISTINCT ON (id) * FROM study_sessions)
)
SELECT *, CASE WHEN subject = '' THEN 'empty_subject'
               WHEN duration_minutes IS NULL OR duration_minutes <= 0 THEN 'bad_minutes'
               WHEN session_date IS NULL THEN 'bad_date' END AS reject_reason
FROM cs
) GROUP BY ALL
UNION ALL
SELECT 'academic_items' AS table_name, CASE WHEN user_id IS NULL THEN 'out_of_scope' ELSE coalesce(reject_reason, 'valid') END AS outcome, count(*) AS rows FROM (
WITH ci AS (
    SELECT id, user_id, regexp_replace(regexp_replace(coalesce(title, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS title,
           CASE WHEN regexp_replace(regexp_replace(coalesce(subject_name, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') = '' THEN regexp_replace(regexp_replace(coalesce(title, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') ELSE regexp_replace(regexp_replace(coalesce(subject_name, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') END AS subject,
           lower(regexp_replace(item_kind, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS item_kind, regexp_replace(regexp_replace(coalesce(exam_type, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS exam_type,
           regexp_replace(regexp_replace(coalesce(chapters, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS chapters, lower(regexp_replace(importance, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS importance,
           confidence_percent, due_date, created_at
    FROM academic_items
)
SELECT id, user_id, title, subject, item_kind,
       CASE WHEN item_kind = 'project' THEN '' ELSE exam_type END AS exam_type,
       chapters, importance, confidence_percent, due_date, created_at,
       CASE WHEN title = '' THEN 'empty_title'
            WHEN item_kind IS NULL OR item_kind NOT IN ('exam', 'project') THEN 'bad_kind'
            WHEN importance IS NULL OR importance NOT IN ('critical', 'high', 'medium', 'low') THEN 'bad_importance'
            WHEN confidence_percent IS NULL OR confidence_percent < 0 OR confidence_percent > 100 THEN 'bad_confidence'
            WHEN due_date IS NULL THEN 'bad_date'
            WHEN item_kind = 'exam' AND exam_type = '' THEN 'missing_exam_type' END AS reject_reason
FROM ci
) GROUP BY ALL
UNION ALL
SELECT 'study_subjects' AS table_name, CASE WHEN user_id IS NULL THEN 'out_of_scope' ELSE coalesce(reject_reason, 'valid') END AS outcome, count(*) AS rows FROM (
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
) GROUP BY ALL
UNION ALL
SELECT 'study_chapter_progress' AS table_name, CASE WHEN false THEN 'out_of_scope' ELSE coalesce(reject_reason, 'valid') END AS outcome, count(*) AS rows FROM (
WITH cp AS (
    SELECT id, user_id, regexp_replace(chapter_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS chapter_id, confidence_level,
           CASE WHEN replace(replace(lower(regexp_replace(progress_status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '-', '_'), ' ', '_') IN ('not_started', 'studying', 'weak', 'complete') THEN replace(replace(lower(regexp_replace(progress_status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '-', '_'), ' ', '_')
                ELSE 'not_started' END AS progress_status,
           past_study_minutes, estimated_total_minutes, difficulty, updated_at, created_at
    FROM study_chapter_progress
)
SELECT id, user_id, chapter_id, confidence_level, progress_status,
       progress_status = 'complete' AS is_finished,
       past_study_minutes, estimated_total_minutes, difficulty, updated_at,
       CASE WHEN chapter_id IS NULL OR chapter_id = '' THEN 'empty_chapter_id'
            WHEN confidence_level IS NULL OR confidence_level < 1 OR confidence_level > 5 THEN 'bad_confidence'
       END AS reject_reason
FROM cp
) GROUP BY ALL

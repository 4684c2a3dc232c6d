-- Rows in and rows kept per learner table for the owners of academic items.
WITH c AS (SELECT DISTINCT user_id FROM academic_items WHERE user_id IS NOT NULL)
SELECT 'study_sessions' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM c)) AS rows_kept FROM study_sessions
UNION ALL SELECT 'academic_items', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM c)) FROM academic_items
UNION ALL SELECT 'study_subjects', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM c)) FROM study_subjects
UNION ALL SELECT 'study_chapter_progress', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM c)) FROM study_chapter_progress

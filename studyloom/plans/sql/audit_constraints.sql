-- Rows of each learner table that break a stored-table constraint.
SELECT 'study_sessions' AS table_name, 'id_unique' AS rule, CAST(count(*) FILTER (WHERE coalesce(dup_id, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id FROM study_sessions)
UNION ALL
SELECT 'study_sessions' AS table_name, 'user_id_not_null' AS rule, CAST(count(*) FILTER (WHERE coalesce(user_id IS NULL, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id FROM study_sessions)
UNION ALL
SELECT 'study_sessions' AS table_name, 'subject_not_null' AS rule, CAST(count(*) FILTER (WHERE coalesce(subject IS NULL, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id FROM study_sessions)
UNION ALL
SELECT 'study_sessions' AS table_name, 'duration_positive' AS rule, CAST(count(*) FILTER (WHERE coalesce(duration_minutes <= 0, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id FROM study_sessions)
UNION ALL
SELECT 'academic_items' AS table_name, 'id_unique' AS rule, CAST(count(*) FILTER (WHERE coalesce(dup_id, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id FROM academic_items)
UNION ALL
SELECT 'academic_items' AS table_name, 'user_id_not_null' AS rule, CAST(count(*) FILTER (WHERE coalesce(user_id IS NULL, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id FROM academic_items)
UNION ALL
SELECT 'academic_items' AS table_name, 'kind_check' AS rule, CAST(count(*) FILTER (WHERE coalesce((item_kind IS NULL OR item_kind NOT IN ('exam', 'project')), false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id FROM academic_items)
UNION ALL
SELECT 'academic_items' AS table_name, 'importance_check' AS rule, CAST(count(*) FILTER (WHERE coalesce((importance IS NULL OR importance NOT IN ('critical', 'high', 'medium', 'low')), false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id FROM academic_items)
UNION ALL
SELECT 'academic_items' AS table_name, 'confidence_range' AS rule, CAST(count(*) FILTER (WHERE coalesce(confidence_percent < 0 OR confidence_percent > 100, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id FROM academic_items)
UNION ALL
SELECT 'study_subjects' AS table_name, 'id_unique' AS rule, CAST(count(*) FILTER (WHERE coalesce(dup_id, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id, CASE WHEN user_id IS NOT NULL AND name IS NOT NULL THEN (count(*) OVER (PARTITION BY user_id, name)) > 1 ELSE false END AS dup_name FROM study_subjects)
UNION ALL
SELECT 'study_subjects' AS table_name, 'user_id_not_null' AS rule, CAST(count(*) FILTER (WHERE coalesce(user_id IS NULL, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id, CASE WHEN user_id IS NOT NULL AND name IS NOT NULL THEN (count(*) OVER (PARTITION BY user_id, name)) > 1 ELSE false END AS dup_name FROM study_subjects)
UNION ALL
SELECT 'study_subjects' AS table_name, 'priority_check' AS rule, CAST(count(*) FILTER (WHERE coalesce((priority IS NULL OR priority NOT IN ('critical', 'high', 'medium', 'low')), false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id, CASE WHEN user_id IS NOT NULL AND name IS NOT NULL THEN (count(*) OVER (PARTITION BY user_id, name)) > 1 ELSE false END AS dup_name FROM study_subjects)
UNION ALL
SELECT 'study_subjects' AS table_name, 'confidence_range' AS rule, CAST(count(*) FILTER (WHERE coalesce(confidence_percent < 0 OR confidence_percent > 100, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id, CASE WHEN user_id IS NOT NULL AND name IS NOT NULL THEN (count(*) OVER (PARTITION BY user_id, name)) > 1 ELSE false END AS dup_name FROM study_subjects)
UNION ALL
SELECT 'study_subjects' AS table_name, 'goal_not_null' AS rule, CAST(count(*) FILTER (WHERE coalesce(weekly_goal_minutes IS NULL, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id, CASE WHEN user_id IS NOT NULL AND name IS NOT NULL THEN (count(*) OVER (PARTITION BY user_id, name)) > 1 ELSE false END AS dup_name FROM study_subjects)
UNION ALL
SELECT 'study_subjects' AS table_name, 'goal_nonnegative' AS rule, CAST(count(*) FILTER (WHERE coalesce(weekly_goal_minutes < 0, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id, CASE WHEN user_id IS NOT NULL AND name IS NOT NULL THEN (count(*) OVER (PARTITION BY user_id, name)) > 1 ELSE false END AS dup_name FROM study_subjects)
UNION ALL
SELECT 'study_subjects' AS table_name, 'user_name_unique' AS rule, CAST(count(*) FILTER (WHERE coalesce(dup_name, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id, CASE WHEN user_id IS NOT NULL AND name IS NOT NULL THEN (count(*) OVER (PARTITION BY user_id, name)) > 1 ELSE false END AS dup_name FROM study_subjects)
UNION ALL
SELECT 'study_chapter_progress' AS table_name, 'id_unique' AS rule, CAST(count(*) FILTER (WHERE coalesce(dup_id, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id, CASE WHEN user_id IS NOT NULL AND chapter_id IS NOT NULL THEN (count(*) OVER (PARTITION BY user_id, chapter_id)) > 1 ELSE false END AS dup_chapter FROM study_chapter_progress)
UNION ALL
SELECT 'study_chapter_progress' AS table_name, 'user_id_not_null' AS rule, CAST(count(*) FILTER (WHERE coalesce(user_id IS NULL, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id, CASE WHEN user_id IS NOT NULL AND chapter_id IS NOT NULL THEN (count(*) OVER (PARTITION BY user_id, chapter_id)) > 1 ELSE false END AS dup_chapter FROM study_chapter_progress)
UNION ALL
SELECT 'study_chapter_progress' AS table_name, 'confidence_range' AS rule, CAST(count(*) FILTER (WHERE coalesce(confidence_level < 1 OR confidence_level > 5, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id, CASE WHEN user_id IS NOT NULL AND chapter_id IS NOT NULL THEN (count(*) OVER (PARTITION BY user_id, chapter_id)) > 1 ELSE false END AS dup_chapter FROM study_chapter_progress)
UNION ALL
SELECT 'study_chapter_progress' AS table_name, 'status_check' AS rule, CAST(count(*) FILTER (WHERE coalesce((progress_status IS NULL OR progress_status NOT IN ('not_started', 'studying', 'weak', 'complete')), false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id, CASE WHEN user_id IS NOT NULL AND chapter_id IS NOT NULL THEN (count(*) OVER (PARTITION BY user_id, chapter_id)) > 1 ELSE false END AS dup_chapter FROM study_chapter_progress)
UNION ALL
SELECT 'study_chapter_progress' AS table_name, 'difficulty_range' AS rule, CAST(count(*) FILTER (WHERE coalesce(difficulty IS NOT NULL AND (difficulty < 1 OR difficulty > 5), false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id, CASE WHEN user_id IS NOT NULL AND chapter_id IS NOT NULL THEN (count(*) OVER (PARTITION BY user_id, chapter_id)) > 1 ELSE false END AS dup_chapter FROM study_chapter_progress)
UNION ALL
SELECT 'study_chapter_progress' AS table_name, 'user_chapter_unique' AS rule, CAST(count(*) FILTER (WHERE coalesce(dup_chapter, false)) AS BIGINT) AS violations FROM (SELECT *, (count(*) OVER (PARTITION BY id)) > 1 AS dup_id, CASE WHEN user_id IS NOT NULL AND chapter_id IS NOT NULL THEN (count(*) OVER (PARTITION BY user_id, chapter_id)) > 1 ELSE false END AS dup_chapter FROM study_chapter_progress)

-- Owned subjects in creation order with a position and nulls defaulted.
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS INTEGER) AS subject_pos,
       id, name, priority, confidence_percent, coalesce(weekly_goal_minutes, 0) AS weekly_goal_minutes,
       coalesce(notes, '') AS notes, created_at
FROM (SELECT DISTINCT ON (id) * FROM study_subjects WHERE user_id IS NOT NULL)

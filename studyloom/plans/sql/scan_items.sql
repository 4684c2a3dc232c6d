-- Owned items in due order with a position; subject falls back to the title.
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY due_date, created_at, id) AS INTEGER) AS item_pos,
       id, title, CASE WHEN subject_name IS NULL OR subject_name = '' THEN title ELSE subject_name END AS subject,
       item_kind, coalesce(exam_type, '') AS exam_type, coalesce(chapters, '') AS chapters, importance,
       confidence_percent, due_date, created_at
FROM (SELECT DISTINCT ON (id) * FROM academic_items WHERE user_id IS NOT NULL)

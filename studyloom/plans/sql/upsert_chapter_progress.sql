-- Chapter progress upserted by (owner, chapter): first minutes, latest confidence and status.
WITH cp AS (
    SELECT id, user_id, regexp_replace(chapter_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS chapter_id, confidence_level,
           CASE WHEN replace(replace(lower(regexp_replace(progress_status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '-', '_'), ' ', '_') IN ('not_started', 'studying', 'weak', 'complete') THEN replace(replace(lower(regexp_replace(progress_status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '-', '_'), ' ', '_')
                ELSE 'not_started' END AS progress_status,
           past_study_minutes, estimated_total_minutes, difficulty, updated_at, created_at
    FROM study_chapter_progress
),
v AS (
    SELECT *, progress_status = 'complete' AS is_finished FROM cp
    WHERE chapter_id IS NOT NULL AND chapter_id <> '' AND confidence_level BETWEEN 1 AND 5
)
SELECT user_id, chapter_id,
       arg_min(id, (updated_at, id)) AS id,
       arg_max(confidence_level, (updated_at, id)) AS confidence_level,
       arg_max(progress_status, (updated_at, id)) AS progress_status,
       arg_max(is_finished, (updated_at, id)) AS is_finished,
       arg_min(past_study_minutes, (updated_at, id)) AS past_study_minutes,
       arg_min(estimated_total_minutes, (updated_at, id)) AS estimated_total_minutes,
       arg_min(difficulty, (updated_at, id)) AS difficulty,
       max(updated_at) AS updated_at,
       arg_min(created_at, (updated_at, id)) AS created_at
FROM v GROUP BY user_id, chapter_id

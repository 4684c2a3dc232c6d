-- Saved chapter progress reconciled to one row per (owner, chapter).
WITH p AS (
    SELECT user_id, id, updated_at, regexp_replace(chapter_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS chapter_id,
           CASE WHEN confidence_level IS NULL OR confidence_level = 0 THEN 1 ELSE confidence_level END AS confidence_level,
           CASE WHEN coalesce(is_finished, false) THEN 'complete'
                WHEN replace(replace(lower(regexp_replace(progress_status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '-', '_'), ' ', '_') IN ('not_started', 'studying', 'weak', 'complete') THEN replace(replace(lower(regexp_replace(progress_status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '-', '_'), ' ', '_')
                ELSE 'not_started' END AS progress_status,
           coalesce(is_finished, false) OR replace(replace(lower(regexp_replace(progress_status, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '-', '_'), ' ', '_') = 'complete' AS is_finished,
           coalesce(past_study_minutes, 0) AS past_study_minutes, estimated_total_minutes, difficulty
    FROM study_chapter_progress
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, chapter_id ORDER BY updated_at DESC, id DESC) AS k
    FROM p WHERE chapter_id IS NOT NULL AND chapter_id <> ''
)
SELECT user_id, chapter_id, confidence_level, progress_status, coalesce(is_finished, false) AS is_finished,
       past_study_minutes, estimated_total_minutes, difficulty
FROM r WHERE k = 1

-- Saved chapter progress with a normalised status; finished iff complete.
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

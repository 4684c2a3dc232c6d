-- One row per chapter of each valid item.
WITH clean_items AS (
    SELECT id, user_id,
           regexp_replace(regexp_replace(coalesce(title, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS title,
           CASE WHEN regexp_replace(regexp_replace(coalesce(subject_name, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') = '' THEN regexp_replace(regexp_replace(coalesce(title, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') ELSE regexp_replace(regexp_replace(coalesce(subject_name, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') END AS subject,
           lower(regexp_replace(item_kind, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS item_kind,
           regexp_replace(regexp_replace(coalesce(exam_type, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS exam_type,
           regexp_replace(regexp_replace(coalesce(chapters, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS chapters,
           lower(regexp_replace(importance, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS importance,
           confidence_percent, due_date, created_at
    FROM academic_items
),
valid_items AS (
    SELECT * FROM clean_items
    WHERE user_id IS NOT NULL AND title <> '' AND item_kind IN ('exam', 'project')
      AND importance IN ('critical', 'high', 'medium', 'low')
      AND confidence_percent BETWEEN 0 AND 100 AND due_date IS NOT NULL
      AND NOT (item_kind = 'exam' AND exam_type = '')
),
split AS (
    SELECT v.*, list_filter(list_transform(string_split_regex(v.chapters, '[,;]'),
                lambda x: regexp_replace(regexp_replace(coalesce(x, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')),
                lambda x: x <> '') AS pieces
    FROM valid_items v
),
lists AS (SELECT *, CASE WHEN len(pieces) > 0 THEN pieces ELSE [title] END AS lst FROM split),
ex AS (SELECT user_id, id AS item_id, unnest(lst) AS t, generate_subscripts(lst, 1) AS n FROM lists)
SELECT user_id, item_id, CAST(n AS INTEGER) AS chapter_no, 'academic:' || item_id || ':chapter:' || n AS chapter_id,
       t AS title
FROM ex

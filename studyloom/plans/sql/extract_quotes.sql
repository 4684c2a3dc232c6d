-- Quotes of the conversation table: text squished, kept at 1 to 20 words; no author column.
WITH q AS (
    SELECT CASE WHEN text IS NULL OR lower(trim(text)) = 'nan' THEN '' ELSE regexp_replace(regexp_replace(coalesce(text, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') END AS quote,
           'Inspiration' AS author
    FROM conversations
)
SELECT quote, author FROM q
WHERE quote <> '' AND len(string_split(quote, ' ')) <= 20

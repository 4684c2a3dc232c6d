-- Daily totals of logged sessions and of the sessions that the study timer saved.
WITH RECURSIVE ev AS (
    SELECT event_id, user_id, ts, action, mode, regexp_replace(subject, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS subj, epoch_us(ts) AS us,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS rn
    FROM (SELECT DISTINCT ON (event_id) * FROM timer_events)
),
st AS (
    SELECT user_id, CAST(0 AS BIGINT) AS rn, false AS running, CAST(0 AS BIGINT) AS since,
           CAST(0 AS BIGINT) AS acc, CAST(NULL AS BIGINT) AS emitted, CAST(NULL AS BIGINT) AS secs
    FROM (SELECT DISTINCT user_id FROM ev)
    UNION ALL
    SELECT e.user_id, e.rn,
           CASE WHEN e.action IN ('mode', 'reset', 'pause') THEN false
                WHEN e.action = 'start' THEN true
                WHEN e.action = 'save' AND coalesce(e.subj, '') <> ''
                     AND (s.acc + CASE WHEN s.running THEN e.us - s.since ELSE 0 END) // 1000000 > 0 THEN false
                ELSE s.running END,
           CASE WHEN e.action = 'start' AND NOT s.running THEN e.us ELSE s.since END,
           CASE WHEN e.action IN ('mode', 'reset') THEN 0
                WHEN e.action = 'pause' AND s.running THEN s.acc + e.us - s.since
                WHEN e.action = 'save' AND coalesce(e.subj, '') <> ''
                     AND (s.acc + CASE WHEN s.running THEN e.us - s.since ELSE 0 END) // 1000000 > 0 THEN 0
                ELSE s.acc END,
           CASE WHEN e.action = 'save' AND coalesce(e.subj, '') <> ''
                     AND (s.acc + CASE WHEN s.running THEN e.us - s.since ELSE 0 END) // 1000000 > 0
                THEN e.event_id END,
           (s.acc + CASE WHEN s.running THEN e.us - s.since ELSE 0 END) // 1000000
    FROM st s JOIN ev e ON e.user_id = s.user_id AND e.rn = s.rn + 1
),
saved AS (
    SELECT e.event_id, e.user_id, e.subj AS subject, e.mode, e.ts,
           CAST(CASE WHEN e.mode = 'pomodoro' THEN 1500 * (s.secs // 1800) + least(s.secs % 1800, 1500)
                     ELSE s.secs END AS BIGINT) AS focus_seconds
    FROM st s JOIN ev e ON e.event_id = s.emitted AND e.user_id = s.user_id
),
both_kinds AS (
    SELECT user_id, regexp_replace(regexp_replace(subject, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS subject,
           CAST(DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS DATE) AS session_date,
           greatest(1, (focus_seconds + 30) // 60) AS m, 1 AS timed, ts AS created
    FROM saved
    UNION ALL
    SELECT user_id, regexp_replace(regexp_replace(coalesce(subject, ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g') AS subject, session_date, duration_minutes, 0, created_at
    FROM (SELECT DISTINCT ON (id) * FROM study_sessions)
    WHERE user_id IS NOT NULL AND duration_minutes > 0 AND session_date IS NOT NULL
)
SELECT user_id, subject, session_date,
       CAST(sum(m) AS BIGINT) AS minutes, count(*) AS sessions,
       CAST(sum(m * timed) AS BIGINT) AS timer_minutes, CAST(sum(timed) AS BIGINT) AS timer_sessions,
       max(created) AS last_created_at
FROM both_kinds
WHERE subject <> ''
GROUP BY user_id, subject, session_date

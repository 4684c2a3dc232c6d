-- Share of the learners who started in a week that study in each week up to 2024-02-07.
WITH weekly AS (
    SELECT user_id, date_trunc('week', session_date)::DATE AS week, sum(duration_minutes) AS minutes
    FROM (SELECT DISTINCT * FROM study_sessions)
    WHERE user_id IS NOT NULL AND duration_minutes > 0 AND session_date <= DATE '2024-02-07'
      AND regexp_matches(subject, '[^\s\p{Z}]')
    GROUP BY ALL),
firsts AS (SELECT user_id, min(week) AS cohort_week FROM weekly GROUP BY ALL),
cohorts AS (
    SELECT cohort_week, count(*) AS learners,
           unnest(range(0, datediff('day', cohort_week, DATE '2024-02-05') // 7 + 1)) AS week_no
    FROM firsts GROUP BY cohort_week),
seen AS (
    SELECT cohort_week, datediff('day', cohort_week, week) // 7 AS week_no, count(*) AS active,
           sum(minutes) AS minutes
    FROM weekly JOIN firsts USING (user_id) GROUP BY ALL)
SELECT cohort_week, week_no::INTEGER AS week_no, learners, coalesce(active, 0) AS active,
       coalesce(active, 0) / learners AS retention, coalesce(minutes, 0)::BIGINT AS minutes
FROM cohorts LEFT JOIN seen USING (cohort_week, week_no)

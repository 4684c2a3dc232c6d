-- Clicks per activity type per enrolment (known sites only), cutoff day 60.
WITH sites AS (SELECT DISTINCT ON (id_site, code_module, code_presentation) * FROM vle WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_site IS NOT NULL AND activity_type IS NOT NULL),
cf AS (
    SELECT sv.code_module, sv.code_presentation, sv.id_student, sv.id_site, sv.date, sv.sum_click,
           sites.activity_type
    FROM student_vle sv LEFT JOIN sites
      ON sites.id_site = sv.id_site AND sites.code_module = sv.code_module
     AND sites.code_presentation = sv.code_presentation
    WHERE sv.code_module IS NOT NULL AND sv.code_presentation IS NOT NULL AND sv.id_student IS NOT NULL AND sv.id_site IS NOT NULL AND sv.date IS NOT NULL AND sv.sum_click IS NOT NULL AND sv.date <= 60
),
cw AS (
    SELECT code_module, code_presentation, id_student,
           CAST(sum(sum_click) AS BIGINT) AS vle_total_clicks,
           CAST(coalesce(sum(sum_click) FILTER (WHERE date < 0), 0) AS BIGINT) AS vle_clicks_pre_course,
           CAST(coalesce(sum(sum_click) FILTER (WHERE date BETWEEN 0 AND 13), 0) AS BIGINT) AS vle_clicks_first_14,
           CAST(coalesce(sum(sum_click) FILTER (WHERE date BETWEEN 0 AND 29), 0) AS BIGINT) AS vle_clicks_first_30,
           CAST(coalesce(sum(sum_click) FILTER (WHERE date BETWEEN 60 - 13 AND 60), 0) AS BIGINT) AS vle_clicks_recent_14
    FROM cf GROUP BY code_module, code_presentation, id_student
),
days AS (SELECT code_module, code_presentation, id_student, date, sum(sum_click) AS c FROM cf GROUP BY code_module, code_presentation, id_student, date),
de AS (
    SELECT code_module, code_presentation, id_student, CAST(count(*) AS BIGINT) AS vle_active_days,
           avg(c) AS vle_mean_clicks_active_day, CAST(max(c) AS BIGINT) AS vle_max_clicks_active_day
    FROM days GROUP BY code_module, code_presentation, id_student
),
ap AS (
    SELECT code_module, code_presentation, id_student,
           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'forumng'), 0) AS BIGINT) AS vle_activity_forumng
,           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'homepage'), 0) AS BIGINT) AS vle_activity_homepage
,           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'oucontent'), 0) AS BIGINT) AS vle_activity_oucontent
,           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'page'), 0) AS BIGINT) AS vle_activity_page
,           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'quiz'), 0) AS BIGINT) AS vle_activity_quiz
,           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'resource'), 0) AS BIGINT) AS vle_activity_resource
,           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'subpage'), 0) AS BIGINT) AS vle_activity_subpage
,           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'url'), 0) AS BIGINT) AS vle_activity_url
,           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'glossary'), 0) AS BIGINT) AS vle_activity_glossary
,           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'wiki page'), 0) AS BIGINT) AS vle_activity_wiki_page
,           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'live-session'), 0) AS BIGINT) AS vle_activity_live_session
,           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'folder'), 0) AS BIGINT) AS vle_activity_folder
,           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'survey'), 0) AS BIGINT) AS vle_activity_survey
,           CAST(coalesce(sum(sum_click) FILTER (WHERE activity_type = 'data-set'), 0) AS BIGINT) AS vle_activity_data_set
    FROM cf WHERE activity_type IS NOT NULL GROUP BY code_module, code_presentation, id_student
)
SELECT * FROM ap

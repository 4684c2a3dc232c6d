-- Per course run at day 60: enrolments, outcome shares and engagement means.
WITH si AS (SELECT DISTINCT ON (code_module, code_presentation, id_student) * FROM student_info WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_student IS NOT NULL AND gender IS NOT NULL AND region IS NOT NULL AND highest_education IS NOT NULL AND age_band IS NOT NULL AND disability IS NOT NULL AND num_of_prev_attempts IS NOT NULL AND studied_credits IS NOT NULL AND final_result IS NOT NULL),
reg AS (SELECT DISTINCT ON (code_module, code_presentation, id_student) * FROM student_registration WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_student IS NOT NULL),
crs AS (SELECT DISTINCT ON (code_module, code_presentation) * FROM courses WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND module_presentation_length IS NOT NULL),
labels AS (
    SELECT si.code_module, si.code_presentation, si.id_student, gender, region, highest_education,
           imd_band, age_band, disability, num_of_prev_attempts, studied_credits, final_result,
           reg.date_registration, reg.date_unregistration, crs.module_presentation_length,
           CAST(final_result IN ('Fail', 'Withdrawn') AS INTEGER) AS at_risk,
           CAST(abs(reg.date_registration) AS INTEGER) AS registration_days_before_start,
           CAST(coalesce(reg.date_unregistration <= 60, false) AS INTEGER) AS has_unregistered_by_cutoff
    FROM si
    LEFT JOIN reg ON reg.code_module = si.code_module AND reg.code_presentation = si.code_presentation
                 AND reg.id_student = si.id_student
    LEFT JOIN crs ON crs.code_module = si.code_module AND crs.code_presentation = si.code_presentation
),
sa AS (SELECT DISTINCT * FROM student_assessment WHERE id_assessment IS NOT NULL AND id_student IS NOT NULL AND date_submitted IS NOT NULL AND is_banked IS NOT NULL AND date_submitted <= 60),
asm AS (SELECT DISTINCT ON (id_assessment) * FROM assessments WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_assessment IS NOT NULL AND assessment_type IS NOT NULL AND weight IS NOT NULL),
facts AS (
    SELECT sa.id_assessment, sa.id_student, sa.date_submitted, sa.is_banked, sa.score,
           asm.code_module, asm.code_presentation, asm.assessment_type, asm.date, asm.weight,
           sa.score * asm.weight AS weighted_score,
           CAST(asm.date IS NOT NULL AND sa.date_submitted > asm.date AS INTEGER) AS is_late,
           asm.date - sa.date_submitted AS days_before_due
    FROM sa LEFT JOIN asm ON asm.id_assessment = sa.id_assessment
),
afeat AS (
    SELECT code_module, code_presentation, id_student,
           CAST(count(*) AS BIGINT) AS assessment_submissions,
           avg(score) AS assessment_score_mean,
           min(score) AS assessment_score_min,
           max(score) AS assessment_score_max,
           sum(weight) AS assessment_weight_sum,
           coalesce(sum(weighted_score), 0.0) AS assessment_weighted_score_sum,
           CAST(sum(is_late) AS BIGINT) AS assessment_late_count,
           avg(days_before_due) AS assessment_days_before_due_mean,
           CAST(sum(is_banked) AS BIGINT) AS assessment_banked_count,
           CASE WHEN sum(weight) = 0 THEN NULL
                ELSE least(coalesce(sum(weighted_score), 0.0) / sum(weight),
                          coalesce(max(score), coalesce(sum(weighted_score), 0.0) / sum(weight))) END AS assessment_weighted_score_mean
    FROM facts WHERE code_module IS NOT NULL
    GROUP BY code_module, code_presentation, id_student
),
due AS (
    SELECT code_module, code_presentation, count(*) AS n FROM asm
    WHERE date IS NOT NULL AND date <= 60 GROUP BY ALL
),
compl AS (
    SELECT f.code_module, f.code_presentation, f.id_student, f.assessment_submissions,
           CAST(coalesce(d.n, 0) AS BIGINT) AS assessments_due_by_cutoff,
           CASE WHEN coalesce(d.n, 0) = 0 THEN NULL
                ELSE f.assessment_submissions / d.n END AS assessment_completion_ratio
    FROM afeat f LEFT JOIN due d
      ON d.code_module = f.code_module AND d.code_presentation = f.code_presentation
),
sites AS (SELECT DISTINCT ON (id_site, code_module, code_presentation) * FROM vle WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_site IS NOT NULL AND activity_type IS NOT NULL),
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
),
frame AS (
SELECT l.code_module, l.code_presentation, l.id_student, l.gender, l.region, l.highest_education, coalesce(l.imd_band, 'Unknown') AS imd_band, l.age_band, l.disability, l.num_of_prev_attempts, l.studied_credits, l.final_result, l.date_registration, l.date_unregistration, l.module_presentation_length, l.at_risk, l.registration_days_before_start, l.has_unregistered_by_cutoff,
       coalesce(afeat.assessment_submissions, 0) AS assessment_submissions,
       coalesce(afeat.assessment_score_mean, 0.0) AS assessment_score_mean,
       coalesce(afeat.assessment_score_min, 0.0) AS assessment_score_min,
       coalesce(afeat.assessment_score_max, 0.0) AS assessment_score_max,
       coalesce(afeat.assessment_weight_sum, 0.0) AS assessment_weight_sum,
       coalesce(afeat.assessment_weighted_score_sum, 0.0) AS assessment_weighted_score_sum,
       coalesce(afeat.assessment_late_count, 0) AS assessment_late_count,
       coalesce(afeat.assessment_days_before_due_mean, 0.0) AS assessment_days_before_due_mean,
       coalesce(afeat.assessment_banked_count, 0) AS assessment_banked_count,
       coalesce(afeat.assessment_weighted_score_mean, 0.0) AS assessment_weighted_score_mean,
       coalesce(compl.assessments_due_by_cutoff, 0) AS assessments_due_by_cutoff,
       coalesce(compl.assessment_completion_ratio, 0.0) AS assessment_completion_ratio,
       coalesce(cw.vle_total_clicks, 0) AS vle_total_clicks,
       coalesce(cw.vle_clicks_pre_course, 0) AS vle_clicks_pre_course,
       coalesce(cw.vle_clicks_first_14, 0) AS vle_clicks_first_14,
       coalesce(cw.vle_clicks_first_30, 0) AS vle_clicks_first_30,
       coalesce(cw.vle_clicks_recent_14, 0) AS vle_clicks_recent_14,
       coalesce(de.vle_active_days, 0) AS vle_active_days,
       coalesce(de.vle_mean_clicks_active_day, 0.0) AS vle_mean_clicks_active_day,
       coalesce(de.vle_max_clicks_active_day, 0) AS vle_max_clicks_active_day,
       coalesce(ap.vle_activity_forumng, 0) AS vle_activity_forumng,
       coalesce(ap.vle_activity_homepage, 0) AS vle_activity_homepage,
       coalesce(ap.vle_activity_oucontent, 0) AS vle_activity_oucontent,
       coalesce(ap.vle_activity_page, 0) AS vle_activity_page,
       coalesce(ap.vle_activity_quiz, 0) AS vle_activity_quiz,
       coalesce(ap.vle_activity_resource, 0) AS vle_activity_resource,
       coalesce(ap.vle_activity_subpage, 0) AS vle_activity_subpage,
       coalesce(ap.vle_activity_url, 0) AS vle_activity_url,
       coalesce(ap.vle_activity_glossary, 0) AS vle_activity_glossary,
       coalesce(ap.vle_activity_wiki_page, 0) AS vle_activity_wiki_page,
       coalesce(ap.vle_activity_live_session, 0) AS vle_activity_live_session,
       coalesce(ap.vle_activity_folder, 0) AS vle_activity_folder,
       coalesce(ap.vle_activity_survey, 0) AS vle_activity_survey,
       coalesce(ap.vle_activity_data_set, 0) AS vle_activity_data_set
FROM labels l
LEFT JOIN afeat ON afeat.code_module = l.code_module AND afeat.code_presentation = l.code_presentation AND afeat.id_student = l.id_student
LEFT JOIN compl ON compl.code_module = l.code_module AND compl.code_presentation = l.code_presentation AND compl.id_student = l.id_student
LEFT JOIN cw ON cw.code_module = l.code_module AND cw.code_presentation = l.code_presentation AND cw.id_student = l.id_student
LEFT JOIN de ON de.code_module = l.code_module AND de.code_presentation = l.code_presentation AND de.id_student = l.id_student
LEFT JOIN ap ON ap.code_module = l.code_module AND ap.code_presentation = l.code_presentation AND ap.id_student = l.id_student
)
SELECT code_module, code_presentation, count(*) AS enrolments,
       avg(CAST(at_risk AS DOUBLE)) AS at_risk_share,
       avg(CAST(has_unregistered_by_cutoff AS DOUBLE)) AS unregistered_share,
       avg(CAST(vle_total_clicks AS DOUBLE)) AS mean_clicks,
       avg(CASE WHEN vle_total_clicks = 0 THEN 1.0 ELSE 0.0 END) AS inactive_share,
       avg(CAST(assessment_submissions AS DOUBLE)) AS mean_submissions,
       avg(CASE WHEN assessment_submissions > 0 THEN assessment_score_mean END) AS mean_score
FROM frame GROUP BY code_module, code_presentation

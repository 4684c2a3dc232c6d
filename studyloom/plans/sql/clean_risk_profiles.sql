-- Profiles built from the feature table (cutoff 60), each with its first failing input.
WITH si_c60 AS (SELECT DISTINCT ON (code_module, code_presentation, id_student) * FROM student_info WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_student IS NOT NULL AND gender IS NOT NULL AND region IS NOT NULL AND highest_education IS NOT NULL AND age_band IS NOT NULL AND disability IS NOT NULL AND num_of_prev_attempts IS NOT NULL AND studied_credits IS NOT NULL AND final_result IS NOT NULL),
reg_c60 AS (SELECT DISTINCT ON (code_module, code_presentation, id_student) * FROM student_registration WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_student IS NOT NULL),
crs_c60 AS (SELECT DISTINCT ON (code_module, code_presentation) * FROM courses WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND module_presentation_length IS NOT NULL),
labels_c60 AS (
    SELECT si_c60.code_module, si_c60.code_presentation, si_c60.id_student, gender, region, highest_education,
           imd_band, age_band, disability, num_of_prev_attempts, studied_credits, final_result,
           reg_c60.date_registration, reg_c60.date_unregistration, crs_c60.module_presentation_length,
           CAST(final_result IN ('Fail', 'Withdrawn') AS INTEGER) AS at_risk,
           CAST(abs(reg_c60.date_registration) AS INTEGER) AS registration_days_before_start,
           CAST(coalesce(reg_c60.date_unregistration <= 60, false) AS INTEGER) AS has_unregistered_by_cutoff
    FROM si_c60
    LEFT JOIN reg_c60 ON reg_c60.code_module = si_c60.code_module AND reg_c60.code_presentation = si_c60.code_presentation
                 AND reg_c60.id_student = si_c60.id_student
    LEFT JOIN crs_c60 ON crs_c60.code_module = si_c60.code_module AND crs_c60.code_presentation = si_c60.code_presentation
),
sa_c60 AS (SELECT DISTINCT * FROM student_assessment WHERE id_assessment IS NOT NULL AND id_student IS NOT NULL AND date_submitted IS NOT NULL AND is_banked IS NOT NULL AND date_submitted <= 60),
asm_c60 AS (SELECT DISTINCT ON (id_assessment) * FROM assessments WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_assessment IS NOT NULL AND assessment_type IS NOT NULL AND weight IS NOT NULL),
facts_c60 AS (
    SELECT sa_c60.id_assessment, sa_c60.id_student, sa_c60.date_submitted, sa_c60.is_banked, sa_c60.score,
           asm_c60.code_module, asm_c60.code_presentation, asm_c60.assessment_type, asm_c60.date, asm_c60.weight,
           sa_c60.score * asm_c60.weight AS weighted_score,
           CAST(asm_c60.date IS NOT NULL AND sa_c60.date_submitted > asm_c60.date AS INTEGER) AS is_late,
           asm_c60.date - sa_c60.date_submitted AS days_before_due
    FROM sa_c60 LEFT JOIN asm_c60 ON asm_c60.id_assessment = sa_c60.id_assessment
),
afeat_c60 AS (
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
    FROM facts_c60 WHERE code_module IS NOT NULL
    GROUP BY code_module, code_presentation, id_student
),
due_c60 AS (
    SELECT code_module, code_presentation, count(*) AS n FROM asm_c60
    WHERE date IS NOT NULL AND date <= 60 GROUP BY ALL
),
compl_c60 AS (
    SELECT f.code_module, f.code_presentation, f.id_student, f.assessment_submissions,
           CAST(coalesce(d.n, 0) AS BIGINT) AS assessments_due_by_cutoff,
           CASE WHEN coalesce(d.n, 0) = 0 THEN NULL
                ELSE f.assessment_submissions / d.n END AS assessment_completion_ratio
    FROM afeat_c60 f LEFT JOIN due_c60 d
      ON d.code_module = f.code_module AND d.code_presentation = f.code_presentation
),
sites_c60 AS (SELECT DISTINCT ON (id_site, code_module, code_presentation) * FROM vle WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_site IS NOT NULL AND activity_type IS NOT NULL),
cf_c60 AS (
    SELECT sv.code_module, sv.code_presentation, sv.id_student, sv.id_site, sv.date, sv.sum_click,
           sites_c60.activity_type
    FROM student_vle sv LEFT JOIN sites_c60
      ON sites_c60.id_site = sv.id_site AND sites_c60.code_module = sv.code_module
     AND sites_c60.code_presentation = sv.code_presentation
    WHERE sv.code_module IS NOT NULL AND sv.code_presentation IS NOT NULL AND sv.id_student IS NOT NULL AND sv.id_site IS NOT NULL AND sv.date IS NOT NULL AND sv.sum_click IS NOT NULL AND sv.date <= 60
),
cw_c60 AS (
    SELECT code_module, code_presentation, id_student,
           CAST(sum(sum_click) AS BIGINT) AS vle_total_clicks,
           CAST(coalesce(sum(sum_click) FILTER (WHERE date < 0), 0) AS BIGINT) AS vle_clicks_pre_course,
           CAST(coalesce(sum(sum_click) FILTER (WHERE date BETWEEN 0 AND 13), 0) AS BIGINT) AS vle_clicks_first_14,
           CAST(coalesce(sum(sum_click) FILTER (WHERE date BETWEEN 0 AND 29), 0) AS BIGINT) AS vle_clicks_first_30,
           CAST(coalesce(sum(sum_click) FILTER (WHERE date BETWEEN 60 - 13 AND 60), 0) AS BIGINT) AS vle_clicks_recent_14
    FROM cf_c60 GROUP BY code_module, code_presentation, id_student
),
days_c60 AS (SELECT code_module, code_presentation, id_student, date, sum(sum_click) AS c FROM cf_c60 GROUP BY code_module, code_presentation, id_student, date),
de_c60 AS (
    SELECT code_module, code_presentation, id_student, CAST(count(*) AS BIGINT) AS vle_active_days,
           avg(c) AS vle_mean_clicks_active_day, CAST(max(c) AS BIGINT) AS vle_max_clicks_active_day
    FROM days_c60 GROUP BY code_module, code_presentation, id_student
),
ap_c60 AS (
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
    FROM cf_c60 WHERE activity_type IS NOT NULL GROUP BY code_module, code_presentation, id_student
),
frame_c60 AS (
SELECT l.code_module, l.code_presentation, l.id_student, l.gender, l.region, l.highest_education, coalesce(l.imd_band, 'Unknown') AS imd_band, l.age_band, l.disability, l.num_of_prev_attempts, l.studied_credits, l.final_result, l.date_registration, l.date_unregistration, l.module_presentation_length, l.at_risk, l.registration_days_before_start, l.has_unregistered_by_cutoff,
       coalesce(afeat_c60.assessment_submissions, 0) AS assessment_submissions,
       coalesce(afeat_c60.assessment_score_mean, 0.0) AS assessment_score_mean,
       coalesce(afeat_c60.assessment_score_min, 0.0) AS assessment_score_min,
       coalesce(afeat_c60.assessment_score_max, 0.0) AS assessment_score_max,
       coalesce(afeat_c60.assessment_weight_sum, 0.0) AS assessment_weight_sum,
       coalesce(afeat_c60.assessment_weighted_score_sum, 0.0) AS assessment_weighted_score_sum,
       coalesce(afeat_c60.assessment_late_count, 0) AS assessment_late_count,
       coalesce(afeat_c60.assessment_days_before_due_mean, 0.0) AS assessment_days_before_due_mean,
       coalesce(afeat_c60.assessment_banked_count, 0) AS assessment_banked_count,
       coalesce(afeat_c60.assessment_weighted_score_mean, 0.0) AS assessment_weighted_score_mean,
       coalesce(compl_c60.assessments_due_by_cutoff, 0) AS assessments_due_by_cutoff,
       coalesce(compl_c60.assessment_completion_ratio, 0.0) AS assessment_completion_ratio,
       coalesce(cw_c60.vle_total_clicks, 0) AS vle_total_clicks,
       coalesce(cw_c60.vle_clicks_pre_course, 0) AS vle_clicks_pre_course,
       coalesce(cw_c60.vle_clicks_first_14, 0) AS vle_clicks_first_14,
       coalesce(cw_c60.vle_clicks_first_30, 0) AS vle_clicks_first_30,
       coalesce(cw_c60.vle_clicks_recent_14, 0) AS vle_clicks_recent_14,
       coalesce(de_c60.vle_active_days, 0) AS vle_active_days,
       coalesce(de_c60.vle_mean_clicks_active_day, 0.0) AS vle_mean_clicks_active_day,
       coalesce(de_c60.vle_max_clicks_active_day, 0) AS vle_max_clicks_active_day,
       coalesce(ap_c60.vle_activity_forumng, 0) AS vle_activity_forumng,
       coalesce(ap_c60.vle_activity_homepage, 0) AS vle_activity_homepage,
       coalesce(ap_c60.vle_activity_oucontent, 0) AS vle_activity_oucontent,
       coalesce(ap_c60.vle_activity_page, 0) AS vle_activity_page,
       coalesce(ap_c60.vle_activity_quiz, 0) AS vle_activity_quiz,
       coalesce(ap_c60.vle_activity_resource, 0) AS vle_activity_resource,
       coalesce(ap_c60.vle_activity_subpage, 0) AS vle_activity_subpage,
       coalesce(ap_c60.vle_activity_url, 0) AS vle_activity_url,
       coalesce(ap_c60.vle_activity_glossary, 0) AS vle_activity_glossary,
       coalesce(ap_c60.vle_activity_wiki_page, 0) AS vle_activity_wiki_page,
       coalesce(ap_c60.vle_activity_live_session, 0) AS vle_activity_live_session,
       coalesce(ap_c60.vle_activity_folder, 0) AS vle_activity_folder,
       coalesce(ap_c60.vle_activity_survey, 0) AS vle_activity_survey,
       coalesce(ap_c60.vle_activity_data_set, 0) AS vle_activity_data_set
FROM labels_c60 l
LEFT JOIN afeat_c60 ON afeat_c60.code_module = l.code_module AND afeat_c60.code_presentation = l.code_presentation AND afeat_c60.id_student = l.id_student
LEFT JOIN compl_c60 ON compl_c60.code_module = l.code_module AND compl_c60.code_presentation = l.code_presentation AND compl_c60.id_student = l.id_student
LEFT JOIN cw_c60 ON cw_c60.code_module = l.code_module AND cw_c60.code_presentation = l.code_presentation AND cw_c60.id_student = l.id_student
LEFT JOIN de_c60 ON de_c60.code_module = l.code_module AND de_c60.code_presentation = l.code_presentation AND de_c60.id_student = l.id_student
LEFT JOIN ap_c60 ON ap_c60.code_module = l.code_module AND ap_c60.code_presentation = l.code_presentation AND ap_c60.id_student = l.id_student),
built_c60 AS (SELECT id_student, CASE WHEN code_module IS NULL OR trim(code_module) = '' THEN 'AAA' ELSE code_module END AS code_module, CASE WHEN code_presentation IS NULL OR trim(code_presentation) = '' THEN '2014J' ELSE code_presentation END AS code_presentation, CASE WHEN gender IS NULL OR trim(gender) = '' THEN 'M' ELSE gender END AS gender, CASE WHEN region IS NULL OR trim(region) = '' THEN 'Unknown' ELSE region END AS region, CASE WHEN highest_education IS NULL OR trim(highest_education) = '' THEN 'A Level or Equivalent' ELSE highest_education END AS highest_education, CASE WHEN imd_band IS NULL OR trim(imd_band) = '' THEN 'Unknown' ELSE imd_band END AS imd_band, CASE WHEN age_band IS NULL OR trim(age_band) = '' THEN '0-35' ELSE age_band END AS age_band, CASE WHEN disability IS NULL OR trim(disability) = '' THEN 'N' ELSE disability END AS disability, coalesce(CAST(num_of_prev_attempts AS DOUBLE), 0.0) AS num_of_prev_attempts, coalesce(CAST(studied_credits AS DOUBLE), 60.0) AS studied_credits, coalesce(CAST(date_registration AS DOUBLE), -30.0) AS date_registration, coalesce(CAST(module_presentation_length AS DOUBLE), 240.0) AS module_presentation_length, coalesce(CAST(has_unregistered_by_cutoff AS DOUBLE), 0.0) AS has_unregistered_by_cutoff, coalesce(CAST(assessments_due_by_cutoff AS DOUBLE), 0.0) AS assessments_due_by_cutoff, coalesce(CAST(assessment_submissions AS DOUBLE), 0.0) AS assessment_submissions, coalesce(CAST(assessment_score_mean AS DOUBLE), 0.0) AS assessment_score_mean, coalesce(CAST(assessment_score_min AS DOUBLE), 0.0) AS assessment_score_min, coalesce(CAST(assessment_score_max AS DOUBLE), 0.0) AS assessment_score_max, coalesce(CAST(assessment_weight_sum AS DOUBLE), 0.0) AS assessment_weight_sum, coalesce(CAST(assessment_weighted_score_mean AS DOUBLE), 0.0) AS assessment_weighted_score_mean, coalesce(CAST(assessment_late_count AS DOUBLE), 0.0) AS assessment_late_count, coalesce(CAST(assessment_days_before_due_mean AS DOUBLE), 0.0) AS assessment_days_before_due_mean, coalesce(CAST(assessment_banked_count AS DOUBLE), 0.0) AS assessment_banked_count, coalesce(CAST(assessment_completion_ratio AS DOUBLE), 0.0) AS assessment_completion_ratio, coalesce(CAST(vle_total_clicks AS DOUBLE), 0.0) AS vle_total_clicks, coalesce(CAST(vle_clicks_pre_course AS DOUBLE), 0.0) AS vle_clicks_pre_course, coalesce(CAST(vle_clicks_first_14 AS DOUBLE), 0.0) AS vle_clicks_first_14, coalesce(CAST(vle_clicks_first_30 AS DOUBLE), 0.0) AS vle_clicks_first_30, coalesce(CAST(vle_clicks_recent_14 AS DOUBLE), 0.0) AS vle_clicks_recent_14, coalesce(CAST(vle_active_days AS DOUBLE), 0.0) AS vle_active_days, coalesce(CAST(vle_mean_clicks_active_day AS DOUBLE), 0.0) AS vle_mean_clicks_active_day, coalesce(CAST(vle_max_clicks_active_day AS DOUBLE), 0.0) AS vle_max_clicks_active_day, coalesce(CAST(vle_activity_forumng AS DOUBLE), 0.0) AS vle_activity_forumng, coalesce(CAST(vle_activity_homepage AS DOUBLE), 0.0) AS vle_activity_homepage, coalesce(CAST(vle_activity_oucontent AS DOUBLE), 0.0) AS vle_activity_oucontent, coalesce(CAST(vle_activity_page AS DOUBLE), 0.0) AS vle_activity_page, coalesce(CAST(vle_activity_quiz AS DOUBLE), 0.0) AS vle_activity_quiz, coalesce(CAST(vle_activity_resource AS DOUBLE), 0.0) AS vle_activity_resource, coalesce(CAST(vle_activity_subpage AS DOUBLE), 0.0) AS vle_activity_subpage, coalesce(CAST(vle_activity_url AS DOUBLE), 0.0) AS vle_activity_url FROM frame_c60),
checked_c60 AS (SELECT code_module, code_presentation, id_student, gender, region, highest_education, imd_band, age_band, disability, num_of_prev_attempts, studied_credits, date_registration, module_presentation_length, CASE WHEN has_unregistered_by_cutoff <> 0 THEN 1.0 ELSE has_unregistered_by_cutoff END AS has_unregistered_by_cutoff, assessments_due_by_cutoff, assessment_submissions, assessment_score_mean, assessment_score_min, assessment_score_max, assessment_weight_sum, assessment_weighted_score_mean, assessment_late_count, assessment_days_before_due_mean, assessment_banked_count, assessment_completion_ratio, vle_total_clicks, vle_clicks_pre_course, vle_clicks_first_14, vle_clicks_first_30, vle_clicks_recent_14, vle_active_days, vle_mean_clicks_active_day, vle_max_clicks_active_day, vle_activity_forumng, vle_activity_homepage, vle_activity_oucontent, vle_activity_page, vle_activity_quiz, vle_activity_resource, vle_activity_subpage, vle_activity_url, CASE WHEN num_of_prev_attempts IS NULL OR isnan(num_of_prev_attempts) OR isinf(num_of_prev_attempts) OR num_of_prev_attempts < 0 THEN 'out_of_range:num_of_prev_attempts' WHEN studied_credits IS NULL OR isnan(studied_credits) OR isinf(studied_credits) OR studied_credits < 0 THEN 'out_of_range:studied_credits' WHEN date_registration IS NULL OR isnan(date_registration) OR isinf(date_registration) THEN 'out_of_range:date_registration' WHEN module_presentation_length IS NULL OR isnan(module_presentation_length) OR isinf(module_presentation_length) OR module_presentation_length < 0 THEN 'out_of_range:module_presentation_length' WHEN has_unregistered_by_cutoff IS NULL OR isnan(has_unregistered_by_cutoff) OR isinf(has_unregistered_by_cutoff) OR has_unregistered_by_cutoff < 0 THEN 'out_of_range:has_unregistered_by_cutoff' WHEN assessments_due_by_cutoff IS NULL OR isnan(assessments_due_by_cutoff) OR isinf(assessments_due_by_cutoff) OR assessments_due_by_cutoff < 0 THEN 'out_of_range:assessments_due_by_cutoff' WHEN assessment_submissions IS NULL OR isnan(assessment_submissions) OR isinf(assessment_submissions) OR assessment_submissions < 0 THEN 'out_of_range:assessment_submissions' WHEN assessment_score_mean IS NULL OR isnan(assessment_score_mean) OR isinf(assessment_score_mean) OR assessment_score_mean < 0 OR assessment_score_mean > 100 THEN 'out_of_range:assessment_score_mean' WHEN assessment_score_min IS NULL OR isnan(assessment_score_min) OR isinf(assessment_score_min) OR assessment_score_min < 0 OR assessment_score_min > 100 THEN 'out_of_range:assessment_score_min' WHEN assessment_score_max IS NULL OR isnan(assessment_score_max) OR isinf(assessment_score_max) OR assessment_score_max < 0 OR assessment_score_max > 100 THEN 'out_of_range:assessment_score_max' WHEN assessment_weight_sum IS NULL OR isnan(assessment_weight_sum) OR isinf(assessment_weight_sum) THEN 'out_of_range:assessment_weight_sum' WHEN assessment_weighted_score_mean IS NULL OR isnan(assessment_weighted_score_mean) OR isinf(assessment_weighted_score_mean) OR assessment_weighted_score_mean < 0 OR assessment_weighted_score_mean > 100 THEN 'out_of_range:assessment_weighted_score_mean' WHEN assessment_late_count IS NULL OR isnan(assessment_late_count) OR isinf(assessment_late_count) OR assessment_late_count < 0 THEN 'out_of_range:assessment_late_count' WHEN assessment_days_before_due_mean IS NULL OR isnan(assessment_days_before_due_mean) OR isinf(assessment_days_before_due_mean) THEN 'out_of_range:assessment_days_before_due_mean' WHEN assessment_banked_count IS NULL OR isnan(assessment_banked_count) OR isinf(assessment_banked_count) OR assessment_banked_count < 0 THEN 'out_of_range:assessment_banked_count' WHEN assessment_completion_ratio IS NULL OR isnan(assessment_completion_ratio) OR isinf(assessment_completion_ratio) OR assessment_completion_ratio < 0 OR assessment_completion_ratio > 1 THEN 'out_of_range:assessment_completion_ratio' WHEN vle_total_clicks IS NULL OR isnan(vle_total_clicks) OR isinf(vle_total_clicks) OR vle_total_clicks < 0 THEN 'out_of_range:vle_total_clicks' WHEN vle_clicks_pre_course IS NULL OR isnan(vle_clicks_pre_course) OR isinf(vle_clicks_pre_course) OR vle_clicks_pre_course < 0 THEN 'out_of_range:vle_clicks_pre_course' WHEN vle_clicks_first_14 IS NULL OR isnan(vle_clicks_first_14) OR isinf(vle_clicks_first_14) OR vle_clicks_first_14 < 0 THEN 'out_of_range:vle_clicks_first_14' WHEN vle_clicks_first_30 IS NULL OR isnan(vle_clicks_first_30) OR isinf(vle_clicks_first_30) OR vle_clicks_first_30 < 0 THEN 'out_of_range:vle_clicks_first_30' WHEN vle_clicks_recent_14 IS NULL OR isnan(vle_clicks_recent_14) OR isinf(vle_clicks_recent_14) OR vle_clicks_recent_14 < 0 THEN 'out_of_range:vle_clicks_recent_14' WHEN vle_active_days IS NULL OR isnan(vle_active_days) OR isinf(vle_active_days) OR vle_active_days < 0 THEN 'out_of_range:vle_active_days' WHEN vle_mean_clicks_active_day IS NULL OR isnan(vle_mean_clicks_active_day) OR isinf(vle_mean_clicks_active_day) OR vle_mean_clicks_active_day < 0 THEN 'out_of_range:vle_mean_clicks_active_day' WHEN vle_max_clicks_active_day IS NULL OR isnan(vle_max_clicks_active_day) OR isinf(vle_max_clicks_active_day) OR vle_max_clicks_active_day < 0 THEN 'out_of_range:vle_max_clicks_active_day' WHEN vle_activity_forumng IS NULL OR isnan(vle_activity_forumng) OR isinf(vle_activity_forumng) OR vle_activity_forumng < 0 THEN 'out_of_range:vle_activity_forumng' WHEN vle_activity_homepage IS NULL OR isnan(vle_activity_homepage) OR isinf(vle_activity_homepage) OR vle_activity_homepage < 0 THEN 'out_of_range:vle_activity_homepage' WHEN vle_activity_oucontent IS NULL OR isnan(vle_activity_oucontent) OR isinf(vle_activity_oucontent) OR vle_activity_oucontent < 0 THEN 'out_of_range:vle_activity_oucontent' WHEN vle_activity_page IS NULL OR isnan(vle_activity_page) OR isinf(vle_activity_page) OR vle_activity_page < 0 THEN 'out_of_range:vle_activity_page' WHEN vle_activity_quiz IS NULL OR isnan(vle_activity_quiz) OR isinf(vle_activity_quiz) OR vle_activity_quiz < 0 THEN 'out_of_range:vle_activity_quiz' WHEN vle_activity_resource IS NULL OR isnan(vle_activity_resource) OR isinf(vle_activity_resource) OR vle_activity_resource < 0 THEN 'out_of_range:vle_activity_resource' WHEN vle_activity_subpage IS NULL OR isnan(vle_activity_subpage) OR isinf(vle_activity_subpage) OR vle_activity_subpage < 0 THEN 'out_of_range:vle_activity_subpage' WHEN vle_activity_url IS NULL OR isnan(vle_activity_url) OR isinf(vle_activity_url) OR vle_activity_url < 0 THEN 'out_of_range:vle_activity_url' END AS reject_reason FROM built_c60)
SELECT code_module, code_presentation, id_student, has_unregistered_by_cutoff, reject_reason FROM checked_c60

-- One labelled row per distinct enrolment, cutoff day 60.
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
)
SELECT * FROM labels

-- Rows read, rows breaking their non-null promises and distinct rows per course table.
SELECT 'student_info' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE code_module IS NULL OR code_presentation IS NULL OR id_student IS NULL OR gender IS NULL OR region IS NULL OR highest_education IS NULL OR age_band IS NULL OR disability IS NULL OR num_of_prev_attempts IS NULL OR studied_credits IS NULL OR final_result IS NULL) AS BIGINT) AS rows_bad, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM student_info)) AS distinct_rows FROM student_info
UNION ALL
SELECT 'student_registration' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE code_module IS NULL OR code_presentation IS NULL OR id_student IS NULL) AS BIGINT) AS rows_bad, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM student_registration)) AS distinct_rows FROM student_registration
UNION ALL
SELECT 'courses' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE code_module IS NULL OR code_presentation IS NULL OR module_presentation_length IS NULL) AS BIGINT) AS rows_bad, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM courses)) AS distinct_rows FROM courses
UNION ALL
SELECT 'assessments' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE code_module IS NULL OR code_presentation IS NULL OR id_assessment IS NULL OR assessment_type IS NULL OR weight IS NULL) AS BIGINT) AS rows_bad, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM assessments)) AS distinct_rows FROM assessments
UNION ALL
SELECT 'student_assessment' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE id_assessment IS NULL OR id_student IS NULL OR date_submitted IS NULL OR is_banked IS NULL) AS BIGINT) AS rows_bad, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM student_assessment)) AS distinct_rows FROM student_assessment
UNION ALL
SELECT 'vle' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE code_module IS NULL OR code_presentation IS NULL OR id_site IS NULL OR activity_type IS NULL) AS BIGINT) AS rows_bad, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM vle)) AS distinct_rows FROM vle
UNION ALL
SELECT 'student_vle' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE code_module IS NULL OR code_presentation IS NULL OR id_student IS NULL OR id_site IS NULL OR date IS NULL OR sum_click IS NULL) AS BIGINT) AS rows_bad, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM student_vle)) AS distinct_rows FROM student_vle

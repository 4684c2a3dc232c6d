-- Assessments due by day 60 per enrolment with submissions, and the share submitted.
WITH sa AS (SELECT DISTINCT * FROM student_assessment WHERE id_assessment IS NOT NULL AND id_student IS NOT NULL AND date_submitted IS NOT NULL AND is_banked IS NOT NULL AND date_submitted <= 60),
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
)
SELECT * FROM compl

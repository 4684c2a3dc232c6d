-- Train or test per enrolment by a seeded md5 bucket of the student (seed 42, a fifth held out).
WITH e AS (
    SELECT DISTINCT code_module, code_presentation, id_student FROM student_info
    WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_student IS NOT NULL
      AND gender IS NOT NULL AND region IS NOT NULL AND highest_education IS NOT NULL
      AND age_band IS NOT NULL AND disability IS NOT NULL AND num_of_prev_attempts IS NOT NULL
      AND studied_credits IS NOT NULL AND final_result IS NOT NULL
)
SELECT code_module, code_presentation, id_student,
       CASE WHEN ('0x' || substr(md5('42:' || id_student), 1, 8))::BIGINT % 10000 < 2000
            THEN 'test' ELSE 'train' END AS split
FROM e

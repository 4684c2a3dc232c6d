"""studyloom: learning-analytics jobs on Spark DataFrames.

Every operator takes and returns DataFrames keyed by learner (``user_id``) or by
course enrolment ``(code_module, code_presentation, id_student)`` and works on
all learners at once. Reference dates (``as_of``) and course-day cutoffs are
explicit parameters; no operator reads the wall clock.

Layout:

* ``sources``   - declared table schemas, readers, output locations
* ``functions`` - column expressions shared by operators (text, scoring, dates)
* ``operators`` - DataFrame -> DataFrame jobs (cleaning, activity, rankings,
  planning, course features, risk model, table maintenance, quotes, timers)
* ``plans``     - end-to-end jobs of ``(spark, data_dir)`` that read the tables,
  compose operators and return a result DataFrame
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

DEFAULT_AS_OF = "2024-02-07"
DEFAULT_CUTOFF = 60

__all__ = ["DEFAULT_AS_OF", "DEFAULT_CUTOFF"]

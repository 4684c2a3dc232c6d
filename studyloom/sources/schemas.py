"""Declared schemas of every table the jobs read.

Tables are never read with schema inference: a reader that gets a file whose
columns do not fit these types fails instead of silently changing types.
``REQUIRED`` lists, per table, the columns that must never be null; rows that
break it are counted by ``read_course_tables`` and kept out of features.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, B = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType()
DATE, TS = DateType(), TimestampType()

COURSE = (("code_module", S), ("code_presentation", S))
ENROLMENT = COURSE + (("id_student", L),)

SCHEMAS: dict[str, StructType] = {
    # course reference tables
    "courses": _schema(*COURSE, ("module_presentation_length", I)),
    "assessments": _schema(*COURSE, ("id_assessment", L), ("assessment_type", S),
                           ("date", I), ("weight", D)),
    "vle": _schema(*COURSE, ("id_site", L), ("activity_type", S)),
    # course enrolment tables
    "student_info": _schema(*ENROLMENT, ("gender", S), ("region", S),
                            ("highest_education", S), ("imd_band", S), ("age_band", S),
                            ("disability", S), ("num_of_prev_attempts", I),
                            ("studied_credits", I), ("final_result", S)),
    "student_registration": _schema(*ENROLMENT, ("date_registration", I),
                                    ("date_unregistration", I)),
    "student_assessment": _schema(("id_assessment", L), ("id_student", L),
                                  ("date_submitted", I), ("is_banked", I), ("score", D)),
    "student_vle": _schema(*ENROLMENT, ("id_site", L), ("date", I), ("sum_click", I)),
    # learner app tables
    "study_sessions": _schema(("id", L), ("user_id", L), ("subject", S),
                              ("duration_minutes", I), ("session_date", DATE),
                              ("created_at", TS)),
    "learner_enrolments": _schema(("link_id", L), ("user_id", L), ("code_module", S),
                                  ("code_presentation", S), ("id_student", L), ("linked_at", TS)),
    "academic_items": _schema(("id", L), ("user_id", L), ("title", S), ("subject_name", S),
                              ("item_kind", S), ("exam_type", S), ("chapters", S),
                              ("importance", S), ("confidence_percent", I),
                              ("due_date", DATE), ("created_at", TS)),
    "study_subjects": _schema(("id", L), ("user_id", L), ("name", S), ("priority", S),
                              ("confidence_percent", I), ("weekly_goal_minutes", I),
                              ("notes", S), ("created_at", TS)),
    "study_chapter_progress": _schema(("id", L), ("user_id", L), ("chapter_id", S),
                                      ("confidence_level", I), ("progress_status", S),
                                      ("is_finished", B), ("past_study_minutes", I),
                                      ("estimated_total_minutes", I), ("difficulty", I),
                                      ("updated_at", TS), ("created_at", TS)),
    "timer_events": _schema(("event_id", L), ("user_id", L), ("ts", TS), ("action", S),
                            ("mode", S), ("subject", S)),
    # shared tables used as sources of accounts and quotes
    "customer": _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I),
                        ("c_acctbal", D), ("c_mktsegment", S)),
    "conversations": _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
}

REQUIRED: dict[str, tuple[str, ...]] = {
    "courses": ("code_module", "code_presentation", "module_presentation_length"),
    "assessments": ("code_module", "code_presentation", "id_assessment",
                    "assessment_type", "weight"),
    "vle": ("code_module", "code_presentation", "id_site", "activity_type"),
    "student_info": ("code_module", "code_presentation", "id_student", "gender", "region",
                     "highest_education", "age_band", "disability",
                     "num_of_prev_attempts", "studied_credits", "final_result"),
    "student_registration": ("code_module", "code_presentation", "id_student"),
    "student_assessment": ("id_assessment", "id_student", "date_submitted", "is_banked"),
    "student_vle": ("code_module", "code_presentation", "id_student", "id_site", "date",
                    "sum_click"),
    "study_sessions": ("id", "subject", "duration_minutes", "session_date", "created_at"),
    "academic_items": ("id", "title", "item_kind", "importance", "confidence_percent",
                       "due_date", "created_at"),
    "study_subjects": ("id", "name", "priority", "confidence_percent", "created_at"),
    "study_chapter_progress": ("id", "chapter_id", "confidence_level", "progress_status",
                               "is_finished", "past_study_minutes", "updated_at",
                               "created_at"),
    "timer_events": ("event_id", "user_id", "ts", "action", "mode"),
    "learner_enrolments": ("link_id", "code_module", "code_presentation", "id_student",
                           "linked_at"),
    "customer": ("c_custkey",),
    "conversations": ("conv_id",),
}

COURSE_TABLES = ("student_info", "student_registration", "courses", "assessments",
                 "student_assessment", "vle", "student_vle")
LEARNER_TABLES = ("study_sessions", "academic_items", "study_subjects",
                  "study_chapter_progress")
COURSE_KEYS = ["code_module", "code_presentation"]
ENROLMENT_KEYS = ["code_module", "code_presentation", "id_student"]

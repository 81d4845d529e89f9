"""Validated, normalised views of the landed exports.

These are the tables every other analysis starts from, in the shape a user
reads them: export problems, the long cell form, question columns, students,
test forms, questions and answers.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.model import ExamTables
from examlens.operators.layout import header_problems
from examlens.operators.normalise import join_per_export, short_rows


ANSWER_COLUMNS = ["row_no", "question_id", "student_id", "points_raw", "points", "response", "display_time",
                  "presented_order", "graded"]


def export_validation(t: ExamTables) -> DataFrame:
    """One row per export and problem: missing or repeated columns and short rows.

    An export with a missing required column or a repeated name is invalid and
    is left out of every analysis; short rows are reported but read as blanks.
    """
    shorts = short_rows(t.export_rows, t.layout).select(
        "export_id", F.lit("short_rows").alias("problem"), F.col("n_short").cast("string").alias("detail"))
    return header_problems(t.layout).unionByName(shorts)


def export_cells(t: ExamTables) -> DataFrame:
    """One row per distinct sitting row of a valid export and header position."""
    headers = t.exports.join(t.valid_layout.select("export_id"), "export_id", "left_semi")
    return (join_per_export(t.export_rows, headers.select("export_id", "header"))
            .select("export_id", "row_no", "cells", F.posexplode("header").alias("pos0", "column"))
            .select("export_id", "row_no", (F.col("pos0") + 1).cast("int").alias("position"), "column",
                    F.coalesce(F.try_element_at(F.col("cells"), F.col("pos0") + 1), F.lit("")).alias("value")))


def question_columns(t: ExamTables) -> DataFrame:
    """Each valid export's question ids in header order."""
    return (t.valid_layout.select("export_id", F.inline("questions"))
            .select("export_id", F.col("question_pos").cast("int"), "question_id"))


def exam_students(t: ExamTables) -> DataFrame:
    return t.students.drop("form", "has_graded")


def exam_test_forms(t: ExamTables) -> DataFrame:
    return t.test_forms


def exam_questions(t: ExamTables) -> DataFrame:
    return t.questions.select("export_id", "question_id", F.col("question_pos").cast("int"), "name",
                              "max_points", "answer_key", "item_type", "score_type", "learning_goal",
                              "unit", "keywords")


def exam_answers(t: ExamTables) -> DataFrame:
    return t.answers.select("export_id", *ANSWER_COLUMNS)


def graded_answers(t: ExamTables) -> DataFrame:
    return t.graded.select("export_id", "row_no", "question_id", "student_id", "points", "points_raw",
                           "response", "name", "max_points", "answer_key", "item_type", "unit",
                           "learning_goal")


NORMALISED_TABLES_SQL = (Path(__file__).with_name("normalised_tables.sql")).read_text()


def with_tables(select: str) -> str:
    """A complete SQL query: the normalised-table CTEs followed by ``select``."""
    return "WITH\n" + NORMALISED_TABLES_SQL + "\n" + select


EXPORT_VALIDATION_SQL = with_tables("""
SELECT export_id, 'missing_column' AS problem, name AS detail FROM missing
UNION ALL
SELECT export_id, 'repeated_column', name FROM repeated
UNION ALL
SELECT r.export_id, 'short_rows', CAST(count(*) AS VARCHAR)
FROM drows r JOIN exports e ON e.export_id = r.export_id
WHERE len(r.cells) < len(e.header)
GROUP BY r.export_id
""")

EXPORT_CELLS_SQL = with_tables("""
SELECT r.export_id, r.row_no, h.pos AS position, h.name AS "column", coalesce(r.cells[h.pos], '') AS value
FROM drows r JOIN valid v ON v.export_id = r.export_id JOIN hdr h ON h.export_id = r.export_id
""")

QUESTION_COLUMNS_SQL = with_tables("""
SELECT n.export_id, n.question_pos, n.question_id FROM naam n JOIN valid v ON v.export_id = n.export_id
""")

EXAM_STUDENTS_SQL = with_tables("""
SELECT export_id, student_id, first_name, last_name, gender, keycode, points, max_points, result,
       last_row_no, n_rows
FROM students
""")

EXAM_TEST_FORMS_SQL = with_tables("""
SELECT export_id, form, test, centre, subject, max_points, last_row_no FROM forms
""")

EXAM_QUESTIONS_SQL = with_tables("""
SELECT export_id, question_id, question_pos, name, max_points, answer_key, item_type, score_type,
       learning_goal, unit, keywords
FROM questions
""")

EXAM_ANSWERS_SQL = with_tables("""
SELECT export_id, row_no, question_id, student_id, points_raw, points, response, display_time,
       presented_order, graded
FROM answers
""")

GRADED_ANSWERS_SQL = with_tables("""
SELECT export_id, row_no, question_id, student_id, points, points_raw, response, name, max_points,
       answer_key, item_type, unit, learning_goal
FROM graded
""")

"""Exam-results analytics on Spark.

Reads digital-exam exports (one wide CSV per exam, one row per sitting),
normalises them into students, test forms, questions and answers, and
computes question difficulty, distractor analysis, grades on the 1-10
scale, pass rates and Markdown reports for many exams at once.  Every
table and result is keyed by the export it came from.
"""

from examlens.model import ExamTables

__all__ = ["ExamTables"]

"""Batch jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed
Parquet tables (``exports``, ``export_rows``, ``cutoffs``, ``uploads``) and
returns a lazy DataFrame with the job's result.  They are the entry points a
scheduler or notebook calls; the operators they wrap take an ``ExamTables``
bundle and can be combined freely.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.model import ExamTables
from examlens.operators import (choices, distributions, exams, grading, history, item_bank, monitoring, quality, reports,
                                scores)
from examlens.plans import ingest, publish, release
from examlens.session import scratch_dir
from examlens.sources import tables
from examlens.sources import uploads as upload_source
from examlens.streaming import scores_stream, uploads_stream

# A stream that has to catch up takes files of so many bytes at once: every micro-batch has a fixed cost.
CATCH_UP = 1 << 30


def _tables(spark: SparkSession, data_dir: str) -> ExamTables:
    return ExamTables.from_dir(spark, data_dir)


# -- validated, normalised tables ----------------------------------------------

def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems found in every landed export; invalid exports are quarantined."""
    return exams.export_validation(_tables(spark, data_dir))


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per cell of every distinct sitting row, named by its header."""
    return exams.export_cells(_tables(spark, data_dir))


def exam_question_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return exams.question_columns(_tables(spark, data_dir))


def exam_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return exams.exam_students(_tables(spark, data_dir))


def exam_test_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return exams.exam_test_forms(_tables(spark, data_dir))


def exam_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return exams.exam_questions(_tables(spark, data_dir))


def exam_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return exams.exam_answers(_tables(spark, data_dir))


def graded_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return exams.graded_answers(_tables(spark, data_dir))


def graded_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.graded_students(_tables(spark, data_dir))


def student_answer_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.student_answer_sheet(_tables(spark, data_dir)).select(
        "export_id", "student_id", "row_no", "question_id", "name", "response", "answer_key", "points",
        "max_points", F.col("position").cast("int"))


# -- difficulty ---------------------------------------------------------------

def question_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difficulty of every question: share of available points earned by graded answers."""
    return scores.question_scores(_tables(spark, data_dir))


def question_scores_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question difficulty with points read up to their first non-numeric character."""
    return scores.question_scores(_tables(spark, data_dir), compat=True)


def item_type_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.item_type_scores(_tables(spark, data_dir))


def unit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.unit_scores(_tables(spark, data_dir))


def student_unit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.student_unit_scores(_tables(spark, data_dir))


def learning_goal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.learning_goal_scores(_tables(spark, data_dir))


def student_learning_goal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.student_learning_goal_scores(_tables(spark, data_dir))


def exam_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.exam_units(_tables(spark, data_dir))


def choice_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.choice_questions(_tables(spark, data_dir))


def available_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.available_sections(_tables(spark, data_dir))


def hardest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hardest questions of every export."""
    return scores.hardest_questions(_tables(spark, data_dir))


# -- distributions and distractors ----------------------------------------------

def points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.points_distribution(_tables(spark, data_dir)).select(
        "export_id", "question_id", "name", "points", "n_answers")


def unit_points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.unit_points_distribution(_tables(spark, data_dir))


def stacked_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.stacked_segments(distributions.points_distribution(_tables(spark, data_dir)))


def choice_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return choices.choice_vocabulary(_tables(spark, data_dir)).select(
        "export_id", "choice", F.col("position").cast("int"))


def choice_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return choices.choice_distribution(_tables(spark, data_dir)).select(
        "export_id", "question_id", "name", "answer_key", "choice", "n_answers")


def choice_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return choices.choice_matrix(_tables(spark, data_dir)).drop("question_pos")


def choice_matrix_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return choices.choice_matrix(_tables(spark, data_dir), compat=True).drop("question_pos")


def key_vs_distractor(spark: SparkSession, data_dir: str) -> DataFrame:
    return choices.key_vs_distractor(_tables(spark, data_dir))


# -- question quality -----------------------------------------------------------

def item_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every question separates students, and what it adds to its exam's reliability."""
    return quality.item_analysis(_tables(spark, data_dir))


def void_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions whose distractor beat the key, with both, as grounds for voiding them."""
    return quality.void_questions(_tables(spark, data_dir))


def void_flawed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students of exams with void questions, regraded without those questions."""
    return quality.regraded_students(_tables(spark, data_dir))


# -- grading ------------------------------------------------------------------

def primary_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.primary_form(_tables(spark, data_dir))


def student_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.student_scores(_tables(spark, data_dir)).select(
        "export_id", "student_id", "first_name", "last_name", "points", "pct", "position")


def student_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades 1-10 of every graded student of an export with an accepted cutoff."""
    return grading.student_grades(_tables(spark, data_dir)).select(
        "export_id", "student_id", "first_name", "last_name", "points", "pct", "cutoff_pct", "grade",
        "whole_grade", "passed", "position")


def student_grades_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.student_grades(_tables(spark, data_dir), compat=True).select(
        "export_id", "student_id", "points", "cutoff_pct", "grade", "whole_grade", "passed")


def rejected_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports whose stored cutoff lies outside (0, 100) and is therefore ignored."""
    return _tables(spark, data_dir).rejected_cutoffs


def conversion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.conversion_table(_tables(spark, data_dir))


def pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.pass_rate(_tables(spark, data_dir))


def grade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.grade_histogram(_tables(spark, data_dir))


def exam_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.exam_summary(_tables(spark, data_dir))


def form_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.form_pass_rates(_tables(spark, data_dir))


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.cutoff_sweep(_tables(spark, data_dir))


def grade_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return grading.grade_quantiles_approx(_tables(spark, data_dir))


# -- report sections ------------------------------------------------------------

def section_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.section_summary(_tables(spark, data_dir))


def section_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.section_conversion(_tables(spark, data_dir))


def section_student_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.section_student_scores(_tables(spark, data_dir))


def section_item_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.section_item_types(_tables(spark, data_dir))


def section_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.section_units(_tables(spark, data_dir))


def section_learning_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.section_learning_goals(_tables(spark, data_dir))


def section_question_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.section_question_scores(_tables(spark, data_dir))


def section_choice_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.section_choice_distribution(_tables(spark, data_dir).summarised())


def student_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Markdown feedback document per graded student, as ordered lines.

    The feedback reads the normalised tables five ways, so they are
    checkpointed once first.
    """
    return reports.student_feedback(_tables(spark, data_dir).checkpointed())


def exam_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full Markdown report of every export, as ordered lines."""
    return reports.exam_report(_tables(spark, data_dir).checkpointed())


def exam_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of each export's full report, numbered as in the document."""
    return exam_report(spark, data_dir)


def student_feedback_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of each graded student's feedback document."""
    return student_feedback(spark, data_dir).withColumn("line_no", F.col("line_no").cast("int"))


# -- operations and audit ---------------------------------------------------------

def exam_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.exam_dashboard(_tables(spark, data_dir))


def grading_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.grading_backlog(_tables(spark, data_dir))


def repeated_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.repeated_students(_tables(spark, data_dir))


def unparsable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.unparsable_cells(_tables(spark, data_dir))


def distinct_students_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.distinct_students_approx(_tables(spark, data_dir))


# -- across exams -------------------------------------------------------------------

def reexport_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.reexport_changes(_tables(spark, data_dir))


def student_exam_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.student_exam_history(_tables(spark, data_dir))


def item_reuse_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.item_reuse_difficulty(_tables(spark, data_dir))


def test_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.test_pass_rates(_tables(spark, data_dir))


def calibrate_item_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difficulty of all questions on one scale that allows for how able each exam's students were."""
    return item_bank.calibrate_item_bank(_tables(spark, data_dir))


# -- loads and published files ------------------------------------------------------
# These write to a fresh folder under the session's shared checkpoint folder
# and return what they read back from it.

def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, normalise and store every landed export; counts per loaded export."""
    return ingest.ingest_exports(_tables(spark, data_dir), scratch_dir(spark, "ingest"))


def refresh_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current version of every exam; one row per exam path."""
    return ingest.refresh_exams(_tables(spark, data_dir), scratch_dir(spark, "exams"))


def exam_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report of every export; one row per written document."""
    return publish.exam_reports(_tables(spark, data_dir).checkpointed(), scratch_dir(spark, "reports"))


def review_roster_export(spark: SparkSession, data_dir: str, email_domain: str = "students.example") -> DataFrame:
    """Write the exam-review roster of every export; the rows read back from the files."""
    return publish.review_roster_export(_tables(spark, data_dir), scratch_dir(spark, "roster"), email_domain)


def research_release(spark: SparkSession, data_dir: str, secret: str = "release-1") -> DataFrame:
    """Write all current answers for research, by pseudonym; real releases need a secret of their own."""
    return release.research_release(_tables(spark, data_dir), secret, scratch_dir(spark, "release"))


# -- uploads ------------------------------------------------------------------------

def upload_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return upload_source.fingerprints(tables.read_uploads(spark, data_dir))


def parse_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every data record of each distinct, readable and valid upload; writes a quarantine for the others."""
    return ingest.parse_uploads(tables.read_uploads(spark, data_dir), scratch_dir(spark, "parsed-uploads"))


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_uploads(tables.read_uploads(spark, data_dir), scratch_dir(spark, "uploads"))


def upload_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of each distinct upload with the sections ticked and the cutoff typed."""
    uploads = tables.read_uploads(spark, data_dir)
    registry, t, _ = ingest.upload_bundle(uploads, materialise=True)
    t = t.checkpointed()
    selection = uploads.join(registry.select("upload_id"), "upload_id").select(
        F.col("upload_id").alias("export_id"), publish.form_sections().alias("sections"))
    return reports.exam_report(t, selection=selection).withColumnRenamed("export_id", "upload_id")


def posted_form_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of every posted form, with its own cutoff and sections; also written as documents."""
    lines, _ = publish.form_reports(tables.read_uploads(spark, data_dir), scratch_dir(spark, "form-reports"))
    return lines


def upload_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads as a stream until caught up, then read the loaded state."""
    root = scratch_dir(spark, "upload-stream")
    query = uploads_stream.start_upload_stream(spark, os.path.join(data_dir, "{uploads.parquet}"),
                                               os.path.join(root, "store"), os.path.join(root, "checkpoint"), bytes_per_trigger=CATCH_UP)
    query.awaitTermination()
    return uploads_stream.stream_result(spark, os.path.join(root, "store"))


def question_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question difficulty maintained from streams of headers and rows, read once caught up."""
    root = scratch_dir(spark, "scores-stream")
    query = scores_stream.start_scores_stream(
        spark, os.path.join(data_dir, "{exports.parquet}"), os.path.join(data_dir, "{export_rows.parquet}"),
        os.path.join(root, "store"), os.path.join(root, "checkpoint"), bytes_per_trigger=CATCH_UP)
    query.awaitTermination()
    return scores_stream.stream_result(spark, os.path.join(root, "store"))

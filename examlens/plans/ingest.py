"""Loading jobs: landed exports and uploads into the stored normalised tables.

Every load validates headers first.  Invalid exports load nothing and are
written to a ``quarantine`` table with the problems found; valid ones are
normalised and written keyed by export (by exam for ``refresh_exams``, by file
for uploads), replacing only what the store held for the same keys.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.model import ExamTables
from examlens.operators import exams, history, normalise
from examlens.operators.exams import with_tables
from examlens.operators.layout import header_problems
from examlens.session import saved
from examlens.sources import store, uploads as upload_source


def normalised_tables(t: ExamTables) -> dict[str, DataFrame]:
    """The four stored tables of a bundle in their documented shape, but answers still in their sitting rows.

    ``UNPIVOT`` finishes the answers as they are stored.
    """
    return {
        "students": exams.exam_students(t),
        "test_forms": exams.exam_test_forms(t),
        "questions": exams.exam_questions(t),
        "answers": normalise.answer_rows(t.sittings),
    }


def stored_answers(rows: DataFrame) -> DataFrame:
    """The answers table from packed sitting rows, with all keys that the rows have."""
    keys = [name for name in rows.columns if name not in ("row_no", "student_id", "questions", "packed_cells", "odd_cells")]
    return normalise.answers(normalise.unpacked(rows), keys).select(*keys, *exams.ANSWER_COLUMNS)


UNPIVOT = {"answers": stored_answers}


def stored_tables(t: ExamTables) -> dict[str, DataFrame]:
    """Everything ``ExamTables.from_store`` reads back: the four tables, the
    valid exports and the sitting cells by name (without the raw cell array)."""
    tables_ = normalised_tables(t)
    tables_["exports"] = t.valid_exports
    tables_["sittings"] = t.sittings.drop("slice", "cells", "questions")
    tables_["questions"] = t.questions
    return tables_


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per export in the stored tables, read back from storage."""
    key = "export_id"
    loaded = store.load_tables(spark, root)
    answers = loaded["answers"]
    sittings = answers.select(key, "row_no").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("n_sittings"))
    out = loaded["students"].groupBy(key).agg(F.count(F.lit(1)).alias("n_students"))
    for name, column in (("test_forms", "n_forms"), ("questions", "n_questions"), ("answers", "n_answers")):
        out = out.join(loaded[name].groupBy(key).agg(F.count(F.lit(1)).alias(column)), key, "full")
    out = out.join(sittings, key, "full")
    zero = F.lit(0).cast("long")
    return out.select(key, *[F.coalesce(c, zero).alias(c) for c in
                             ("n_sittings", "n_students", "n_forms", "n_questions", "n_answers")])


def ingest_exports(t: ExamTables, root: str) -> DataFrame:
    """Validate, normalise and store every export of the bundle under ``root``.

    Writes ``quarantine`` (export_validation rows of invalid exports) and the
    stored tables keyed by ``export_id``.  Returns per loaded export the
    row counts read back from the store.
    """
    t = t.with_saved_rows()
    layout = t.layout.select("export_id", "valid")
    problems = exams.export_validation(t).join(layout.filter(~F.col("valid")), "export_id", "left_semi")
    store.write_partitions(problems, os.path.join(root, "quarantine"), "export_id")
    store.save_tables(stored_tables(t), root, t.valid_exports.select("export_id"), finish=UNPIVOT)
    sittings = t.sittings.groupBy("export_id").agg(F.count(F.lit(1)).alias("n_sittings"))
    loaded = t.valid_exports.select("export_id").join(sittings, "export_id", "left")
    counts = load_counts(t.exports.sparkSession, root).drop("n_sittings")
    zero = F.lit(0).cast("long")
    return loaded.join(counts, "export_id", "left").select(
        "export_id", *[F.coalesce(c, zero).alias(c) for c in
                       ("n_sittings", "n_students", "n_forms", "n_questions", "n_answers")])


def refresh_exams(t: ExamTables, root: str) -> DataFrame:
    """Keep one current version of every exam in the store under ``root``.

    Tables are keyed by ``exam_key`` (a digest of the exam's path), so storing
    the current export of an exam replaces its earlier version: superseded rows
    disappear and other exams are left untouched.  Safe to rerun and to restart.
    """
    versions = history.exam_versions(t)
    current = history.current_tables(t).with_saved_rows()
    keys = versions.select("export_id", F.sha2("path", 256).alias("exam_key"))
    keyed = {name: df.join(keys, "export_id") for name, df in normalised_tables(current).items()}
    store.save_tables(keyed, root, versions.select(F.sha2("path", 256).alias("exam_key")), key="exam_key", finish=UNPIVOT)
    return versions


def typed_cutoff() -> Column:
    """The cutoff typed into a form, if it reads as a number with a decimal point; else NULL."""
    text = F.trim(F.col("cutoff_text"))
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def file_problems(t: ExamTables, texts: DataFrame, files: DataFrame) -> DataFrame:
    """Why files can't be used: file_id, file_name, problem and, for header problems, the column.

    ``texts`` are the decoded files and ``files`` (file_id, file_name) names them.  Problems are
    'encoding', 'no_header', 'missing_column' and 'repeated_column'.
    """
    unread = texts.select("file_id", F.when(F.col("text").isNull(), "encoding")
                          .when(F.trim(F.col("text"), F.lit("\r\n")) == "", "no_header").alias("problem"),
                          F.lit(None).cast("string").alias("column")).where("problem IS NOT NULL")
    headers = header_problems(t.layout).select(F.col("export_id").alias("file_id"), "problem", F.col("detail").alias("column"))
    return unread.unionByName(headers).join(files, "file_id").select("file_id", "file_name", "problem", "column")


def upload_bundle(uploads: DataFrame, materialise: bool = False) -> tuple[DataFrame, ExamTables, DataFrame]:
    """Fingerprint uploads and parse each distinct file as its own exam.

    Returns (per-fingerprint registry, bundle of the parsed files keyed by
    the smallest upload id of their bytes, decoded texts).  With
    ``materialise`` the parsed records are saved, so jobs that read
    the bundle many times parse each file once.
    """
    prints = upload_source.fingerprints(uploads)
    registry = prints.groupBy("fingerprint").agg(F.min("exam_upload_id").alias("upload_id"),
                                                 F.count(F.lit(1)).alias("n_uploads"))
    reps = uploads.join(registry.select("upload_id", "fingerprint"), "upload_id")
    texts = upload_source.decoded(reps, "upload_id")
    files = reps.select(F.col("upload_id").alias("file_id"), F.col("file_name").alias("path"),
                        F.col("uploaded_at").alias("received_at"))
    records = upload_source.csv_records(texts)
    if materialise:
        records = saved(records, "records")
    exports, rows = upload_source.as_landed_tables(records, files)
    typed = reps.select(F.col("upload_id").alias("export_id"), typed_cutoff().alias("cutoff_pct"),
                        F.col("uploaded_at").alias("set_at"), F.lit(None).cast("string").alias("set_by"))
    return registry, ExamTables(exports, rows, typed), texts


def upload_status(registry: DataFrame, t: ExamTables, texts: DataFrame) -> DataFrame:
    """One row per fingerprint: validity, the first problem and the file's counts."""
    undecodable = texts.filter(F.col("text").isNull()).select(F.col("file_id").alias("upload_id"),
                                                              F.lit(1).alias("bad_encoding"))
    problems = exams.export_validation(t).filter(F.col("problem") != "short_rows").groupBy("export_id").agg(
        F.max(F.col("problem") == "missing_column").alias("has_missing"),
        F.max(F.col("problem") == "repeated_column").alias("has_repeated"))
    questions = exams.question_columns(t).groupBy("export_id").agg(F.count(F.lit(1)).alias("n_questions"))
    students = t.sittings.groupBy("export_id").agg(F.count(F.lit(1)).alias("n_sittings"),
                                                   F.count_distinct("student_id").alias("n_students"))
    headed = t.exports.select(F.col("export_id").alias("upload_id"), F.lit(True).alias("has_header"))
    out = (registry.join(undecodable, "upload_id", "left").join(headed, "upload_id", "left")
           .join(problems.withColumnRenamed("export_id", "upload_id"), "upload_id", "left")
           .join(students.withColumnRenamed("export_id", "upload_id"), "upload_id", "left")
           .join(questions.withColumnRenamed("export_id", "upload_id"), "upload_id", "left"))
    problem = (F.when(F.col("bad_encoding").isNotNull(), F.lit("encoding"))
               .when(F.coalesce("has_missing", F.col("has_header").isNull()), F.lit("missing_column"))
               .when(F.coalesce("has_repeated", F.lit(False)), F.lit("repeated_column")))
    valid = problem.isNull()
    zero = F.lit(0).cast("long")
    return out.select(
        "fingerprint", "upload_id", "n_uploads", valid.alias("valid"), problem.alias("problem"),
        F.when(valid, F.coalesce("n_sittings", zero)).alias("n_sittings"),
        F.when(valid, F.coalesce("n_students", zero)).alias("n_students"),
        F.when(valid, F.coalesce("n_questions", zero)).alias("n_questions"))


def quarantine_uploads(uploads: DataFrame, t: ExamTables, texts: DataFrame, root: str) -> None:
    """Write why uploads can't be used, naming file, problem and column, to ``root``/quarantine."""
    problems = file_problems(t, texts, uploads.select(F.col("upload_id").alias("file_id"), "file_name"))
    store.write_partitions(problems.withColumnRenamed("file_id", "upload_id"), os.path.join(root, "quarantine"), "upload_id")


def parse_uploads(uploads: DataFrame, root: str) -> DataFrame:
    """Cells of every data record of each distinct, readable and valid upload; the others are quarantined."""
    _, t, texts = upload_bundle(uploads)
    quarantine_uploads(uploads, t, texts, root)
    return exams.export_cells(t).withColumnRenamed("export_id", "upload_id")


def tables_by_fingerprint(t: ExamTables, registry: DataFrame) -> dict[str, DataFrame]:
    """The normalised tables of parsed uploads, keyed by their file's fingerprint."""
    prints = registry.select(F.col("upload_id").alias("export_id"), "fingerprint")
    return {name: df.join(prints, "export_id").withColumnRenamed("export_id", "upload_id")
            for name, df in normalised_tables(t).items()}


def ingest_uploads(uploads: DataFrame, root: str) -> DataFrame:
    """Load posted export files: one exam per distinct file, stored keyed by its fingerprint."""
    registry, t, texts = upload_bundle(uploads, materialise=True)
    t = t.with_saved_rows()
    status = upload_status(registry, t, texts)
    quarantine_uploads(uploads, t, texts, root)
    store.save_tables(tables_by_fingerprint(t, registry), root, registry.select("fingerprint"), key="fingerprint",
                      finish=UNPIVOT)
    return status


# Reference SQL (DuckDB) for the load counts, over the landed tables.
INGEST_EXPORTS_SQL = with_tables("""
SELECT v.export_id,
       (SELECT count(*) FROM sittings s WHERE s.export_id = v.export_id) AS n_sittings,
       (SELECT count(*) FROM students s WHERE s.export_id = v.export_id) AS n_students,
       (SELECT count(*) FROM forms f WHERE f.export_id = v.export_id) AS n_forms,
       (SELECT count(*) FROM questions q WHERE q.export_id = v.export_id) AS n_questions,
       (SELECT count(*) FROM answers a WHERE a.export_id = v.export_id) AS n_answers
FROM valid v
""")

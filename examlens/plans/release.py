"""Exam answers for research, without identities."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.parsing import is_graded, parse_points
from examlens.model import ExamTables
from examlens.operators import history, normalise
from examlens.operators.choices import CHOICE_ITEM_TYPES
from examlens.operators.normalise import cell


def pseudonyms(secret: str):
    """A column function from student ids to SHA-256(secret + id).

    It runs in Python because a literal secret would be readable in query plans and event logs.
    """
    def digest(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hashlib.sha256((secret + i).encode()).hexdigest(), na_action="ignore")

    return F.pandas_udf(digest, "string")


def research_release(t: ExamTables, secret: str, out: str) -> DataFrame:
    """Write all answers of current exports to ``out``, by pseudonym, and return that table.

    A student has the same pseudonym in every exam.  Only responses to multiple-choice questions are
    released, as free text can identify its writer.  ``sitting`` numbers a student's rows in an
    export.  Rows are sorted by pseudonym, so their order tells nothing about the source either.
    Question metadata travels with the layout to the rows, so no answer is joined to anything.
    """
    t = history.current_tables(t)
    about = t.questions.groupBy("export_id").agg(F.map_from_entries(F.collect_list(
        F.struct("question_id", F.struct("item_type", "max_points")))).alias("about"))
    layout = t.valid_layout.join(about, "export_id", "left")
    rows = normalise.sittings(normalise.rows_with_layout(t.export_rows, layout), keep=["about"])

    def answer(q: Column) -> Column:
        known = F.try_element_at("about", q["question_id"])
        return F.struct(
            q["question_id"].alias("question_id"), known["item_type"].alias("item_type"),
            F.when(known["item_type"].isin(CHOICE_ITEM_TYPES), cell(q["p_response"])).alias("response"),
            parse_points(cell(q["p_points"])).alias("points"), known["max_points"].alias("max_points"),
            is_graded(cell(q["p_graded"])).alias("graded"))

    answers = rows.select("export_id", "row_no", pseudonyms(secret)("student_id").alias("pseudonym"),
                          F.transform("questions", answer).alias("answers"))
    sitting = F.row_number().over(Window.partitionBy("export_id", "pseudonym").orderBy("row_no"))
    released = answers.withColumn("sitting", sitting).select("export_id", "pseudonym", "sitting", F.inline("answers"))
    order = ["export_id", "pseudonym", "sitting"]
    released.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(out)
    return t.exports.sparkSession.read.schema(released.schema).parquet(out)

"""Normalise export rows into sittings, students, test forms, questions and answers.

The only full shuffle of the raw rows brings copies of a row together and to their export's
layout.  From there:

* answers are one ``inline(transform(...))`` over the layout per row (narrow);
* students, forms and the question-metadata row are ``max_by`` aggregates, which combine
  map-side, so a hot export or form sends one partial row per task through the shuffle;
* whether a sitting has a graded answer is read inside its own row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.functions.parsing import (
    canonical_student,
    is_graded,
    parse_integer,
    parse_points,
    parse_points_compat,
)
from examlens.operators.layout import INVALID_RESULT, SITTING_COLUMNS


def cell(position: Column, cells: Column | None = None) -> Column:
    """Cell at a 1-based position; '' when the row is short, NULL when there is no column."""
    cells = F.col("cells") if cells is None else cells
    return F.when(position.isNotNull(), F.coalesce(F.try_element_at(cells, position), F.lit("")))


# Rows of an export are dealt to slices of so many row numbers, so no task holds a whole large exam.
SLICE_ROWS = 200_000


def sliced(export_rows: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Export rows with the slice that their row number falls in."""
    return export_rows.withColumn("slice", F.floor(F.col("row_no") / slice_rows))


# Separates the cells of a packed row; a row with this character in a cell stays an array.
CELL_SEPARATOR = "\x1f"


def packed(rows: DataFrame) -> DataFrame:
    """Rows with their cells as one text, which takes a fraction of the array's room in a shuffle or sort.

    A row that would not split into the same cells again (a NULL cell, the separator within
    a cell, no cells, broken UTF-8) keeps them as an array in ``odd_cells``.
    """
    n_separators = F.length("text") - F.length(F.replace("text", F.lit(CELL_SEPARATOR), F.lit("")))
    whole = (F.size("cells") > 0) & (n_separators == F.size("cells") - 1) & F.is_valid_utf8("text")
    return (rows.withColumn("text", F.array_join("cells", CELL_SEPARATOR, CELL_SEPARATOR)).withColumn("whole", whole)
            .withColumns({"packed_cells": F.expr("if(whole, text, NULL)"), "odd_cells": F.expr("if(whole, NULL, cells)")})
            .drop("cells", "text", "whole"))


def unpacked(rows: DataFrame) -> DataFrame:
    """The rows of ``packed`` with their array of cells.

    The condition always holds. As Spark never copies an expression with a partition id into others, each row is
    split once, and not again for every cell that is read.
    """
    cells = F.coalesce("odd_cells", F.split("packed_cells", CELL_SEPARATOR))
    return rows.withColumn("cells", F.when(F.spark_partition_id() >= 0, cells)).drop("packed_cells", "odd_cells")


def join_per_export(export_rows: DataFrame, per_export: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Distinct rows of every export joined to a table with one row per export.

    The rows are shuffled once, by (export_id, slice): repeated copies of a row meet there and are
    dropped, and so does the export's row of ``per_export``, which is repeated for each slice that
    occurs.  The same rule holds for exports of any size.  The slice stays as a column, so that
    other per-export tables can be joined without another shuffle of the rows.
    """
    rows = (packed(sliced(export_rows, slice_rows)).repartition("export_id", "slice")
            .dropDuplicates(["export_id", "slice", "row_no"]))
    slices = sliced(export_rows.select("export_id", "row_no"), slice_rows).select("export_id", "slice").distinct()
    return unpacked(rows.join(per_export.join(slices, "export_id"), ["export_id", "slice"]))


def rows_with_layout(export_rows: DataFrame, layout: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Distinct rows of every export joined to the export's layout (sliced for large exports)."""
    return join_per_export(export_rows, layout, slice_rows)


def short_rows(export_rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Per export, the number of distinct rows with fewer cells than header names.

    Only the rows' lengths are shuffled, not their cells.
    """
    lengths = export_rows.select("export_id", "row_no", F.size("cells").alias("n_cells")).dropDuplicates(["export_id", "row_no"])
    return (lengths.join(layout.select("export_id", "n_header"), "export_id").where("n_cells < n_header")
            .groupBy("export_id").agg(F.count(F.lit(1)).alias("n_short")))


def sittings(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct sitting row of a valid export, sitting cells by name.

    Keeps ``cells`` and ``questions`` so that answers and question metadata
    can be unpivoted from it, and the columns of the layout named in ``keep``.
    """
    named = [cell(F.col("pos_" + alias)).alias(alias) for alias in SITTING_COLUMNS]
    return (rows.filter("valid")
            .select("export_id", "slice", "row_no", "cells", "questions", *keep, *named)
            .withColumn("student_raw", F.trim("student_raw"))
            .withColumn("student_id", canonical_student("student_raw"))
            .withColumn("has_graded", F.exists("questions", lambda q: F.coalesce(is_graded(cell(q["p_graded"])), F.lit(False)))))


def students(sits: DataFrame) -> DataFrame:
    """One row per (export, student): the cells of the student's last row."""
    last = F.max_by(F.struct("first_name", "last_name", "gender", "keycode",
                             "points_raw", "max_points_raw", "result", "form"), "row_no")
    return (sits.groupBy("export_id", "student_id")
            .agg(last.alias("s"), F.max("row_no").alias("last_row_no"),
                 F.count(F.lit(1)).alias("n_rows"), F.max("has_graded").alias("has_graded"))
            .select("export_id", "student_id", "s.first_name", "s.last_name", "s.gender", "s.keycode",
                    parse_points("s.points_raw").alias("points"),
                    parse_points("s.max_points_raw").alias("max_points"),
                    "s.result", "last_row_no", "n_rows", "s.form", "has_graded"))


def test_forms(sits: DataFrame) -> DataFrame:
    """One row per (export, form): test, centre, subject and maximum of the form's last row."""
    last = F.max_by(F.struct("test", "centre", "subject", "max_points_raw"), "row_no")
    return (sits.groupBy("export_id", "form")
            .agg(last.alias("f"), F.max("row_no").alias("last_row_no"))
            .select("export_id", "form", "f.test", "f.centre", "f.subject",
                    parse_points("f.max_points_raw").alias("max_points"), "last_row_no"))


def question_source(sits: DataFrame) -> DataFrame:
    """Per export, the last row that is not 'Ongeldig'; its cells describe the questions."""
    return (sits.filter(~F.col("result").eqNullSafe(INVALID_RESULT))
            .groupBy("export_id")
            .agg(F.max_by(F.struct("cells", "questions"), "row_no").alias("src"))
            .select("export_id", "src.cells", "src.questions"))


def _described() -> Column:
    """Of an export's source row, the metadata of every question in header order."""
    def meta(q: Column) -> Column:
        return F.struct(
            q["question_id"].alias("question_id"),
            q["question_pos"].alias("question_pos"),
            cell(q["p_name"]).alias("name"),
            cell(q["p_max"]).alias("max_points_raw"),
            cell(q["p_key"]).alias("answer_key"),
            cell(q["p_item_type"]).alias("item_type"),
            cell(q["p_score_type"]).alias("score_type"),
            cell(q["p_learning_goal"]).alias("learning_goal"),
            cell(q["p_unit"]).alias("unit"),
            cell(q["p_keywords"]).alias("keywords"),
        )

    return F.transform("questions", meta)


def questions(source: DataFrame) -> DataFrame:
    """One row per question of each export, metadata from the export's source row."""
    return (source.select("export_id", F.inline(_described()))
            .withColumn("max_points", parse_points("max_points_raw")))


ANSWER_CELLS = ("p_points", "p_response", "p_display_time", "p_presented_order", "p_graded")


def answer_rows(sits: DataFrame, names: Sequence[str] = ANSWER_CELLS, absent: Sequence[str] = ()) -> DataFrame:
    """Sitting rows with only the named cells of their questions, packed, for a shuffle before ``answers``.

    The positions in ``questions`` are those in the shorter rows; cells named in ``absent`` read as NULL.
    """
    asked = F.transform("questions", lambda q, i: F.struct(
        q["question_id"].alias("question_id"), q["question_pos"].alias("question_pos"),
        *[(i * len(names) + at + 1).cast("int").alias(name) for at, name in enumerate(names)],
        *[F.lit(None).cast("int").alias(name) for name in absent]))
    kept = F.flatten(F.transform("questions", lambda q: F.array(*[cell(q[name]) for name in names])))
    return packed(sits.select("export_id", "row_no", "student_id", asked.alias("questions"), kept.alias("cells")))


def answers(sits: DataFrame, keys: Sequence[str] = ("export_id",)) -> DataFrame:
    """One answer per sitting row and question of its export (narrow unpivot), with the row's ``keys``."""
    def answer(q: Column) -> Column:
        return F.struct(
            q["question_id"].alias("question_id"),
            q["question_pos"].alias("question_pos"),
            cell(q["p_points"]).alias("points_raw"),
            cell(q["p_response"]).alias("response"),
            cell(q["p_display_time"]).alias("display_time_raw"),
            cell(q["p_presented_order"]).alias("presented_order_raw"),
            cell(q["p_graded"]).alias("graded_raw"),
        )

    return (sits.select(*keys, "row_no", "student_id", F.inline(F.transform("questions", answer)))
            .select(*keys, "row_no", "question_id", "question_pos", "student_id", "points_raw",
                    parse_points("points_raw").alias("points"),
                    parse_points_compat("points_raw").alias("points_compat"),
                    "response",
                    parse_integer("display_time_raw").alias("display_time"),
                    parse_integer("presented_order_raw", "int").alias("presented_order"),
                    is_graded("graded_raw").alias("graded")))


def earned_points() -> Column:
    """Of a sitting row, each question's id with the points of its answer, 0 if ungraded or blank."""
    return F.transform("questions", lambda q: F.struct(
        q["question_id"].alias("question_id"),
        F.when(is_graded(cell(q["p_graded"])), F.coalesce(parse_points(cell(q["p_points"])), F.lit(0.0)))
        .otherwise(0.0).alias("earned")))


def _described_questions() -> Column:
    """Of an export's source row, each question's metadata ``q`` and its maximum as a number."""
    return F.transform(_described(), lambda q: F.struct(q.alias("q"), parse_points(q["max_points_raw"]).alias("max_points")))


def _graded_answer(row_no: Column, cells: Column, q: Column, d: Column) -> Column:
    """The answer to question ``q`` in a row, with the question's metadata ``d``; NULL if it is not graded."""
    about = d["q"]
    return F.when(is_graded(cell(q["p_graded"], cells)), F.struct(
        row_no.alias("row_no"), q["question_id"].alias("question_id"), q["question_pos"].alias("question_pos"),
        parse_points(cell(q["p_points"], cells)).alias("points"), cell(q["p_points"], cells).alias("points_raw"),
        cell(q["p_response"], cells).alias("response"), d["max_points"].alias("max_points"),
        *[about[name].alias(name) for name in ("name", "max_points_raw", "answer_key", "item_type", "unit", "learning_goal")]))


# An export's students are dealt to so many groups, so no task holds a whole large exam.
STUDENT_GROUPS = 8
GRADED_CELLS = ("p_points", "p_response", "p_graded")


def student_answers(sits: DataFrame, source: DataFrame, students: DataFrame | None = None,
                    names: Sequence[str] = GRADED_CELLS) -> DataFrame:
    """One row per student with graded answers: export_id, student_id and all of these, by row and in header order.

    Rows travel to their student with only the cells of their answers. The questions' metadata, which take far more
    room, meet them there, once per student and not per answer. ``students`` (export_id, student_id, place and any
    other columns) travel with the rows; their columns are added, and other students are left out.
    Of the ``GRADED_CELLS``, those not in ``names`` stay behind and are NULL.
    """
    rows = answer_rows(sits.where("has_graded"), names, [name for name in GRADED_CELLS if name not in names])
    added = [] if students is None else [name for name in students.columns if name not in ("export_id", "student_id")]
    both = rows if students is None else rows.unionByName(students, allowMissingColumns=True)
    row = F.when(F.col("row_no").isNotNull(), F.struct("row_no", "packed_cells", "odd_cells"))
    gathered = (both.withColumn("group", F.pmod(F.xxhash64("student_id"), F.lit(STUDENT_GROUPS))).repartition("export_id", "group")
                .groupBy("export_id", "group", "student_id")
                .agg(F.array_sort(F.collect_list(row)).alias("packed_rows"), F.first("questions", ignorenulls=True).alias("questions"),
                     *[F.first(name, ignorenulls=True).alias(name) for name in added]))
    gathered = gathered.where(F.size("packed_rows") > 0)
    gathered = gathered.where(F.col("place").isNotNull()) if added else gathered
    groups = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(STUDENT_GROUPS - 1).cast("long")))
    per_group = source.select("export_id", _described_questions().alias("described")).withColumn("group", groups)
    # As in ``unpacked``, the condition always holds and keeps each row from being split again for every cell.
    split = F.transform("packed_rows", lambda r: F.struct(
        r["row_no"].alias("row_no"), F.coalesce(r["odd_cells"], F.split(r["packed_cells"], CELL_SEPARATOR)).alias("cells")))
    rows_of = gathered.join(per_group, ["export_id", "group"]).withColumn("rows", F.when(F.spark_partition_id() >= 0, split))
    answers = F.flatten(F.transform("rows", lambda r: F.filter(
        F.zip_with("questions", "described", lambda q, d: _graded_answer(r["row_no"], r["cells"], q, d)), lambda a: a.isNotNull())))
    return rows_of.select("export_id", "student_id", *added, F.when(F.spark_partition_id() >= 0, answers).alias("answers"))


def marked_rows(sits: DataFrame, source: DataFrame) -> DataFrame:
    """Sitting rows (export_id, row_no, student_id) with the array of their graded answers.

    Each answer has its question's metadata, and they stand in header order.  The metadata come to the rows
    by slice, so answers never leave their row to meet their question.  Exports without
    a source row have no metadata and drop out.
    """
    per_slice = source.select("export_id", _described_questions().alias("described")).join(
        sits.select("export_id", "slice").distinct(), "export_id")
    answers = F.filter(F.zip_with("questions", "described", lambda q, d: _graded_answer(F.col("row_no"), F.col("cells"), q, d)),
                       lambda a: a.isNotNull())
    return (sits.join(per_slice, ["export_id", "slice"]).where("has_graded")
            .select("export_id", "row_no", "student_id", answers.alias("answers")))


def rows_of_graded(graded: DataFrame) -> DataFrame:
    """``marked_rows`` from single graded answers."""
    fields = ["row_no", "question_id", "question_pos", "points", "points_raw", "response", "max_points", "name", "max_points_raw",
              "answer_key", "item_type", "unit", "learning_goal"]
    answers = F.array_sort(F.collect_list(F.struct("question_pos", F.struct(*fields).alias("a"))))
    return graded.groupBy("export_id", "row_no", "student_id").agg(F.transform(answers, lambda x: x["a"]).alias("answers"))


def graded_answers(ans: DataFrame, qs: DataFrame) -> DataFrame:
    """Graded answers with their question's metadata; answers without metadata drop out."""
    meta = qs.select("export_id", "question_id", "question_pos", "name", "max_points", "max_points_raw",
                     "answer_key", "item_type", "unit", "learning_goal")
    return (ans.filter("graded")
            .select("export_id", "row_no", "question_id", "student_id", "points",
                    "points_compat", "points_raw", "response")
            .join(meta, ["export_id", "question_id"], "inner"))

"""The table bundle every analysis takes.

``ExamTables`` wraps the landed ``exports``, ``export_rows`` and ``cutoffs``
DataFrames and derives the normalised tables from them lazily.  Each
property is a plain lazy DataFrame; nothing is collected or cached unless the
caller asks.  Queries that use several tables share one plan, so Spark reuses
the row shuffle between them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.functions.parsing import parse_points_compat
from examlens.operators import layout as layout_ops
from examlens.operators import normalise
from examlens.session import saved
from examlens.sources import tables


class ExamTables:
    def __init__(self, exports: DataFrame, export_rows: DataFrame, cutoffs: DataFrame | None = None):
        self.exports = exports
        self.export_rows = export_rows
        self.cutoffs_raw = cutoffs
        self.saves = False
        self.stored = False

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, with_cutoffs: bool = True) -> "ExamTables":
        """Bundle of the landed tables in ``data_dir``."""
        cutoffs = tables.read_cutoffs(spark, data_dir) if with_cutoffs else None
        return cls(tables.read_exports(spark, data_dir), tables.read_export_rows(spark, data_dir), cutoffs)

    def memo(self, key: str, build):
        """Build a derived table once per bundle (used for rankings that checkpoint)."""
        cache = self.__dict__.setdefault("_memo", {})
        if key not in cache:
            cache[key] = build()
        return cache[key]

    def summary(self, key: str, build) -> DataFrame:
        """A small table that several analyses start from; a checkpointed bundle saves it once."""
        return self.memo(key, lambda: saved(build(), key)) if self.saves else build()

    @classmethod
    def from_store(cls, spark: SparkSession, root: str, cutoffs: DataFrame | None = None) -> "ExamTables":
        """Bundle over tables stored by the export load, for analyses without re-parsing.

        The landed header and cell arrays are not stored, so jobs that read
        them (validation, the long cell form, unreadable cells) need the
        landed tables instead.
        """
        from examlens.sources import store

        loaded = store.load_tables(spark, root, ("exports", "sittings", "students", "test_forms",
                                                 "questions", "answers"))
        out = cls(loaded["exports"].limit(0).select("export_id"), loaded["answers"].limit(0), cutoffs)
        out.stored = True
        out.__dict__["valid_exports"] = loaded["exports"].select("export_id", "path", "received_at")
        for name in ("sittings", "test_forms", "questions"):
            out.__dict__[name] = loaded[name]
        seen = loaded["sittings"].groupBy("export_id", "student_id").agg(
            F.max_by("form", "row_no").alias("form"), F.max("has_graded").alias("has_graded"))
        out.__dict__["students"] = loaded["students"].join(seen, ["export_id", "student_id"], "left")
        out.__dict__["answers"] = loaded["answers"].withColumn(
            "points_compat", parse_points_compat("points_raw"))
        out.__dict__["graded"] = normalise.graded_answers(out.answers, out.questions)
        out.__dict__["marked"] = normalise.rows_of_graded(out.graded)
        return out

    def with_saved_rows(self) -> "ExamTables":
        """A bundle whose layout and sittings are computed once and saved, for jobs that derive several tables from them.

        The raw rows, by far the largest table, are then shuffled once and not for every table.
        """
        out = ExamTables(self.exports, self.export_rows, self.cutoffs_raw)
        out.__dict__["layout"] = saved(self.layout, "layout")
        fresh = normalise.sittings(normalise.rows_with_layout(self.export_rows, out.layout))
        out.__dict__["sittings"] = saved(fresh, "sittings")
        return out

    def checkpointed(self) -> "ExamTables":
        """A bundle whose normalised tables are computed once and saved.

        For jobs that read the same tables many times (a full report runs
        nine sections): the layout, the sittings and the small per-export
        tables are saved under the shared checkpoint folder,
        which cuts their lineage, and everything else is derived from those files.
        """
        out = self.with_saved_rows()
        out.saves = True
        out.__dict__["question_source"] = saved(out.question_source, "question-source")
        for name in ("students", "test_forms", "questions"):
            out.__dict__[name] = saved(getattr(out, name), name)
        return out

    def summarised(self) -> "ExamTables":
        """A bundle that saves its questions and small summaries, for analyses that read only those, several times."""
        out = ExamTables(self.exports, self.export_rows, self.cutoffs_raw)
        out.saves = True
        out.__dict__["questions"] = saved(out.questions, "questions")
        return out

    def under_cutoffs(self, graded: DataFrame) -> "ExamTables":
        """The students, forms and grades of exports that are graded with several cutoffs each.

        ``graded`` (export_id, cutoff_pct, graded_id) names each export under each of its cutoffs;
        ``graded_id`` takes the place of the export's id.  Only small tables are repeated, so the
        result serves analyses of students and forms, not of answers.
        """
        names = graded.select("export_id", "graded_id")
        out = ExamTables(self.exports, self.export_rows, graded.select(F.col("graded_id").alias("export_id"), "cutoff_pct"))
        results = self.sittings.select("export_id", "result").distinct()
        for name, table in {"students": self.students, "test_forms": self.test_forms, "sittings": results}.items():
            out.__dict__[name] = table.join(names, "export_id").drop("export_id").withColumnRenamed("graded_id", "export_id")
        return out

    # -- header ---------------------------------------------------------------
    @cached_property
    def layout(self) -> DataFrame:
        """One row per export: question layout, sitting positions, validity."""
        return layout_ops.header_layout(self.exports)

    @cached_property
    def valid_layout(self) -> DataFrame:
        return self.layout.filter("valid")

    @cached_property
    def valid_exports(self) -> DataFrame:
        """export_id, path and received_at of every valid export."""
        return self.valid_layout.select("export_id", "path", "received_at")

    # -- rows -----------------------------------------------------------------
    @cached_property
    def rows(self) -> DataFrame:
        """Distinct rows of every export joined to its layout (valid or not)."""
        return normalise.rows_with_layout(self.export_rows, self.layout)

    @cached_property
    def sittings(self) -> DataFrame:
        return normalise.sittings(self.rows)

    @cached_property
    def students(self) -> DataFrame:
        return normalise.students(self.sittings)

    @cached_property
    def test_forms(self) -> DataFrame:
        return normalise.test_forms(self.sittings)

    @cached_property
    def question_source(self) -> DataFrame:
        return normalise.question_source(self.sittings)

    @cached_property
    def questions(self) -> DataFrame:
        return normalise.questions(self.question_source)

    @cached_property
    def answers(self) -> DataFrame:
        return normalise.answers(self.sittings)

    @cached_property
    def marked(self) -> DataFrame:
        """Sitting rows with the array of their graded answers and these questions' metadata."""
        return normalise.marked_rows(self.sittings, self.question_source)

    @cached_property
    def graded(self) -> DataFrame:
        answers = self.marked.select("export_id", "student_id", F.inline("answers"))
        return answers.withColumn("points_compat", parse_points_compat("points_raw"))

    # -- cutoffs --------------------------------------------------------------
    @cached_property
    def cutoff_check(self) -> DataFrame:
        """Every cutoffs row with the accepted value and the reason it was refused."""
        if self.cutoffs_raw is None:
            raise ValueError("this bundle was built without a cutoffs table")
        c = F.col("cutoff_pct")
        return self.cutoffs_raw.select(
            "export_id", c.alias("cutoff_raw"),
            F.when((c > 0) & (c < 100), c).alias("cutoff_pct"),
            F.when(c.isNull() | (c == 0), F.lit("none"))
             .when((c > 0) & (c < 100), F.lit(None).cast("string"))
             .otherwise(F.lit("out_of_range")).alias("refused"),
        )

    @cached_property
    def cutoffs(self) -> DataFrame:
        """export_id and accepted cutoff_pct for exports with a usable cutoff."""
        return self.cutoff_check.filter(F.col("cutoff_pct").isNotNull()).select("export_id", "cutoff_pct")

    @cached_property
    def rejected_cutoffs(self) -> DataFrame:
        """Cutoffs that were set but lie outside (0, 100), so the export is graded without one."""
        return self.cutoff_check.filter(F.col("refused") == "out_of_range").select(
            "export_id", F.col("cutoff_raw").alias("cutoff_pct"))

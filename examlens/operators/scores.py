"""Difficulty scores: per question, item type, unit and learning goal.

A score is ``100 * sum(points) / sum(max_points)`` over graded answers: a
ratio of sums, not a mean of per-question percentages, so every graded
answer counts (a student on two rows counts twice).  Blank points add
nothing; the percentage is NULL when the maxima sum to 0 or NULL.

Graded answers are summed once per (export, question) - a map-side combined
aggregation, so a hot export sends one partial row per question and task -
and every coarser score is a roll-up of that small per-question table.
Because unit, item type and goal are attributes of the question, the number
of distinct questions in a group is simply the number of per-question rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.functions.parsing import parse_points_compat
from examlens.model import ExamTables
from examlens.operators import normalise
from examlens.operators.exams import with_tables
from examlens.operators.layout import INVALID_RESULT
from examlens.operators.ranking import position_within, small_group_position

QUESTION_ATTRIBUTES = ["name", "question_pos", "max_points", "item_type", "unit", "learning_goal"]


def pct(points_sum: Column, max_sum: Column) -> Column:
    return F.try_divide(F.coalesce(points_sum, F.lit(0.0)) * 100.0, max_sum)


def per_question(t: ExamTables, compat: bool = False) -> DataFrame:
    """Per (export, question) sums of points and maxima over graded answers.

    Graded answers are summed per question before they meet the question
    metadata, so the join is between two per-question tables; a question's
    maximum is the same for all its answers, so its sum is maximum x count.
    Questions without metadata drop out, as they do in ``graded``.
    """
    return t.summary(f"question-sums-{compat}", lambda: _per_question(t, compat))


def _per_question(t: ExamTables, compat: bool) -> DataFrame:
    points = "points_compat" if compat else "points"
    sums = (t.answers.filter("graded").groupBy("export_id", "question_id")
            .agg(F.sum(points).alias("points_sum"), F.count(F.lit(1)).alias("n_answers")))
    maximum = parse_points_compat("max_points_raw") if compat else F.col("max_points")
    meta = t.questions.select("export_id", "question_id", *QUESTION_ATTRIBUTES, maximum.alias("max_read"))
    return (sums.join(meta, ["export_id", "question_id"], "inner")
            .withColumn("max_sum", F.col("max_read") * F.col("n_answers")))


def answers_of_students(t: ExamTables, student_id: str | None = None, students: DataFrame | None = None) -> DataFrame:
    """One row per student (or the one given) of an export, with all graded answers in the order of the sheet.

    Whole rows are gathered by student, so a student's answers travel together; the scores and the
    sheet of a student are then worked out inside this row.  The columns of ``students`` (export_id, student_id,
    place and others) are added.
    """
    if not t.stored:
        found = normalise.student_answers(t.sittings, t.question_source, students)
        return found if student_id is None else found.where(F.col("student_id") == student_id)
    rows = t.marked.where(F.size("answers") > 0)
    rows = rows if student_id is None else rows.where(F.col("student_id") == student_id)
    by_row = F.array_sort(F.collect_list(F.struct("row_no", "answers")))
    found = rows.groupBy("export_id", "student_id").agg(F.flatten(F.transform(by_row, lambda r: r["answers"])).alias("answers"))
    return found if students is None else found.join(students, ["export_id", "student_id"])


def answer_counts(t: ExamTables, students: DataFrame) -> DataFrame:
    """``students`` with their numbers of graded answers, and of units and learning goals that these name.

    Only whether an answer is graded travels to its student, not what was answered.
    """
    def named(attribute: str) -> Column:
        return F.size(F.array_distinct(F.filter(F.transform("answers", lambda a: a[attribute]), lambda name: name != "")))

    found = (answers_of_students(t, students=students) if t.stored
             else normalise.student_answers(t.sittings, t.question_source, students, ["p_graded"]))
    return found.select(*students.columns, F.size("answers").alias("n_answers"), named("unit").alias("n_units"),
                        named("learning_goal").alias("n_learning_goals"))


def scores_by(attribute: str) -> Column:
    """Of a student's ``answers``, the scores per value of ``attribute`` in rank order: value, n questions and pct."""
    def total(answers: Column, name: str) -> Column:
        return F.aggregate(answers, F.lit(0.0), lambda so_far, a: so_far + F.coalesce(a[name], F.lit(0.0)))

    def score(group: Column) -> Column:
        share = pct(total(group["answers"], "points"), total(group["answers"], "max_points"))
        # Structs sort by their fields in turn, nulls first: the highest score comes first, none comes last.
        return F.struct(share.isNull().alias("unscored"), (-share).alias("falling"), group["value"].alias("value"),
                        F.size(F.array_distinct(group["answers"]["question_id"])).cast("long").alias("n"))

    values = F.array_distinct(F.transform("answers", lambda a: a[attribute]))
    groups = F.transform(values, lambda value: F.struct(
        value.alias("value"), F.filter("answers", lambda a: a[attribute].eqNullSafe(value)).alias("answers")))
    return F.transform(F.array_sort(F.transform(groups, score)), lambda s, i: F.struct(
        s["value"].alias(attribute), s["n"].alias("n"), (-s["falling"]).alias("pct"), (i + 1).alias("position")))


def _rank_scores(df: DataFrame, group: list[str], tie: list[Column]) -> DataFrame:
    return small_group_position(df, group, [F.desc_nulls_last("pct"), *tie])


def question_scores(t: ExamTables, compat: bool = False) -> DataFrame:
    """Difficulty of every question with a graded answer, hardest last."""
    q = per_question(t, compat).select(
        "export_id", "question_id", "name",
        (F.col("max_read") if compat else F.col("max_points")).alias("max_points"),
        pct(F.col("points_sum"), F.col("max_sum")).alias("pct"))
    return _rank_scores(q, ["export_id"], [F.col("question_id").asc()])


def _rollup(per_q: DataFrame, keys: list[str]) -> DataFrame:
    return (per_q.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 pct(F.sum("points_sum"), F.sum("max_sum")).alias("pct")))


def item_type_scores(t: ExamTables) -> DataFrame:
    df = _rollup(per_question(t), ["export_id", "item_type"])
    return _rank_scores(df, ["export_id"], [F.col("item_type").asc()])


def unit_scores(t: ExamTables) -> DataFrame:
    """Score per unit; a blank unit and a missing unit column are separate groups."""
    df = _rollup(per_question(t), ["export_id", "unit"])
    return _rank_scores(df, ["export_id"], [F.col("unit").asc_nulls_first()])


def learning_goal_scores(t: ExamTables) -> DataFrame:
    """Score per learning goal; a goal is one opaque string, NULL goals are dropped."""
    df = _rollup(per_question(t).filter(F.col("learning_goal").isNotNull()),
                 ["export_id", "learning_goal"])
    return _rank_scores(df, ["export_id"], [F.col("learning_goal").asc()])


def student_unit_scores(t: ExamTables, student_id: str | None = None) -> DataFrame:
    """Score per unit for each student (or the one student given)."""
    return answers_of_students(t, student_id).select("export_id", "student_id", F.inline(scores_by("unit")))


def student_learning_goal_scores(t: ExamTables, student_id: str | None = None) -> DataFrame:
    with_goal = F.filter("answers", lambda a: a["learning_goal"].isNotNull())
    students = answers_of_students(t, student_id).withColumn("answers", with_goal)
    return students.select("export_id", "student_id", F.inline(scores_by("learning_goal")))


def exam_units(t: ExamTables) -> DataFrame:
    """Distinct non-NULL units named by each export's questions ('' counts)."""
    return t.questions.filter(F.col("unit").isNotNull()).select("export_id", "unit").distinct()


def choice_questions(t: ExamTables) -> DataFrame:
    from examlens.operators.choices import choice_question_rows
    return choice_question_rows(t).select("export_id", "question_id", F.col("question_pos").cast("int"),
                                          "name", "answer_key")


def available_sections(t: ExamTables) -> DataFrame:
    """Whether each valid export has units and learning goals to report."""
    return t.summary("available-sections", lambda: _available_sections(t))


def _available_sections(t: ExamTables) -> DataFrame:
    units = exam_units(t).select("export_id").distinct().withColumn("has_units", F.lit(True))
    goals = (per_question(t).where(F.col("learning_goal").isNotNull()).select("export_id").distinct()
             .withColumn("has_learning_goals", F.lit(True)))
    return (t.valid_exports.select("export_id")
            .join(units, "export_id", "left").join(goals, "export_id", "left")
            .select("export_id", F.coalesce("has_units", F.lit(False)).alias("has_units"),
                    F.coalesce("has_learning_goals", F.lit(False)).alias("has_learning_goals")))


def hardest_questions(t: ExamTables, k: int = 5) -> DataFrame:
    """The ``k`` hardest questions of every export by lowest percentage (a top-k report)."""
    qs = question_scores(t).filter(F.col("pct").isNotNull())
    ranked = small_group_position(qs.drop("position"), ["export_id"],
                                  [F.col("pct").asc(), F.col("question_id").asc()], "rank")
    return ranked.filter(F.col("rank") <= k).select("export_id", "rank", "question_id", "name",
                                                    "max_points", "pct")


def students_with_graded_answers(t: ExamTables) -> DataFrame:
    """The students rows of students with at least one graded answer (of a question with metadata).

    Questions have metadata exactly where their export has a row that is not 'Ongeldig', so no
    answer needs to leave its row.
    """
    described = t.sittings.filter(~F.col("result").eqNullSafe(INVALID_RESULT)).select("export_id").distinct()
    return t.students.filter("has_graded").join(described, "export_id", "left_semi").drop("has_graded")


def graded_students(t: ExamTables) -> DataFrame:
    """Students with at least one graded answer, in name order (code-point comparison)."""
    return t.memo("graded_students", lambda: _name_ordered_students(t))


def _name_ordered_students(t: ExamTables) -> DataFrame:
    return position_within(students_with_graded_answers(t).select("export_id", "student_id", "first_name",
                                                                  "last_name"),
                           ["export_id"],
                           [F.col("first_name").asc(), F.col("last_name").asc(), F.col("student_id").asc()])


def student_answer_sheet(t: ExamTables, student_id: str | None = None) -> DataFrame:
    """Graded answer sheet of every student (or one): response, key, points and maximum."""
    placed = F.transform("answers", lambda a, i: F.struct(a.alias("a"), (i + 1).alias("position")))
    sheet = answers_of_students(t, student_id).select("export_id", "student_id", F.inline(placed))
    return sheet.select("export_id", "student_id", "a.row_no", "a.question_id", "a.question_pos", "a.name", "a.response",
                        "a.answer_key", "a.points", "a.points_raw", "a.max_points", "position")


# Reference SQL (DuckDB) for the queries above, over the landed tables.
_SCORE = "100.0 * coalesce(sum(points), 0) / nullif(sum(max_points), 0)"
_COMPAT = ("coalesce(TRY_CAST(nullif(regexp_extract({c}, '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))', 1), '') "
           "AS DOUBLE), 0)")

QUESTION_SCORES_SQL = with_tables(f"""
SELECT export_id, question_id, name, max_points, {_SCORE} AS pct,
       row_number() OVER (PARTITION BY export_id ORDER BY {_SCORE} DESC NULLS LAST, question_id)::INTEGER
           AS position
FROM graded GROUP BY export_id, question_id, name, max_points
""")

_COMPAT_SCORE = "100.0 * sum(pc) / nullif(sum(mc), 0)"
QUESTION_SCORES_COMPAT_SQL = with_tables(f"""
SELECT export_id, question_id, name, max(mc) AS max_points, {_COMPAT_SCORE} AS pct,
       row_number() OVER (PARTITION BY export_id ORDER BY {_COMPAT_SCORE} DESC NULLS LAST, question_id)::INTEGER
           AS position
FROM (SELECT *, {_COMPAT.format(c='points_raw')} AS pc, {_COMPAT.format(c='max_raw')} AS mc FROM graded)
GROUP BY export_id, question_id, name
""")

ITEM_TYPE_SCORES_SQL = with_tables(f"""
SELECT export_id, item_type, count(DISTINCT question_id) AS n, {_SCORE} AS pct,
       row_number() OVER (PARTITION BY export_id ORDER BY {_SCORE} DESC NULLS LAST, item_type)::INTEGER AS position
FROM graded GROUP BY export_id, item_type
""")

UNIT_SCORES_SQL = with_tables(f"""
SELECT export_id, unit, count(DISTINCT question_id) AS n, {_SCORE} AS pct,
       row_number() OVER (PARTITION BY export_id ORDER BY {_SCORE} DESC NULLS LAST, unit ASC NULLS FIRST)::INTEGER
           AS position
FROM graded GROUP BY export_id, unit
""")

STUDENT_UNIT_SCORES_SQL = with_tables(f"""
SELECT export_id, student_id, unit, count(DISTINCT question_id) AS n, {_SCORE} AS pct,
       row_number() OVER (PARTITION BY export_id, student_id
                          ORDER BY {_SCORE} DESC NULLS LAST, unit ASC NULLS FIRST)::INTEGER AS position
FROM graded GROUP BY export_id, student_id, unit
""")

LEARNING_GOAL_SCORES_SQL = with_tables(f"""
SELECT export_id, learning_goal, count(DISTINCT question_id) AS n, {_SCORE} AS pct,
       row_number() OVER (PARTITION BY export_id ORDER BY {_SCORE} DESC NULLS LAST, learning_goal)::INTEGER
           AS position
FROM graded WHERE learning_goal IS NOT NULL GROUP BY export_id, learning_goal
""")

STUDENT_LEARNING_GOAL_SCORES_SQL = with_tables(f"""
SELECT export_id, student_id, learning_goal, count(DISTINCT question_id) AS n, {_SCORE} AS pct,
       row_number() OVER (PARTITION BY export_id, student_id
                          ORDER BY {_SCORE} DESC NULLS LAST, learning_goal)::INTEGER AS position
FROM graded WHERE learning_goal IS NOT NULL GROUP BY export_id, student_id, learning_goal
""")

EXAM_UNITS_SQL = with_tables("""
SELECT DISTINCT export_id, unit FROM questions WHERE unit IS NOT NULL
""")

CHOICE_QUESTIONS_SQL = with_tables("""
SELECT export_id, question_id, question_pos, name, answer_key FROM questions
WHERE item_type IN ('Meerkeuzevraag', 'Meerdere antwoorden', 'Eender/of')
""")

AVAILABLE_SECTIONS_SQL = with_tables("""
SELECT v.export_id,
       EXISTS (SELECT 1 FROM questions q WHERE q.export_id = v.export_id AND q.unit IS NOT NULL) AS has_units,
       EXISTS (SELECT 1 FROM graded g WHERE g.export_id = v.export_id AND g.learning_goal IS NOT NULL)
           AS has_learning_goals
FROM valid v
""")

HARDEST_QUESTIONS_SQL = with_tables(f"""
SELECT * FROM (
    SELECT export_id,
           row_number() OVER (PARTITION BY export_id ORDER BY pct, question_id)::INTEGER AS rank,
           question_id, name, max_points, pct
    FROM (SELECT export_id, question_id, name, max_points, {_SCORE} AS pct
          FROM graded GROUP BY export_id, question_id, name, max_points)
    WHERE pct IS NOT NULL
) WHERE rank <= 5
""")

GRADED_STUDENTS_SQL = with_tables("""
SELECT export_id, student_id, first_name, last_name, name_position AS position FROM graded_students
""")

STUDENT_ANSWER_SHEET_SQL = with_tables("""
SELECT export_id, student_id, row_no, question_id, name, response, answer_key, points, max_points,
       row_number() OVER (PARTITION BY export_id, student_id ORDER BY row_no, question_pos)::INTEGER AS position
FROM graded
""")

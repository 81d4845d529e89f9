"""Multiple-choice analysis: vocabulary, distractor counts and the key matrix.

Only responses to choice questions are kept, so essays are never compared.  They
are counted per (export, question, response) before they are split into choices,
which leaves one partial row per distinct response and task whatever the cohort
size.

A response is split on the literal pipe-plus-space; 'A|B' is one token and
tokens are not trimmed.  Whether a choice is part of the key is a token test
by default ('A' is not a key of 'AB'); ``compat=True`` uses a substring test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.functions.parsing import split_choices
from examlens.model import ExamTables
from examlens.operators.exams import with_tables
from examlens.operators.ranking import small_group_position

# Item types that are multiple-choice questions (exact, case-sensitive).
CHOICE_ITEM_TYPES = ["Meerkeuzevraag", "Meerdere antwoorden", "Eender/of"]


def choice_question_rows(t: ExamTables) -> DataFrame:
    return t.questions.filter(F.col("item_type").isin(CHOICE_ITEM_TYPES))


def token_counts(t: ExamTables) -> DataFrame:
    """Per choice question and token, how often non-blank responses hold it."""
    return t.summary("token-counts", lambda: _token_counts(t))


def _token_counts(t: ExamTables) -> DataFrame:
    asked = choice_question_rows(t).select("export_id", "question_id")
    chosen = (t.answers.filter(F.col("response") != "").select("export_id", "question_id", "response")
              .join(asked, ["export_id", "question_id"], "left_semi")
              .groupBy("export_id", "question_id", "response").agg(F.count(F.lit(1)).alias("n")))
    return (chosen.select("export_id", "question_id", "n", F.explode(split_choices("response")).alias("choice"))
            .groupBy("export_id", "question_id", "choice").agg(F.sum("n").alias("n_answers")))


def choice_vocabulary(t: ExamTables) -> DataFrame:
    """The distinct choices seen in each export's multiple-choice responses, in code-point order."""
    vocab = token_counts(t).select("export_id", "choice").distinct()
    return small_group_position(vocab, ["export_id"], [F.col("choice").asc()])


def choice_distribution(t: ExamTables) -> DataFrame:
    """For every choice question and every choice of its export, the count (0 when unpicked)."""
    vocab = choice_vocabulary(t)
    qs = choice_question_rows(t).select("export_id", "question_id", "question_pos", "name", "answer_key")
    frame = qs.join(vocab, "export_id", "inner")
    return (frame.join(token_counts(t), ["export_id", "question_id", "choice"], "left")
            .select("export_id", "question_id", "question_pos", "name", "answer_key", "choice", "position",
                    F.coalesce("n_answers", F.lit(0)).cast("long").alias("n_answers")))


def is_key(choice: Column, answer_key: Column, compat: bool) -> Column:
    if compat:
        return answer_key.contains(choice)
    return F.array_contains(split_choices(answer_key), choice)


def choice_matrix(t: ExamTables, compat: bool = False) -> DataFrame:
    """One row per choice question; every choice's count flagged as key or distractor."""
    dist = choice_distribution(t).withColumn("is_key", is_key(F.col("choice"), F.col("answer_key"), compat))
    element = F.struct("position", "choice", "n_answers", "is_key")
    grouped = (dist.groupBy("export_id", "question_id", "question_pos", "name", "answer_key")
               .agg(F.array_sort(F.collect_list(element)).alias("_choices"),
                    F.sum(F.when(F.col("is_key"), F.col("n_answers")).otherwise(0)).alias("n_key"),
                    F.sum(F.when(~F.col("is_key"), F.col("n_answers")).otherwise(0)).alias("n_distractor")))
    qs = choice_question_rows(t).select("export_id", "question_id", "question_pos", "name", "answer_key")
    matrix = qs.join(grouped.select("export_id", "question_id", "_choices", "n_key", "n_distractor"),
                     ["export_id", "question_id"], "left")
    return matrix.select(
        "export_id", "question_id", "question_pos", "name", "answer_key",
        F.transform(F.coalesce("_choices", F.array().cast("array<struct<position:int,choice:string,"
                                                          "n_answers:bigint,is_key:boolean>>")),
                    lambda e: F.struct(e["choice"].alias("choice"), e["n_answers"].alias("n_answers"),
                                       e["is_key"].alias("is_key"))).alias("choices"),
        F.coalesce("n_key", F.lit(0)).cast("long").alias("n_key"),
        F.coalesce("n_distractor", F.lit(0)).cast("long").alias("n_distractor"))


def key_vs_distractor(t: ExamTables) -> DataFrame:
    """Flag choice questions where a distractor beat the most-picked key choice."""
    m = choice_matrix(t)
    keys = F.filter("choices", lambda e: e["is_key"])
    others = F.array_sort(
        F.filter("choices", lambda e: ~e["is_key"]),
        lambda l, r: F.when(l["n_answers"] > r["n_answers"], -1).when(l["n_answers"] < r["n_answers"], 1)
        .when(l["choice"] < r["choice"], -1).when(l["choice"] > r["choice"], 1).otherwise(0))
    top = F.try_element_at(others, F.lit(1))
    top_key_n = F.array_max(F.transform(keys, lambda e: e["n_answers"]))
    top_n = F.coalesce(top["n_answers"], F.lit(0))
    return m.select(
        "export_id", "question_id",
        top_key_n.alias("top_key_n"),
        F.when(top_n > 0, top["choice"]).alias("top_distractor"),
        top_n.cast("long").alias("top_distractor_n"),
        (top_n > F.coalesce(top_key_n, F.lit(0))).alias("flagged"))


# Reference SQL (DuckDB) for the queries above, over the landed tables.
CHOICE_TOKENS_SQL = """
choice_qs AS (
    SELECT export_id, question_id, question_pos, name, answer_key FROM questions
    WHERE item_type IN ('Meerkeuzevraag', 'Meerdere antwoorden', 'Eender/of')
),
tokens AS (
    SELECT a.export_id, a.question_id, unnest(string_split(a.response, '| ')) AS choice
    FROM answers a JOIN choice_qs q ON q.export_id = a.export_id AND q.question_id = a.question_id
    WHERE a.response <> ''
),
vocab AS (
    SELECT export_id, choice, row_number() OVER (PARTITION BY export_id ORDER BY choice)::INTEGER AS position
    FROM (SELECT DISTINCT export_id, choice FROM tokens)
),
dist AS (
    SELECT q.export_id, q.question_id, q.question_pos, q.name, q.answer_key, v.choice, v.position,
           (SELECT count(*) FROM tokens t
            WHERE t.export_id = q.export_id AND t.question_id = q.question_id AND t.choice = v.choice) AS n_answers
    FROM choice_qs q JOIN vocab v ON v.export_id = q.export_id
)
"""

CHOICE_VOCABULARY_SQL = with_tables(", " + CHOICE_TOKENS_SQL + "SELECT export_id, choice, position FROM vocab")

CHOICE_DISTRIBUTION_SQL = with_tables(", " + CHOICE_TOKENS_SQL + """
SELECT export_id, question_id, name, answer_key, choice, n_answers FROM dist
""")

KEY_VS_DISTRACTOR_SQL = with_tables(", " + CHOICE_TOKENS_SQL + """,
flagged AS (
    SELECT *, list_contains(string_split(answer_key, '| '), choice) AS is_key FROM dist
),
per_q AS (
    SELECT q.export_id, q.question_id,
           (SELECT max(n_answers) FROM flagged f
            WHERE f.export_id = q.export_id AND f.question_id = q.question_id AND f.is_key) AS top_key_n,
           (SELECT arg_max(choice, n_answers * 1000000 - position) FROM flagged f
            WHERE f.export_id = q.export_id AND f.question_id = q.question_id AND NOT f.is_key) AS top_choice,
           coalesce((SELECT max(n_answers) FROM flagged f
            WHERE f.export_id = q.export_id AND f.question_id = q.question_id AND NOT f.is_key), 0) AS top_n
    FROM choice_qs q
)
SELECT export_id, question_id, top_key_n, CASE WHEN top_n > 0 THEN top_choice END AS top_distractor,
       top_n AS top_distractor_n, top_n > coalesce(top_key_n, 0) AS flagged
FROM per_q
""")

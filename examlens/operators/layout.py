"""Header layout and validation of landed exports.

Each export has its own header: twelve sitting columns in any order, then a
group of ``<attribute> [<question id>]`` columns per question.  Everything
about the header is worked out inside the export's own row with array
functions (no shuffle): the question ids in header order, the 1-based cell
position of every attribute, the columns that are missing and the names that
repeat.  The result, one row per export, is the *layout* the row jobs index
into, so reading a cell is a constant-time array access instead of a search
of the header per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The twelve sitting columns every export must carry, with our column names.
SITTING_COLUMNS = {
    "student_raw": "Referentie",
    "first_name": "Voornaam",
    "last_name": "Achternaam",
    "gender": "Geslacht",
    "keycode": "Sleutelcode",
    "points_raw": "Daadwerkelijke markering",
    "max_points_raw": "Totaalscore",
    "result": "Cijfer",
    "form": "Toetsformulier",
    "test": "Toets",
    "centre": "Centrum",
    "subject": "Onderwerp",
}

# Per-question attributes that must be present, as ``<attribute> [<id>]``.
QUESTION_REQUIRED = {
    "p_max": "Totaalscore",
    "p_key": "Sleutel",
    "p_item_type": "Itemtype",
    "p_score_type": "Scoretype",
    "p_points": "Daadwerkelijke markering",
    "p_response": "Reactie",
    "p_display_time": "Weergavetijd",
    "p_presented_order": "Gepresenteerde volgorde",
    "p_graded": "Nagekeken",
}

# Per-question attributes an export may leave out (for all questions at once).
QUESTION_OPTIONAL = {
    "p_learning_goal": "LO",
    "p_unit": "Unit",
    "p_keywords": "Trefwoorden",
}

# A question is announced by a 'Naam [<id>]' header; the id runs to the last ']'.
QUESTION_NAME_PATTERN = r"(?s)^Naam \[(.*)\]"

INVALID_RESULT = "Ongeldig"


def _position(name: Column) -> Column:
    """1-based position of ``name`` in the header, NULL when absent."""
    return F.nullif(F.array_position(F.col("header"), name), F.lit(0)).cast("int")


def _question_header(attribute: str, question_id: Column) -> Column:
    return F.concat(F.lit(attribute + " ["), question_id, F.lit("]"))


def header_layout(exports: DataFrame) -> DataFrame:
    """One row per export: sitting positions, question layout and problems.

    Columns: export_id, path, received_at, n_header, questions (array of
    question_id, question_pos, p_name and one position per attribute, in
    header order), one ``pos_<column>`` per sitting column, missing (names),
    repeated (names) and valid.
    """
    naam = F.filter(
        F.transform("header", lambda h, i: F.struct(h.alias("name"), (i + 1).alias("pos"))),
        lambda c: c["name"].rlike(QUESTION_NAME_PATTERN),
    )
    with_ids = exports.select(
        "export_id", "path", "received_at", "header",
        F.transform(naam, lambda c, k: F.struct(
            F.regexp_extract(c["name"], QUESTION_NAME_PATTERN, 1).alias("question_id"),
            (k + 1).alias("question_pos"),
            c["pos"].alias("p_name"),
        )).alias("qcols"),
        F.array_sort("header").alias("sorted_header"),
    )

    def question_struct(q: Column) -> Column:
        fields = [q["question_id"].alias("question_id"), q["question_pos"].alias("question_pos"),
                  q["p_name"].alias("p_name")]
        for alias, attribute in {**QUESTION_REQUIRED, **QUESTION_OPTIONAL}.items():
            fields.append(_position(_question_header(attribute, q["question_id"])).alias(alias))
        return F.struct(*fields)

    expected = F.concat(
        F.array(*[F.lit(name) for name in SITTING_COLUMNS.values()]),
        F.flatten(F.transform("qcols", lambda q: F.array(
            *[_question_header(attribute, q["question_id"]) for attribute in QUESTION_REQUIRED.values()]
        ))),
    )
    # Neighbours in the sorted header are equal exactly for names that repeat. The lambda reads only its
    # arguments: where a filter on ``valid`` is pushed down, a column named in it would be sorted anew per name.
    n_pairs = F.greatest(F.size("header") - 1, F.lit(0))
    neighbours = F.zip_with(F.slice("sorted_header", 1, n_pairs), F.slice("sorted_header", 2, n_pairs),
                            lambda a, b: F.when(a == b, a))
    repeated = F.array_distinct(F.filter(neighbours, lambda name: name.isNotNull()))
    return with_ids.select(
        "export_id", "path", "received_at",
        F.size("header").alias("n_header"),
        F.transform("qcols", question_struct).alias("questions"),
        *[_position(F.lit(name)).alias("pos_" + alias) for alias, name in SITTING_COLUMNS.items()],
        F.array_except(expected, F.col("header")).alias("missing"),
        repeated.alias("repeated"),
    ).withColumn("valid", (F.size("missing") == 0) & (F.size("repeated") == 0))


def header_problems(layout: DataFrame) -> DataFrame:
    """Header problems of every export: missing and repeated column names."""
    missing = layout.select("export_id", F.lit("missing_column").alias("problem"),
                            F.explode("missing").alias("detail"))
    repeated = layout.select("export_id", F.lit("repeated_column").alias("problem"),
                             F.explode("repeated").alias("detail"))
    return missing.unionByName(repeated)

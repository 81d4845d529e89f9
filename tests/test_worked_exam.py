"""A small worked exam: one form, maximum 10, cutoff 55%, three questions, four sittings.

Names, numbers and answers are made up for the test.
"""

import pytest

from builders import header, sitting_row, tables
from examlens.operators import choices, grading, scores

QUESTIONS = {
    "1P1": {"Naam": "Q one", "Totaalscore": "1", "Sleutel": "A", "Itemtype": "Meerkeuzevraag",
            "Scoretype": "Standard", "Unit": "U1", "LO": "L1|x"},
    "1P2": {"Naam": "Q two", "Totaalscore": "3", "Sleutel": "A| C", "Itemtype": "Meerdere antwoorden",
            "Scoretype": "Standard", "Unit": "U1", "LO": ""},
    "1P3": {"Naam": "Q three", "Totaalscore": "6", "Sleutel": "", "Itemtype": "Essay",
            "Scoretype": "Standard", "Unit": "", "LO": "L2"},
}
STUDENTS = [
    ("101", "10", "Pass", [("A", "1", "Ja"), ("A| C", "3", "Ja"), ("text", "6", "Ja")]),
    ("102", "5,5", "Pass", [("B", "0", "Ja"), ("A", "1,5", "Ja"), ("text", "4", "Ja")]),
    ("103", "2", "Fail", [("A", "1", "Ja"), ("B| C", "1", "Ja"), ("", "", "Nee")]),
    ("104", "0", "Ongeldig", [("D", "0", "Nee"), ("", "", "Nee"), ("", "", "Nee")]),
]


@pytest.fixture(scope="module")
def exam(spark):
    head = header(list(QUESTIONS))
    rows = []
    for row_no, (sid, total, result, answers) in enumerate(STUDENTS, start=1):
        sitting = {"Referentie": sid, "Voornaam": f"F{sid}", "Achternaam": f"L{sid}", "Geslacht": "",
                   "Sleutelcode": f"K{sid}", "Daadwerkelijke markering": total, "Totaalscore": "10",
                   "Cijfer": result, "Toetsformulier": "Form A", "Toets": "Test", "Centrum": "C",
                   "Onderwerp": "S"}
        per_q = {}
        for q, (resp, pts, graded) in zip(QUESTIONS, answers):
            per_q[q] = dict(QUESTIONS[q])
            per_q[q].update({"Reactie": resp, "Daadwerkelijke markering": pts, "Nagekeken": graded,
                             "Weergavetijd": "10", "Gepresenteerde volgorde": "1"})
        rows.append((row_no, sitting_row(head, sitting, per_q)))
    return tables(spark, [(1, "exam.csv", head, rows)], cutoffs=[(1, 55.0)])


def by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_question_scores(exam):
    pct = by(scores.question_scores(exam), "question_id", "pct")
    assert round(pct["1P3"], 1) == 83.3 and round(pct["1P1"], 1) == 66.7 and round(pct["1P2"], 1) == 61.1
    order = by(scores.question_scores(exam), "question_id", "position")
    assert order == {"1P3": 1, "1P1": 2, "1P2": 3}


def test_question_scores_compat(exam):
    pct = by(scores.question_scores(exam, compat=True), "question_id", "pct")
    assert round(pct["1P2"], 1) == 55.6


def test_unit_and_goal_scores(exam):
    units = {r["unit"]: (r["n"], round(r["pct"], 1)) for r in scores.unit_scores(exam).collect()}
    assert units == {"": (1, 83.3), "U1": (2, 62.5)}
    goals = by(scores.learning_goal_scores(exam), "learning_goal", "pct")
    assert {k: round(v, 1) for k, v in goals.items()} == {"L2": 83.3, "L1|x": 66.7, "": 61.1}


def test_choice_distribution(exam):
    vocab = [r["choice"] for r in choices.choice_vocabulary(exam).orderBy("position").collect()]
    assert vocab == ["A", "B", "C", "D"]
    dist = {(r["question_id"], r["choice"]): r["n_answers"] for r in choices.choice_distribution(exam).collect()}
    assert [dist[("1P1", c)] for c in vocab] == [2, 1, 0, 1]
    assert [dist[("1P2", c)] for c in vocab] == [2, 1, 2, 0]


def test_grades(exam):
    g = {r["student_id"]: r for r in grading.student_grades(exam).collect()}
    assert set(g) == {"101", "102", "103"}
    assert g["101"]["grade"] == 10.0 and g["102"]["grade"] == pytest.approx(5.5)
    assert round(g["103"]["grade"], 1) == 2.6
    hist = by(grading.grade_histogram(exam), "grade", "n_students")
    assert hist == {1: 0, 2: 0, 3: 1, 4: 0, 5: 0, 6: 1, 7: 0, 8: 0, 9: 0, 10: 1}


def test_conversion_and_summary(exam):
    conv = {r["grade"]: (round(r["points_from"], 1), round(r["points_to"], 1))
            for r in grading.conversion_table(exam).collect()}
    assert conv[1] == (0.0, 0.6) and conv[5] == (4.3, 5.5) and conv[6] == (5.5, 6.5) and conv[10] == (9.5, 10.0)
    s = grading.exam_summary(exam).collect()[0]
    assert s["pass_points"] == pytest.approx(5.5) and s["guess_pct"] == pytest.approx(10.0)
    assert round(s["pass_pct"], 1) == 66.7


FEEDBACK_102 = """\
F102 L102
---------

Unit | Aantal | Percentage
------------------------------- | ------:| ----------:
U1 | 2 | 37.5

Leerdoel | Aantal | Percentage
--------------------------------------------------------- | ------:| ----------:
L2 | 1 | 66.7
L1/x | 1 | 0.0

Vraag | Gegeven antwoord (Goede antwoord) | Behaalde score / Max score
--------------------- | ----------------------------------------------------- | --------------------------:
Q one | B (A) | 0 / 1
Q two | A (A/ C) | 1.5 / 3
Q three | text () | 4 / 6
"""

REPORT_START = """\
Form A
======

------------------ ----
Toets Test
Max score 10
Cesuur 55.0%
Voldoende 5.5 punten
Gokkans 10.0%
Slagingspercentage 66.7%
------------------ ----

Omrekeningstabel
"""

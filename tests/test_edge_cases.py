"""Odd exports: repeated students, invalid rows, key tests, header problems.

All names, numbers and answers are made up for the test.
"""


from builders import header, sitting_row, tables
from examlens.operators import choices, exams, grading, scores

Q = {"Naam": "Q", "Totaalscore": "2", "Sleutel": "AB", "Itemtype": "Eender/of", "Scoretype": "Standard",
     "Unit": "U", "LO": "G"}


def sitting(sid, result="Pass", form="X", total="1"):
    return {"Referentie": sid, "Voornaam": "F", "Achternaam": "L", "Geslacht": "", "Sleutelcode": "K",
            "Daadwerkelijke markering": total, "Totaalscore": "2", "Cijfer": result, "Toetsformulier": form,
            "Toets": "T", "Centrum": "C", "Onderwerp": "S"}


def answer(resp, pts, graded="Ja", **meta):
    d = dict(Q)
    d.update(meta)
    d.update({"Reactie": resp, "Daadwerkelijke markering": pts, "Nagekeken": graded})
    return {"q1": d}


def build(spark, rows, optional=("LO", "Unit"), head=None, cutoffs=()):
    head = head or header(["q1"], optional)
    return tables(spark, [(1, "p.csv", head, [(i + 1, sitting_row(head, s, a)) for i, (s, a) in enumerate(rows)])],
                  cutoffs)


def test_repeated_student_keeps_last_row_and_all_answers(spark):
    t = build(spark, [(sitting("007", form="X", total="1"), answer("A", "1")),
                      (sitting("7", form="Y", total="2"), answer("AB", "2"))])
    st = exams.exam_students(t).collect()
    assert len(st) == 1 and st[0]["student_id"] == "7" and st[0]["points"] == 2.0 and st[0]["n_rows"] == 2
    assert exams.graded_answers(t).count() == 2


def test_invalid_last_row_ignored_for_metadata_but_answers_count(spark):
    t = build(spark, [(sitting("1"), answer("A", "1")),
                      (sitting("2", result="Ongeldig"), answer("AB", "2", Naam="changed"))])
    names = [r["name"] for r in exams.exam_questions(t).collect()]
    assert names == ["Q"]
    assert exams.graded_answers(t).count() == 2


def test_key_token_test_and_compat(spark):
    t = build(spark, [(sitting("1"), answer("A", "0")), (sitting("2"), answer("A|B", "0"))])
    m = choices.choice_matrix(t).collect()[0]
    flags = {c["choice"]: c["is_key"] for c in m["choices"]}
    assert flags == {"A": False, "A|B": False}
    mc = choices.choice_matrix(t, compat=True).collect()[0]
    assert {c["choice"]: c["is_key"] for c in mc["choices"]} == {"A": True, "A|B": False}


def test_blank_points_add_nothing_but_maximum_counts(spark):
    t = build(spark, [(sitting("1"), answer("A", "")), (sitting("2"), answer("A", "2"))])
    assert scores.question_scores(t).collect()[0]["pct"] == 50.0


def test_primary_form_is_the_one_whose_last_row_comes_first(spark):
    t = build(spark, [(sitting("1", form="X"), answer("A", "1")), (sitting("2", form="Y"), answer("A", "1")),
                      (sitting("3", form="X"), answer("A", "1"))])
    assert grading.primary_form(t).collect()[0]["form"] == "Y"


def test_units_missing_column_and_blank_column(spark):
    no_unit = build(spark, [(sitting("1"), answer("A", "1"))], optional=("LO",))
    assert scores.available_sections(no_unit).collect()[0]["has_units"] is False
    blank = build(spark, [(sitting("1"), answer("A", "1", Unit=""))])
    assert scores.available_sections(blank).collect()[0]["has_units"] is True


def test_missing_and_repeated_columns_quarantine(spark):
    head = [h for h in header(["q1"]) if h != "Sleutel [q1]"] + ["Voornaam"]
    t = build(spark, [(sitting("1"), answer("A", "1"))], head=head)
    problems = {(r["problem"], r["detail"]) for r in exams.export_validation(t).collect()}
    assert problems == {("missing_column", "Sleutel [q1]"), ("repeated_column", "Voornaam")}
    assert exams.exam_answers(t).count() == 0


def test_short_rows_read_as_blank(spark):
    head = header(["q1"])
    cells = sitting_row(head, sitting("1"), answer("A", "1", graded="Ja"))
    t = tables(spark, [(1, "p.csv", head, [(1, cells[:-1])])])
    problems = [(r["problem"], r["detail"]) for r in exams.export_validation(t).collect()]
    assert problems == [("short_rows", "1")]
    assert exams.exam_answers(t).collect()[0]["graded"] is False


def test_repeated_row_copies_count_once(spark):
    head = header(["q1"])
    cells = sitting_row(head, sitting("1"), answer("A", "1"))
    t = tables(spark, [(1, "p.csv", head, [(1, cells), (1, cells)])])
    assert exams.graded_answers(t).count() == 1


def test_zero_maximum_and_rejected_cutoffs(spark):
    t = build(spark, [(sitting("1"), answer("A", "0", Totaalscore="0"))], cutoffs=[(1, 100.0)])
    assert scores.question_scores(t).collect()[0]["pct"] is None
    assert grading.student_grades(t).count() == 0
    assert t.rejected_cutoffs.collect()[0]["cutoff_pct"] == 100.0


def test_student_filter_only_matches_that_student(spark):
    t = build(spark, [(sitting("0"), answer("A", "1")), (sitting("5"), answer("A", "2"))])
    rows = scores.student_unit_scores(t, student_id="0").collect()
    assert {r["student_id"] for r in rows} == {"0"}

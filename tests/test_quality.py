"""Item analysis and regrading on small exams that are made up for the test."""

import pytest

from builders import header, sitting_row, tables
from examlens.operators import quality


def exam(spark, rows, maxima, cutoff=None, keys=None, totals=None):
    """An exam of multiple-choice questions; ``rows`` lists (student, [(response, points, graded), ...])."""
    ids = [f"q{i}" for i in range(len(maxima))]
    head = header(ids)
    data = []
    for row_no, (student, answers) in enumerate(rows, start=1):
        total = str(sum(float(p or 0) for _, p, _ in answers)) if totals is None else totals[row_no - 1]
        sitting = {"Referentie": student, "Daadwerkelijke markering": total, "Totaalscore": str(sum(maxima)), "Cijfer": "Pass"}
        cells = {q: {"Naam": q, "Totaalscore": str(m), "Sleutel": (keys or "A" * len(ids))[i], "Itemtype": "Meerkeuzevraag",
                     "Reactie": answers[i][0], "Daadwerkelijke markering": answers[i][1], "Nagekeken": answers[i][2]}
                 for i, (q, m) in enumerate(zip(ids, maxima))}
        data.append((row_no, sitting_row(head, sitting, cells)))
    return tables(spark, [(1, "made-up.csv", head, data)], [(1, cutoff)] if cutoff else [])


def graded(*points):
    return [("A" if float(p or 0) else "B", p, "Ja") for p in points]


def test_item_analysis_by_hand(spark):
    t = exam(spark, [("1", graded("1", "1", "2")), ("2", graded("1", "0", "2")), ("3", graded("0", "", "2")),
                     ("3", graded("0", "0", "2")), ("4", [("A", "1", "Nee")] * 3)], [1, 1, 2])
    found = {r.question_id: r for r in quality.item_analysis(t).collect()}
    assert {r.n_students for r in found.values()} == {3}  # student 3 counts once, student 4 has nothing graded
    assert found["q0"].mean_pct == pytest.approx(200 / 3)
    assert found["q0"].rest_corr == pytest.approx(0.5)
    # variances 2/9, 2/9 and 0, of the total 2/3
    assert found["q0"].alpha == pytest.approx(3 / 2 * (1 - (4 / 9) / (2 / 3)))
    assert found["q2"].alpha_without == pytest.approx(2 * (1 - (4 / 9) / (2 / 3)))
    assert found["q2"].rest_corr is None  # everyone scored the same


def test_item_analysis_without_enough_to_compare(spark):
    single = quality.item_analysis(exam(spark, [("1", graded("1")), ("2", graded("0"))], [1])).first()
    assert (single.rest_corr, single.alpha, single.alpha_without) == (None, None, None)
    # 0.1 + 0.2 and 0.3 + 0 are the same total, though their sums differ in binary
    level = exam(spark, [("1", graded("0.1", "0.2")), ("2", graded("0.3", "0"))], [1, 0])
    found = {r.question_id: r for r in quality.item_analysis(level).collect()}
    assert found["q0"].alpha is None and found["q1"].mean_pct is None
    assert found["q0"].rest_corr == pytest.approx(-1)


def test_regrading_by_hand(spark):
    # q0 has key A, but B was chosen most; its point leaves every total and the maximum.
    rows = [("1", [("B", "0", "Ja"), ("A", "5", "Ja")]), ("2", [("B", "0", "Ja"), ("A", "4", "Ja")]),
            ("3", [("A", "2", "Ja"), ("A", "4", "Ja")]), ("4", [("B", "0", "Ja"), ("A", "0", "Ja")])]
    t = exam(spark, rows, [2, 8], cutoff=50.0, totals=["5", "4", "6", ""])
    assert [(r.question_id, r.answer_key, r.top_distractor) for r in quality.void_questions(t).collect()] == [("q0", "A", "B")]
    found = {r.student_id: r for r in quality.regraded_students(t).collect()}
    assert {k: (r.new_points, r.new_max_points, r.old_passed, r.new_passed, r.changed) for k, r in found.items()} == {
        "1": (5.0, 8.0, True, True, False), "2": (4.0, 8.0, False, True, True),
        "3": (4.0, 8.0, True, True, False), "4": (None, 8.0, None, None, False)}
    assert found["2"].old_grade == pytest.approx(1 + 4.5 * 4 / 5) and found["2"].new_grade == pytest.approx(5.5)

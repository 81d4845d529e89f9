"""Calibration against a direct solution, and a release without identities. All exams are made up."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from builders import header, sitting_row, tables
from examlens.operators import item_bank
from examlens.plans import release


def bank_exam(export_id, ids, students):
    """An exam whose students have (id, points per question); None leaves an answer ungraded."""
    head = header(ids)
    rows = []
    for row_no, (student, points) in enumerate(students, start=1):
        cells = {q: {"Naam": q, "Totaalscore": "2", "Daadwerkelijke markering": str(p or 0), "Nagekeken": "Nee" if p is None else "Ja"}
                 for q, p in zip(ids, points)}
        rows.append((row_no, sitting_row(head, {"Referentie": student, "Cijfer": "Pass"}, cells)))
    return export_id, f"{export_id}.csv", head, rows


def direct_solution(observations):
    """Newton's method on all abilities and difficulties at once."""
    persons, questions = (sorted({o[i] for o in observations}) for i in (0, 1))
    person = np.array([persons.index(o[0]) for o in observations])
    question = np.array([questions.index(o[1]) for o in observations]) + len(persons)
    x, values = np.array([o[2] for o in observations], float), np.zeros(len(persons) + len(questions))
    for _ in range(200):
        p = 1 / (1 + np.exp(values[question] - values[person]))
        gradient, curve = -values.copy(), np.eye(len(values))
        np.add.at(gradient, person, x - p)
        np.add.at(gradient, question, p - x)
        for a, b, sign in ((person, person, 1), (question, question, 1), (person, question, -1), (question, person, -1)):
            np.add.at(curve, (a, b), sign * p * (1 - p))
        values += 0.5 * np.linalg.solve(curve, gradient)
    return dict(zip(questions, np.exp(values[len(persons):])))


def test_calibration_equals_a_direct_solution(spark):
    rng = random.Random(5)
    exams, observations = [], []
    for export_id, (ids, level) in enumerate([(["a", "b", "c", "always"], 1.5), (["c", "d", "e", "never"], -1.0), (["x", "y"], 0.0)]):
        students = []
        for n in range(40):
            points = [2 if q == "always" or (q != "never" and rng.random() < 1 / (1 + np.exp(i - 1 - level))) else 1 for i, q in enumerate(ids)]
            if n % 7 == 0:
                points[0] = None
            students.append((str(n), points))
            observations += [((export_id, n), q, p == 2) for q, p in zip(ids, points) if p is not None]
        exams.append(bank_exam(export_id, ids, students))
    got = {r.question_id: r for r in item_bank.calibrate_item_bank(tables(spark, exams)).collect()}
    expected = direct_solution(observations)
    assert {q: r.difficulty for q, r in got.items()} == pytest.approx(expected, rel=1e-4)
    assert (got["c"].n_exams, got["c"].n_answers) == (2, 40 + 34) and got["never"].n_full == 0


def test_packed_answers_give_each_row_its_own_questions():
    rows = [{"ids": ["a", "b", "c"], "n_right": 2, "n_persons": 3}, {"ids": ["c"], "n_right": 0, "n_persons": 1}]
    kind = pa.list_(pa.struct({"ids": pa.list_(pa.string()), "n_right": pa.int64(), "n_persons": pa.int64()}))
    batch = pa.RecordBatch.from_arrays([pa.array(["1/0"]), pa.array([rows], kind)], ["block", "rows"])
    [block] = item_bank._pack([batch])
    assert np.unpackbits(np.frombuffer(block["answered"][0].as_py(), np.uint8)).reshape(2, 8)[:, :3].tolist() == [[1, 1, 1], [0, 0, 1]]
    difficulties = pa.RecordBatch.from_pydict({**block.to_pydict(), "ids": [["c", "b", "a"]], "difficulties": [[0.0, 0.0, 0.0]]})
    [sums] = item_bank._expected([difficulties])
    a, b, c = sums["expected"].to_pylist()
    assert a == pytest.approx(b) and 3 * 0.5 < a < 3 * 2 / 3 and a < c < a + 0.5


def test_calibration_without_exams(spark):
    assert item_bank.calibrate_item_bank(tables(spark, [])).collect() == []


def test_release_holds_no_identities(spark, tmp_path):
    head, secret = header(["choice", "essay"]), "made-up-secret"
    cells = {"choice": {"Itemtype": "Meerkeuzevraag", "Reactie": "B", "Totaalscore": "1", "Daadwerkelijke markering": "1", "Nagekeken": "Ja"},
             "essay": {"Itemtype": "Open vraag", "Reactie": "I am Made Upname", "Totaalscore": "3"}}

    def row(row_no, student):
        who = {"Referentie": student, "Voornaam": "Made", "Achternaam": "Upname", "Sleutelcode": "key-778899", "Cijfer": "Pass"}
        return row_no, sitting_row(head, who, cells)

    out = str(tmp_path / "release")
    got = release.research_release(tables(spark, [(1, "a.csv", head, [row(4, "00778811"), row(9, "778811")]), (2, "b.csv", head, [row(1, "778811")])]), secret, out)
    name = hashlib.sha256(b"made-up-secret778811").hexdigest()
    assert sorted(tuple(r) for r in got.where("question_id = 'choice'").collect()) == [
        (e, name, sitting, "choice", "Meerkeuzevraag", "B", 1.0, 1.0, True) for e, sitting in ((1, 1), (1, 2), (2, 1))]
    assert {(r.response, r.points, r.max_points, r.graded) for r in got.where("question_id = 'essay'").collect()} == {(None, None, 3.0, False)}
    values = " ".join(str(v) for r in spark.read.parquet(out).collect() for v in r)
    plan = got._jdf.queryExecution().toString()
    for private in ("Made", "Upname", "778811", "key-778899", secret):
        assert private not in values.replace(name, "") and private not in plan
        assert not any(private.encode() in path.read_bytes() for path in (tmp_path / "release").glob("*.parquet"))

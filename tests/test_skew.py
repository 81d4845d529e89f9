"""A very large export is sliced in the row-to-layout join without changing any result."""

from pyspark.sql import functions as F

from builders import header, sitting_row, tables
from examlens.operators import normalise, scores


def test_sliced_join_matches_unsliced(spark):
    qids = ["q1", "q2", "q3"]
    head = header(qids)
    rows = []
    for i in range(1, 121):
        sit = {"Referentie": str(i % 40), "Cijfer": "Ongeldig" if i % 13 == 0 else "Pass",
               "Daadwerkelijke markering": str(i % 7), "Totaalscore": "9", "Toetsformulier": "F"}
        qs = {q: {"Naam": f"name {q}", "Totaalscore": "3", "Itemtype": "Essay", "Sleutel": "", "Scoretype": "S",
                  "Unit": f"U{k}", "Daadwerkelijke markering": str((i + k) % 4), "Reactie": "x",
                  "Nagekeken": "Ja" if (i + k) % 5 else "Nee"} for k, q in enumerate(qids)}
        rows.append((i, sitting_row(head, sit, qs)))
    small = (2, "small.csv", header(["q1"]), [(1, sitting_row(header(["q1"]), {"Referentie": "1"},
                                                               {"q1": {"Nagekeken": "Ja", "Totaalscore": "1"}}))])
    plain = tables(spark, [(1, "big.csv", head, rows), small])
    sliced = tables(spark, [(1, "big.csv", head, rows), small])
    sliced.__dict__["rows"] = normalise.rows_with_layout(sliced.export_rows, sliced.layout, slice_rows=9)
    for build in (scores.question_scores, scores.unit_scores, scores.student_unit_scores):
        want = build(plain)
        got = build(sliced)
        assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
    assert plain.answers.count() == sliced.answers.count() == 361
    assert sliced.students.agg(F.sum("n_rows")).collect()[0][0] == 121


def test_rows_are_shuffled_once(spark):
    head = header(["q1"])
    t = tables(spark, [(1, "a.csv", head, [(1, sitting_row(head, {"Referentie": "1"}, {"q1": {}}))])])
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        physical = t.rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    lines = physical.splitlines()
    carrying = [i for i, line in enumerate(lines) if "Exchange" in line and any("cells" in x for x in lines[i + 1:i + 2])]
    assert len(carrying) == 1, physical

"""Exams with different headers give the same results together as apart."""

from builders import header, sitting_row, tables
from examlens.operators import scores


def exam(export_id, qids, extra_first=False):
    head = header(qids)
    if extra_first:
        head = ["Starttijd"] + head
    rows = []
    for i in range(1, 6):
        sit = {"Referentie": str(i), "Cijfer": "Pass", "Daadwerkelijke markering": str(i), "Totaalscore": "9",
               "Toetsformulier": "F", "Starttijd": "09:00"}
        qs = {q: {"Naam": q, "Totaalscore": "3", "Itemtype": "Essay", "Sleutel": "", "Scoretype": "S",
                  "Daadwerkelijke markering": str((i + k) % 4), "Nagekeken": "Ja", "Reactie": "x"}
              for k, q in enumerate(qids)}
        rows.append((i, sitting_row(head, sit, qs)))
    return (export_id, f"e{export_id}.csv", head, rows)


def collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_together_equals_apart(spark):
    a = exam(1, ["a1", "a2"])
    b = exam(2, ["b1", "b2", "b3"], extra_first=True)
    together = collect(scores.question_scores(tables(spark, [a, b])))
    apart = collect(scores.question_scores(tables(spark, [a]))) + collect(scores.question_scores(tables(spark, [b])))
    assert together == sorted(apart)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert collect(scores.question_scores(tables(spark, [a, b]))) == together
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")

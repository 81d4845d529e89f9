"""Cells packed for a shuffle come back unchanged, and a header is checked once per export. All cells are made up."""

from builders import header, sitting_row, tables
from examlens.operators import normalise


def test_packed_cells_come_back_unchanged(spark):
    cells = [["a", "", "é|b", ""], ["", ""], [""], [], ["a", None, "b"], ["one\x1ftwo", "c"], [None, "x\x1fy"], ["line\nbreak", "\\", "\x00"]]
    rows = spark.createDataFrame(list(enumerate(cells)), "row_no long, cells array<string>")
    packed = normalise.packed(rows)
    assert {r.row_no for r in packed.where("packed_cells IS NOT NULL").collect()} == {0, 1, 2, 7}
    assert {r.row_no: r.cells for r in normalise.unpacked(packed).collect()} == dict(enumerate(cells))


def test_validity_does_not_sort_the_header_for_every_name(spark):
    head = header(["q"])
    t = tables(spark, [(1, "a.csv", head, [(1, sitting_row(head, {}, {}))]), (2, "b.csv", head + head[-1:], [])])
    assert [r.export_id for r in t.valid_exports.collect()] == [1]
    plan = t.valid_exports._jdf.queryExecution().optimizedPlan().toString()
    assert "array_sort(" in plan and "element_at(array_sort(" not in plan

"""Small hand-built exports for tests: header and rows as Python lists."""

from __future__ import annotations

import datetime as dt

from examlens.model import ExamTables
from examlens.sources.tables import CUTOFFS_SCHEMA, EXPORT_ROWS_SCHEMA, EXPORTS_SCHEMA

SITTING = ["Referentie", "Voornaam", "Achternaam", "Geslacht", "Sleutelcode", "Daadwerkelijke markering",
           "Totaalscore", "Cijfer", "Toetsformulier", "Toets", "Centrum", "Onderwerp"]
META = ["Naam", "Totaalscore", "Sleutel", "Itemtype", "Scoretype"]
OPTIONAL = ["LO", "Unit", "Trefwoorden"]
ANSWER = ["Daadwerkelijke markering", "Reactie", "Weergavetijd", "Gepresenteerde volgorde", "Nagekeken"]


def header(question_ids, optional=("LO", "Unit")):
    names = list(SITTING)
    for q in question_ids:
        names += [f"{a} [{q}]" for a in META]
        names += [f"{a} [{q}]" for a in OPTIONAL if a in optional]
        names += [f"{a} [{q}]" for a in ANSWER]
    return names


def sitting_row(head, sitting: dict, questions: dict) -> list[str]:
    """Cells in header order; ``questions`` maps question id to {attribute: value}."""
    cells = []
    for name in head:
        if name in sitting:
            cells.append(sitting[name])
            continue
        value = ""
        if name.endswith("]") and " [" in name:
            attribute, q = name[:-1].split(" [", 1)
            value = questions.get(q, {}).get(attribute, "")
        cells.append(value)
    return cells


def tables(spark, exports, cutoffs=()):
    """exports: list of (export_id, path, header, rows) with rows as (row_no, cells)."""
    when = dt.datetime(2025, 1, 1)
    export_rows = [(e[0], e[1], when + dt.timedelta(days=i), e[2]) for i, e in enumerate(exports)]
    row_rows = [(e[0], row_no, cells) for e in exports for row_no, cells in e[3]]
    cutoff_rows = [(export_id, pct, when, None) for export_id, pct in cutoffs]
    return ExamTables(spark.createDataFrame(export_rows, EXPORTS_SCHEMA),
                      spark.createDataFrame(row_rows, EXPORT_ROWS_SCHEMA),
                      spark.createDataFrame(cutoff_rows, CUTOFFS_SCHEMA))

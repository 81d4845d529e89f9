"""Source divergence against a brute-force version on small made-up texts."""

import random
import re
from collections import Counter

from examlens.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _brute_force(docs, least, top):
    docs = [tuple(x or "" for x in d) for d in docs]
    out = []
    for lang in {d[0] for d in docs}:
        own = [(source, Counter(TERM.findall(_lowered(text)))) for tongue, source, text in docs if tongue == lang]
        seen = Counter(t for _, c in own for t in c)
        kept = [t for t, n in seen.items() if n >= least]
        names = {s for s, _ in own}
        counts = {s: sum((c for source, c in own if s in (None, source)), Counter()) for s in [None, *names]}

        def share(s, t):
            return 1 + 10**9 * (counts[s][t] + 5) // (sum(counts[s][k] for k in kept) + 5 * len(kept))

        for s in names:
            parts = {"pair": [(r, sum(abs(share(s, t) - share(r, t)) for t in kept)) for r in names - {s}],
                     "term": [(t, share(s, t) - share(None, t)) for t in kept if counts[s][t] and share(s, t) > share(None, t)]}
            for part, items in parts.items():
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:top if part == "term" else None]
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return sorted(out)


def test_audit_equals_brute_force(spark, monkeypatch):
    random.seed(6)
    words = ["The", "the", "of-it", "Été", "été", "don't", "x1y", "数据", " ", "𝔘", "a_b", "Z" * 300, "\x85q", "ſ", "K"]
    docs = [(random.choice(["en", "fr", None]), random.choice(["a", "b", "c", "é", None]),
             " ".join(random.choices(words, k=random.randrange(30)))) for _ in range(150)]
    docs += [("en", "a", None), ("en", "silent", "12 34"), ("xx", "only", "hi"), ("yy", "p", ""), ("yy", "q", None)] + docs[:5]
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, n long")
    found = divergence.audit_sources(table, least_docs=20, top_terms=3)
    assert sorted(map(tuple, found.collect())) == _brute_force(docs, 20, 3)
    assert divergence.audit_sources(table.limit(0)).count() == 0


def test_terms_are_those_of_the_pattern():
    text = "".join(map(chr, range(0x250))) + " Ünïcode wide　space A-z [x] {y} `z` @q"
    assert [t.decode() for t in divergence.terms(text)] == TERM.findall(_lowered(text))

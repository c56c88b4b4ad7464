"""Dictionary suggestions against a comparison of every value with every entry."""

from __future__ import annotations

import random

from hirelake import schemas
from hirelake.operators.suggestions import suggest_entries


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matches_a_full_comparison(spark):
    draw = random.Random(5)
    entries = [("company", "".join(draw.choices("abя ", k=draw.randint(0, 24))), "t") for _ in range(150)]
    entries += [("skill_pass1", "power bi", "p"), ("skill_pass2", "отчетность", "reporting"), ("company", "ALPHA  Bank", "A")]
    entries = list({e[:2]: e for e in entries}.values())
    values = {("company", " alpha bank "), ("company", "alpha bonk"), ("skill_pass1", "отчётность"), ("skill_pass1", "отчетность"),
              ("category", "power bi"), ("skill_pass1", "powr bi"), ("company", "\t")}
    for _, source, _ in entries[:150]:
        text = list(source)
        for _ in range(draw.randint(0, 4)):
            at = draw.randint(0, len(text))
            text[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "Я", "xy"])
        values.add(("company", "".join(text)))
    expected = {}
    for name, value in values:
        if name == "skill_pass1" and any(e[:2] == ("skill_pass2", value) for e in entries):
            continue
        text = " ".join(value.lower().split())
        allowed = {name, "skill_pass2"} if name == "skill_pass1" else {name}
        near = [(_distance(text, " ".join(s.lower().split())), s, t) for d, s, t in entries if d in allowed]
        near = [n for n in near if 5 * n[0] <= len(text)]
        if near:
            expected[name, value] = min(near)
    gaps = spark.createDataFrame([(*v, 3) for v in values], "dict string, value string, n long")
    found = suggest_entries(gaps, spark.createDataFrame(entries, schemas.LABEL_MAP)).collect()
    assert {(r["dict"], r.value): (r.distance, r.source, r.target) for r in found} == expected
    assert len(found) == len(expected) > 50 and {r.n for r in found} == {3}

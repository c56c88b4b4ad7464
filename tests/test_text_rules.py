"""Text rules on hand-written inputs with their expected results, and the
properties that hold for any text. All texts are made up."""

from __future__ import annotations

import random
import unicodedata

import pytest

from hirelake.functions import text

CASES = {
    "clean_text": [
        (None, None), ("", None), (" \t\u00a0\n", None), ("Data  analyst", "Data analyst"),
        ("\u2003Senior\r\n\x1cdeveloper\u3000", "Senior developer"), ("zero\u200bwidth ", "zero\u200bwidth"),
    ],
    "normalize_skill": [
        (None, None), ("  SQL ", "sql"), ("Power\u00a0BI\u2009", "power\u00a0bi"), ("e\u2013mail \u2014 Ads", "e-mail - ads"),
        ("\u0410\u043d\u0430\u043b\u0418\u0437", "\u0430\u043d\u0430\u043b\u0438\u0437"), ("two  spaces", "two  spaces"),
    ],
    "infer_position": [
        (None, None), ("Cook (night shift)", "Cook"), ("[urgent] Driver [B, C] Tashkent", "Driver  Tashkent"),
        ("(remote)", "(remote)"), ("Lead (a (b) c) x", "Lead  c) x"), ("Open ( bracket", "Open ( bracket"),
    ],
}
AREAS = [
    (None, "Uzbekistan", ""), ("", "Uzbekistan", ""), (" Samarkand\t", "Uzbekistan", "Samarkand"), ("Kazakhstan, Almaty", "Kazakhstan", "Almaty"),
    ("Kazakhstan ,Almaty, Center", "Kazakhstan", "Almaty"), ("Tashkent,", "Tashkent", ""), (",", "", ""),
]


@pytest.mark.parametrize("rule", CASES)
def test_hand_written_cases(spark, rule):
    rows = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES[rule])], "i int, v string")
    found = {r.i: r.out for r in rows.select("i", getattr(text, rule)("v").alias("out")).collect()}
    assert [found[i] for i in range(len(found))] == [expected for _, expected in CASES[rule]]


def test_areas(spark):
    country, city = text.split_area("v")
    rows = spark.createDataFrame([(i, a[0]) for i, a in enumerate(AREAS)], "i int, v string")
    found = {r.i: (r.country, r.city) for r in rows.select("i", country.alias("country"), city.alias("city")).collect()}
    assert [found[i] for i in range(len(AREAS))] == [a[1:] for a in AREAS]


def test_posting_ids(spark):
    values = ["1", "9" * 18, "9" * 19, "", " 1", "123\n", "12a", "\u0661", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r.v for r in rows.filter(text.is_posting_id("v")).collect()] == ["1", "9" * 18]


def test_properties_of_any_text(spark):
    rng = random.Random(11)
    blanks = "\t\n\x0b\x1c\x85\xa0\u1680\u2002\u2028\u202f\u205f\u3000 "
    letters = "abXY\u0431\u042f\u200b-\u2013\u2014()[],"
    values = ["".join(rng.choice(blanks + letters) for _ in range(rng.randrange(12))) for _ in range(3000)]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    out = rows.select("v", text.clean_text("v").alias("clean"), text.normalize_skill("v").alias("skill"))
    again = out.select("*", text.clean_text("clean").alias("twice")).collect()
    for r in again:
        kept = [c for c in r.v if c not in blanks]
        assert (r.clean is None) == (not kept) and r.twice == r.clean
        if r.clean:
            assert "".join(r.clean.split(" ")) == "".join(kept)
            assert r.clean[0] != " " and r.clean[-1] != " " and "  " not in r.clean
        if r.skill:
            assert r.skill[0] not in blanks and r.skill[-1] not in blanks
            assert not any(unicodedata.category(c) == "Lu" or c in "\u2013\u2014" for c in r.skill)

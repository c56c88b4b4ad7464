"""Hard negatives, periodic runs and toxicity against brute force and held-out
texts. All vectors and texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import hard_negatives, periodic_runs, queries, toxicity

VECTORS = "vec_id long, embedding array<float>, label int, size string, score string"


# --- Hard negatives ----------------------------------------------------------

def expected_negatives(rows, anchors, positives=5, negatives=3):
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows]
    out = set()
    for a, q, label in (r for r in rows if r[0] in anchors):
        near = sorted((-int(q @ v), i, other) for i, v, other in rows if i != a and len(v) == len(q))
        for s, p, _ in [r for r in near if r[2] == label][:positives]:
            window = [r for r in near if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:negatives]
            out |= {(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(window, 1)}
    return out


@pytest.mark.parametrize("block", [1_000_000, 300])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(3)
    center = rng.normal(size=8)
    rows = [(i, (center + rng.normal(size=8)).round(1).tolist(), int(rng.integers(3))) for i in range(150)]
    rows += [(i, rows[7][1], i % 2) for i in range(150, 170)]  # copies and ties
    rows += [(180, [0.0] * 8, 1), (181, [0.0] * 8, 2), (182, [1.0, 2.0], 1), (183, [1.0, 2.0], 1), (184, [1.0, 1.5], 2)]
    odd = [(200, None, 1), (201, [1.0, None] * 4, 1), (202, [float("nan")] * 8, 1), (203, rows[0][1], None), (None, rows[0][1], 1),
           (204, [float("inf")] * 8, 2), (205, [1e30] * 8, 2), (206, [], 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in [*rows, *odd, rows[0], rows[10]]], VECTORS)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == expected_negatives(rows, {i for i, *_ in rows if i % 5 == 0})


def test_hard_negatives_of_empty_tables_and_single_labels(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(empty, F.lit(True)).collect() == []
    alone = spark.createDataFrame([(i, [1.0, 2.0], 1, None, None) for i in range(4)], VECTORS)
    assert hard_negatives.hard_negatives(alone, F.lit(True)).collect() == []


def test_the_search_stops_before_reading_all_rows():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-5, 5, (5000, 3))
    vectors[:4] = [[200, 100, -300]] * 4
    lists = hard_negatives.SortedLists(vectors)
    rows, scores = lists.search(np.array([2, 1, -3]), np.ones(5000, bool), [(-10_000, 10_000)], 4)
    assert len(rows) < 200 and sorted(rows[np.argsort(-scores)][:4]) == [0, 1, 2, 3]


# --- Periodic runs -----------------------------------------------------------

def expected_runs(words, shortest):
    """Every stretch that equals itself ``p`` places on, with its smallest period."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i - start + p >= max(shortest, 2 * p):
                    found.setdefault((start, i - start + p), p)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def random_words(rng):
    n = rng.choice([0, 1, 11, 12, 40, 250])
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 60]))}" for _ in range(n)]
    if n > 12 and rng.random() < 0.6:
        a, p = rng.randrange(n - 6), rng.randrange(1, 30)
        words = words[:a] + [words[a + i % min(p, n - a)] for i in range(n - a)]
    return words


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_brute_force(shortest):
    rng = random.Random(shortest)
    for _ in range(60):
        texts = [random_words(rng) for _ in range(rng.randrange(7))]
        words = np.array([int(w[1:]) for own in texts for w in own], np.int64)
        found = periodic_runs.find_runs(words, np.array([len(t) for t in texts], np.int64), shortest)
        assert found.tolist() == [[i, *r] for i, t in enumerate(texts) for r in expected_runs(t, shortest)]


def test_common_prefixes_equal_brute_force():
    rng = np.random.default_rng(2)
    for size in (1, 30, 31, 200, 900):
        values = np.append(np.resize(rng.integers(0, 2, max(1, size // 3)), size), 9)
        common = periodic_runs.CommonPrefixes(values)
        pairs = rng.integers(0, size + 1, (300, 2))
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        want = [next(k for k in range(size + 2) if max(a, b) + k > size or values[a + k] != values[b + k]) for a, b in pairs]
        assert common(pairs[:, 0], pairs[:, 1]).tolist() == want


def test_texts_without_repeats(spark):
    rng = random.Random(4)
    texts = [" ".join(random_words(rng)) for _ in range(60)]
    texts += [None, "", " \t\n ", "x " * 40_000, "a\x0bb\r\nc  " * 9 + "a b", "no break " * 12]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r["r"] for r in table.select("doc_id", periodic_runs.periodic_runs("text").alias("r")).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 40_000, 1)] if len(words) == 40_000 else expected_runs(words, 12)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert found[i]["n_words"] == len(words) and [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_run_digests_name_the_longest_run(spark):
    table = spark.createDataFrame([(1, "a b c " * 5 + "x " + "d " * 15), (2, "a b"), (3, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in queries.run_digests(table).collect()}
    assert rows[1][1:6] == (2, 0, 15, 3, 5000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
    assert rows[3]["runs_sha256"] == rows[3]["collapsed_sha256"] == rows[2]["runs_sha256"]


# --- Toxicity ----------------------------------------------------------------

@pytest.fixture(scope="module")
def remarks(spark):
    """Made-up remarks; the toxic ones hold an invented insult, often inflected."""
    rng = random.Random(8)
    rows = []
    for i in range(900):
        words = ["".join(rng.choice("abdeiklmnorst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(5, 60))]
        toxic = i % 3 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["", "un", "Ge"]) + rng.choice(["zwurg", "Blofft"]) + rng.choice(["", "s", "ing", "!"])
        rows.append((i, " ".join(words), int(toxic), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_held_out_toxic_texts_are_found(remarks):
    model = toxicity.fit(remarks, remarks.filter("doc_id % 5 <> 0"))
    rows = remarks.filter("doc_id % 5 = 0").select("toxic", model.score("text").alias("p")).collect()
    assert all(0 <= r["p"] <= 1 for r in rows)
    assert np.mean([(r["p"] >= 0.5) == r["toxic"] for r in rows]) >= 0.97


def test_odd_texts_get_a_score(spark, remarks):
    model = toxicity.fit(remarks, remarks)
    table = spark.createDataFrame([(None,), ("",), ("a",), ("fine " * 200_000 + "zwurg",), ("fine " * 200_000,)], "text string")
    none, empty, short, late, long = [r[0] for r in table.select(model.score("text")).collect()]
    assert none == empty < 0.5 and short < 0.5 and late > long


@pytest.mark.parametrize("rows", [[], [(1, "a b", 1)], [(1, None, 0), (1, None, 1), (None, "x", 1), (7, "x", None)]])
def test_labels_that_teach_nothing(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table)
    assert [r[0] for r in spark.range(1).select(model.score(F.lit("a b"))).collect()] == pytest.approx([2 / 3 if len(rows) == 1 else 0.5])


def test_a_gram_is_the_same_in_any_text():
    def buckets(text):
        return set(toxicity.held(text, np.ones(1 << toxicity.BUCKET_BITS, bool)))

    assert buckets("Some  WORDS\nhere") == buckets(" some words here ")
    assert buckets("words") <= buckets("some words here")
    long = "x" * (toxicity._PIECE - 3) + " across the seam"
    assert buckets(" across the seam") <= buckets(long)

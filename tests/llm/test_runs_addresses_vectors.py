"""Repeated words, addresses and whitened vectors, against plain versions. All texts, addresses and vectors are made up."""

import random
from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from lockpulse.llm import periodic_runs, url_filter, whitening


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.append((start, period, end - start + period))
            start = end + 1
    covers = lambda a, b: a[1] < b[1] and b[1] % a[1] == 0 and a[0] <= b[0] and a[0] + a[2] >= b[0] + b[2]
    return sorted(r for r in found if not any(covers(other, r) for other in found))


def plain_collapse(words, runs):
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(pick):
    words = []
    for _ in range(pick.randint(0, 5)):
        block = [pick.choice("a bb é dd".split()[: pick.randint(1, 4)]) for _ in range(pick.randint(1, 30))]
        words += block * pick.randint(1, 7) + block[: pick.randint(0, len(block))]
    return pick.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("tile", [periodic_runs.TILE, 32])
def test_runs_against_every_period(spark, tile):
    pick = random.Random(tile)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "\x1c \x1c\x1c x", *(repetitive(pick) for _ in range(60))]
    rows = [(None if i % 9 == 0 else i % 40, t, "old", i) for i, t in enumerate([*texts, *texts[-5:]])]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string, n long")
    got = {r.n: r for r in periodic_runs.with_runs(df, tile=tile).collect()}
    assert len(got) == len(rows)
    for key, text, _, n in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [(r.start, r.period, r.length) for r in got[n].runs] == runs
        assert (got[n].doc_id, got[n].collapsed) == (key, plain_collapse(words, runs))
    assert periodic_runs.with_runs(df.limit(0), tile=tile).count() == 0


def test_runs_of_a_very_long_text():
    block = np.random.default_rng(1).integers(0, 1 << 60, 70_000)
    words = np.concatenate([block[:500], np.tile(block, 5), block[:9]])
    found = []
    for low, high, start, own in periodic_runs.tiles(words):
        goes_on = [(start > 0, start + len(own) < len(words))]
        found += [(p, a + start, b + start) for _, p, a, b in periodic_runs.solve([own], low, high, goes_on)]
    assert {p for p, _, _ in found} == {70_000}
    reach = 500
    for _, first, last in sorted(found):
        assert first <= reach
        reach = max(reach, last)
    assert (min(f[1] for f in found), reach) == (500, 500 + 4 * 70_000 + 9)


def test_likeliest_split_against_all_splits():
    pick = random.Random(2)
    counts = {"a": 50, "b": 3, "ab": 20, "ba": 9, "aba": 4, "bab": 30, "abba": 8}
    total = sum(counts.values())
    score = lambda words: sum(log(counts[w] / total) if w in counts else log(1 / total) - len(w) * log(10) for w in words)
    for _ in range(60):
        name = "".join(pick.choice("aabbc") for _ in range(pick.randint(1, 9)))
        cuts = [c for k in range(len(name)) for c in combinations(range(1, len(name)), k)]
        splits = [[name[a:b] for a, b in zip((0, *c), (*c, len(name)))] for c in cuts]
        known = [(i, j - i, counts[name[i:j]]) for i in range(len(name)) for j in range(i + 1, len(name) + 1) if name[i:j] in counts]
        got = url_filter.likeliest_split(name, known, total)
        assert "".join(got) == name
        assert score(got) == pytest.approx(max(map(score, splits)))


RULES = {"org/": "allow", "example.org/es/": "block", "bad.net/": "block"}


def test_rules_by_hand(spark):
    cases = {
        None: ("", "", None), "no scheme": ("", "", None), "http://EXAMPLE.org": ("example.org", "", None), "http://É.org/?a#b": ("É.org", "/", "org/"),
        "http://a.example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/"), "http://example.org/es": ("example.org", "/es", "org/"),
        "http://notbad.net/": ("notbad.net", "/", None), "x\nhttps://a://b/c": ("a:", "//b/c", None), "http://" + "a" * 70 + ".bad.net/#": ("a" * 70 + ".bad.net", "/", "bad.net/"),
    }
    pages = spark.createDataFrame([(i // 2, u, "old") for i, u in enumerate(cases)], "page_id long, url string, verdict string")
    texts = spark.createDataFrame([("plain words, plain words",), (None,)], "text string")
    got = {r.url: r for r in url_filter.judge(pages, RULES, texts).collect()}
    assert {u: (r.host, r.path, r.rule) for u, r in got.items()} == cases
    assert all(r.verdict == RULES[r.rule] for r in got.values() if r.rule)
    assert url_filter.judge(pages.limit(0), RULES, texts.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judge(pages, {}, texts.limit(0)).collect()} == {"allow"}


def test_words_of_hosts_decide_where_no_rule_fits(spark):
    pick = random.Random(3)
    good, bad = "river garden music school paper".split(), "casino pills cheap bonus loans".split()
    name = lambda words: "".join(pick.choice(words) for _ in range(3))
    ruled = [f"http://{name(good)}.org/{i}" for i in range(80)] + [f"http://{name(bad)}.bad.net/{i}" for i in range(80)]
    free = {f"http://{name(words)}.example.com/{i}": verdict for words, verdict in ((good, "allow"), (bad, "block")) for i in range(40)}
    pages = spark.createDataFrame([(u,) for u in [*ruled, *free, *list(free)[:5]]], "url string")
    texts = spark.createDataFrame([(" ".join(pick.choices(good + bad, k=40)),) for _ in range(20)], "text string")
    got = url_filter.judge(pages, RULES, texts).where("rule is null").collect()
    assert len(got) == len(free) + 5
    assert np.mean([r.verdict == free[r.url] for r in got]) > 0.95


def vectors(spark, rows, kind="double"):
    return spark.createDataFrame([(i, "old", v) for i, v in enumerate(rows)], f"vec_id long, whitened string, embedding array<{kind}>")


@pytest.mark.parametrize("kind", ["long", "double"])
def test_whitening_against_singular_vectors(spark, kind):
    random_numbers = np.random.default_rng(5)
    rows = random_numbers.normal(size=(700, 9)) @ np.diag(10.0 ** np.arange(9)) @ random_numbers.normal(size=(9, 9))
    rows = np.floor(rows) + 1e9
    rows = np.hstack([rows, 2 * rows[:, :1], np.full((700, 1), 3.0)])  # two columns that add nothing
    odd = [None, [], [None] * 11, [1.0] * 4] if kind == "double" else [None, [], [None] * 11, [1] * 4]
    values = rows.astype(np.int64 if kind == "long" else float).tolist()
    more = [[float("nan")] * 11, [float("inf")] * 11] if kind == "double" else []
    df = vectors(spark, [*odd, *values, *more], kind)
    model = whitening.fit(df)
    white = whitening.whiten(df, model).orderBy("vec_id").collect()
    assert [r.vec_id for r in white] == list(range(4, 704)) and model.count == 700
    centred = rows - rows.mean(0)
    _, spread, directions = np.linalg.svd(centred, full_matrices=False)
    assert len(model.variances) == 9
    want = centred @ directions[:9].T / (spread[:9] / np.sqrt(700))
    assert np.abs(np.abs([r.whitened for r in white]) - np.abs(want)).max() < 1e-5
    assert np.abs(model.explained - spread[:9] ** 2 / (spread**2).sum()).max() < 1e-12
    assert whitening.error(df, model) < 1e-6


def test_whitening_without_any_spread(spark):
    assert whitening.fit(vectors(spark, [None, []])) is None
    assert whitening.whiten(vectors(spark, [None]), None).count() == 0
    same = vectors(spark, [[1.0, 2.0]] * 5)
    model = whitening.fit(same)
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[]] * 5
    assert whitening.error(same, model) == 0
    assert whitening.whiten(same.where(F.lit(False)), model).count() == 0

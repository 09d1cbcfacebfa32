"""Operators that compare documents with each other, against plain versions of themselves. All texts are made up."""

import random
import re

import numpy as np

import corpus_pipeline
from lockpulse.llm import simhash, suffix_dedup
from lockpulse.llm.components import components


def test_components(spark):
    pick = random.Random(4)
    links = [(pick.randint(0, 400), pick.randint(0, 400)) for _ in range(300)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, 5)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert got == {x: find(x) for x in linked}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_against_all_pairs(spark):
    pick = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    base = [[pick.choice(words) for _ in range(300)] for _ in range(8)]
    texts = [None, "", "  ", "One two", "one TWO"]
    for own in base:
        for _ in range(12):
            copy = list(own)
            copy[pick.randrange(300)] = pick.choice(words)
            texts.append(" ".join(copy))
    df = spark.createDataFrame([(100 - i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    marks = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    want = {100 - i: min(100 - j for j in range(len(texts)) if group[j] == group[i]) for i in range(len(texts))}
    got = simhash.near_duplicates(df).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_thresholds_reach_the_distance():
    cost, thresholds = simhash.allocate([[0, 5, 9, 90], [0, 1, 2, 3], [0, 4, 50, 60]], 1)
    assert sum(thresholds) == 1 and cost == min(7, cost)


def plain_removal(rows, width=100):
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - width + 1):
            piece = raw[i : i + width]
            if piece in seen:
                gone[i : i + width] = True
            seen.add(piece)
        runs = len(re.findall(b"\1+", gone.astype(np.uint8).tobytes()))
        out[key] = (bytes(np.frombuffer(raw, np.uint8)[~gone]), len(raw), int(gone.sum()), runs)
    return out


def test_repeated_passages_against_plain_removal(spark):
    pick = random.Random(3)
    passages = ["".join(pick.choice("ab é") for _ in range(n)) for n in (98, 99, 100, 101, 400)] + ["a" * 300, "ab" * 90]
    part = lambda: pick.choice([pick.choice(passages), pick.choice(passages)[pick.randint(0, 40) :], "".join(pick.choice("abc") for _ in range(pick.randint(0, 120)))])
    rows = [(i, "".join(part() for _ in range(pick.randint(0, 6)))) for i in range(150)] + [(900, None), (901, "")]
    got = suffix_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == plain_removal(rows)
    assert suffix_dedup.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_passages_without_unique_keys(spark):
    """Against a plain removal from the same rows, numbered in the order of their keys, nulls first."""
    pick = random.Random(4)
    passages = ["".join(pick.choice("ab é") for _ in range(n)) for n in (100, 130, 400)]
    texts = ["".join(pick.choice([*passages, "x" * pick.randint(0, 50)]) for _ in range(pick.randint(0, 5))) for _ in range(60)]
    rows = [(pick.choice([None, None, -(2**63), 1, 2, 3]), i, t) for i, t in enumerate(texts)]
    got = suffix_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, n long, text string")).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    expected = plain_removal([(place, r[2]) for place, r in enumerate(order)])
    assert {r.n: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == {r[1]: expected[place] for place, r in enumerate(order)}


def test_pipeline_keeps_clean_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
    out = corpus_pipeline.run(spark, folder)
    assert 800 < out.count() < 1000
    assert out.where("n_tokens * 4 <> octet_length(token_ids)").isEmpty()


def test_near_copies_go_by_row_not_by_id(spark):
    words = lambda seed: " ".join(random.Random(seed).choices("river stone cloud apple engine paper violin copper garden winter".split(), k=60))
    rows = [(None, words(1)), (None, words(2)), (7, words(3)), (7, words(4)), (5, words(4)), (8, words(5)), (8, words(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [rows[i] for i in (0, 1, 2, 4, 5)]))


def test_documents_stay_without_known_languages(spark):
    rows = [(1, "Some words", None), (2, "ещё", None), (3, "12 + 3", None), (4, None, None), (None, "more", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert [tuple(r) for r in left] == [rows[i] for i in (0, 1, 4)]

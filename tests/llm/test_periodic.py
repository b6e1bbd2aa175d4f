"""Runs of repeated words against a plain search. All texts are made up."""

import random

import numpy as np
import pytest

from fleetlake.llm.periodic import WaveletTree, find_runs, periodic_runs


def plain_runs(words):
    """Every run, by comparing each word with the one a period later, for all periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_plain_search(seed):
    draw, texts = random.Random(seed), []
    for _ in range(20):
        size = draw.choice([0, 1, 5, 6, 7, 30, 80, 200])
        text = [draw.randrange(draw.choice([1, 2, 3, 10])) for _ in range(size)]
        if size:
            start = draw.randrange(size)
            period = draw.randint(1, (size - start) // 3 + 1)
            for i in range(start, draw.randint(start, size)):
                text[i] = text[start + (i - start) % period]
        texts.append(text)
    offsets = np.cumsum([0, *map(len, texts)])
    found = find_runs(np.array(sum(texts, []), np.int32), offsets)
    assert [tuple(row) for row in found.tolist()] == [
        (number, *run) for number, text in enumerate(texts) for run in plain_runs(text)
    ]


def test_successor_equals_plain_search():
    draw = np.random.default_rng(1)
    values = draw.permutation(200)
    low, high = np.sort(draw.integers(0, 201, (2, 500)), axis=0)
    above = draw.integers(0, 200, 500)
    plain = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, above)]
    assert WaveletTree(values).successor(low, high, above).tolist() == plain


def test_collapsed_texts(spark):
    loop = "so it goes on " * 9
    texts = {
        1: None,
        2: "",
        3: " \t\n",
        4: f"first  {loop}\nthen this",
        5: "ha " * 5,
        6: "ha " * 6,
        7: "a b c d " * 30000,
    }
    rows = [(key, text, 1, "x") for key, text in texts.items()] + [(6, "ha " * 6, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert periodic_runs(docs).count() == len(rows)
    assert [found[i].collapsed for i in (1, 2, 3)] == ["", "", ""]
    assert found[4].collapsed == "first so it goes on then this"
    assert [tuple(r) for r in found[4].runs] == [(1, 36, 4)]
    assert (found[5].runs, found[5].collapsed) == ([], "ha ha ha ha ha")
    assert ([tuple(r) for r in found[6].runs], found[6].collapsed) == ([(0, 6, 1)], "ha")
    assert ([tuple(r) for r in found[7].runs], found[7].collapsed) == ([(0, 120000, 4)], "a b c d")
    assert periodic_runs(docs.limit(0)).collect() == []

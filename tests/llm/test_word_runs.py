"""Runs of repeated words against a plain search of every period. All texts are made up."""

import random

from slicewise.llm.word_runs import collapse_runs, run_digests


def plain_runs(words):
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + length - p))
                          for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search(spark):
    draw = random.Random(3)
    texts = [None, "", " \t\n", "a", "a a a a a", "a\x0ba\fa a\na a", "A a A a A a", "é é é é é é",
             "x " * 5_000, "b " + "c d e " * 700 + "f"]
    for _ in range(400):
        words = draw.choices("abcde"[:draw.randint(1, 5)], k=draw.randint(1, 50))
        start = draw.randrange(len(words))
        loop = words[start:start + draw.randint(1, 9)]
        texts.append(" ".join(words[:start] + loop * draw.randint(1, 7) + words[start:]))
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(3, "z z z z z z", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed)
                 for r in collapse_runs(table).collect())
    want = []
    for doc, text, _ in rows:
        words = (text or "").split()
        runs = [(0, 5_000, 1)] if doc == 8 else [(1, 2_100, 3)] if doc == 9 else plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(want)
    assert collapse_runs(table.limit(0)).count() == 0


def test_the_run_repeated_most_comes_first(spark):
    table = spark.createDataFrame(
        [(1, "a a a a a a b " + "c d " * 4 + "e e e e e e e"), (2, "none"), (3, "f f f f f f g g g g g g")],
        "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in run_digests(collapse_runs(table)).collect()}
    assert got == {1: (3, 15, 7, 1, 7_000), 2: (0, None, None, None, None), 3: (2, 0, 6, 1, 6_000)}

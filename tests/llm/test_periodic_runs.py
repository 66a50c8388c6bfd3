"""Periodic runs against a search over all periods, on short texts that are made up here."""

import random

import numpy as np

from quarry.llm.periodic_runs import find_runs, periodic_runs


def all_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up(rng):
    kind = rng.random()
    if kind < 0.6:
        return [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(60))]
    return ([0, 1, 2, 1] * 10)[:rng.randrange(40)] + [5] + [0, 0, 1] * rng.randrange(9)


def test_all_runs_of_many_texts():
    rng = random.Random(1)
    for _ in range(800):
        texts, least = [made_up(rng) for _ in range(3)], rng.choice([2, 3, 5, 12])
        codes, owner, want = [], [], []
        for k, text in enumerate(texts):
            codes.append(1000 + k)
            want += [(start + len(codes), length, period) for start, period, length in all_runs(text, least)]
            codes += text
            owner += [k] * (len(text) + 1)
        got = find_runs(np.array([*codes, 2000]), np.array([*owner, len(texts)]), least)
        assert [*map(tuple, got.tolist())] == want


def test_texts_without_their_repetitions(spark):
    rng = random.Random(2)
    texts = [None, "", " \t"] + ["\n ".join(f"wörd{x}" for x in made_up(rng)) for _ in range(80)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(4)
    for r in periodic_runs(docs).collect():
        words = (texts[r["row"]["doc_id"]] or "").split()
        runs = all_runs(words, 12)
        assert [*zip(r["starts"], r["periods"], r["lengths"])] == runs and r["n_words"] == len(words)
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)

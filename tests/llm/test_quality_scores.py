"""Quality scores on texts that are made up here: what is bad shows in one measure, or only in two together."""

import random

import numpy as np

from quarry.llm.additive_quality import AdditiveModel, quality_scores


def test_pairs_explain_what_single_measures_cannot():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3))
    truth = ((rows[:, 0] > 0.5) == (rows[:, 1] > 0.5)).astype(int)
    model = AdditiveModel(pairs=1).fit(rows[:3000], truth[:3000])
    assert [*model.pair_tables] == [(0, 1)]
    assert ((model.log_odds(rows[3000:]) > 0) == truth[3000:]).mean() > 0.95


def test_held_out_texts(spark):
    rng = random.Random(2)
    clean = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.choice('lmnop') * rng.randrange(1, 6)}" for _ in range(rng.randrange(20, 90))) + "."
    spoilt = [lambda t: t.replace(" ", " | "), str.upper, lambda t: " ".join(w for w in t.split()[:9] for _ in range(8))]
    texts = [clean() if i % 5 else rng.choice(spoilt)(clean()) for i in range(900)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(600)] + [(3, None), (4, 7)], "doc_id long, quality int")
    out = {r["row"]["doc_id"]: r["predicted"] for r in quality_scores(docs, docs, labels).collect()}
    assert sum(out[i] == (i % 5 > 0) for i in range(600, 900)) >= 290

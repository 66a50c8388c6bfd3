"""The stages of the corpus pipeline, one after the other, on documents that are made up here."""

import os
import random

import corpus_pipeline


def test_all_stages_on_columns_with_clashing_names(spark, tmp_path):
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in ("rt", "st", "nd", "l", "m")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    question, shared = prose(30), "This line stands in two documents."
    texts = [prose(150) for _ in range(60)]
    texts[1] += "\n" + shared
    texts[2] += "\n" + shared
    texts[3] = texts[4]
    texts[5] += " " + question
    for i in range(20, 40):
        texts[i] += " vilescum vilescum vilescum"
    rows = [(i, t, "en", "s", 7, "kept", "kept", i) for i, t in enumerate(texts)] + [(60, None, None, None, None, None, None, None)]
    names = "doc_id long, text string, lang string, source string, size int, spans string, of_doc string, taken int"
    save = lambda frame, name: frame.write.parquet(str(tmp_path / f"{name}.parquet"))
    save(spark.createDataFrame(rows, names), "documents")
    save(spark.createDataFrame([(i, 1, int(20 <= i < 40)) for i in range(60)], "doc_id long, quality int, toxic int"), "labels")
    save(spark.createDataFrame([(1, question)], "item_id long, text string"), "benchmark")
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {3, 4} & out.keys() == {3} and not {5, 60, *range(20, 40)} & out.keys()
    assert {0, 1, 2, 6, *range(7, 20), *range(40, 60)} <= out.keys()
    assert shared in out[1]["text"] and shared not in out[2]["text"]
    assert (out[0]["size"], out[0]["spans"], out[0]["taken"], out[0]["mix_size"]) == (7, "kept", 0, 150)
    assert all(0 < r["mix_taken"] <= 3 * r["mix_size"] for r in out.values())


def test_only_the_result_is_left(spark, tmp_path):
    root = spark.conf.get("spark.checkpoint.dir")
    test_all_stages_on_columns_with_clashing_names(spark, tmp_path)
    tables = [p for p, folders, _ in os.walk(root) if os.path.basename(p).startswith("step-") and "/corpus-" in p]
    assert tables and all(p.endswith("step-00005") for p in tables)

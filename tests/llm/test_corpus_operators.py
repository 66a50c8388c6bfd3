"""Corpus operators against brute force, on small rows that are made up here."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import (additive_quality, decontamination, language_id, license_scan, line_dedup, periodic_runs,
                        quality_rules, repeated_passages, simhash, source_mix, texts, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row string"
BLANK = "[ \t-\r]"


def table(spark, texts, start=1):
    """Documents with two extra columns whose names clash with results, dealt over partitions."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, "kept", "kept") for i, t in enumerate(texts, start)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_rows(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(300)]
    long_text = " ".join(rng.choice(words) for _ in range(20_000))
    texts = [None, "", " \n\t", "x", "É über alles", "a a a a a a", long_text, long_text, "same line here\nsame line here"]
    docs = table(spark, texts)
    repeated = docs.where("doc_id in (1, 4)")
    without_id = docs.where("doc_id = 9").withColumn("doc_id", F.lit(None).cast("long"))
    return docs.unionByName(repeated).unionByName(without_id)


def labelled(docs):
    return docs.select("doc_id", "text", (F.col("doc_id") % 2).cast("int").alias("toxic"), "lang")


MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
OPERATORS = {
    "decontamination": lambda d: decontamination.benchmark_hits(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "simhash": lambda d: simhash.near_duplicates(d),
    "tokens": lambda d: token_counts.token_counts(d, MODEL),
    "quality": lambda d: quality_rules.judge_quality(d, d.select("doc_id", F.lit(1).alias("quality")).distinct()),
    "lines": lambda d: line_dedup.dedup_lines(d),
    "licenses": lambda d: license_scan.license_notices(d),
    "languages": lambda d: language_id.identify_languages(d, labelled(d)),
    "passages": lambda d: repeated_passages.cut_repeated_passages(d),
    "toxicity": lambda d: toxicity.toxicity_scores(d, d, labelled(d)),
    "mix": lambda d: source_mix.mix_sources(d),
    "quality scores": lambda d: additive_quality.quality_scores(d, d, labelled(d).withColumnRenamed("toxic", "quality")),
    "runs": lambda d: periodic_runs.periodic_runs(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = odd_rows(spark)
    out = OPERATORS[name](docs)
    rows = out.collect()
    assert len(rows) == docs.count()
    if "row" in out.columns:
        assert Counter(r["row"]["doc_id"] for r in rows) == Counter(r[0] for r in docs.select("doc_id").collect())
        assert {r["row"]["n_words"] for r in rows} == {"kept"}
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_windows_of_items_in_documents(spark):
    rng = random.Random(1)
    vocabulary = "a b c d e f g".split()
    pick = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, pick(n)) for i, n in enumerate([1, 2, 3, 5, 6, 9, 12, 12])] + [(8, ""), (9, None), (None, "z z")]
    texts = [pick(rng.randrange(0, 60)).replace(" ", "-- ", 3).upper() for _ in range(60)] + ["Z z! Z"]
    frame = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())

    def brute(text):
        have, hit, found = words(text), set(), set()
        for item, t in items:
            w = words(t)
            for k in range(len(w) - min(len(w), 6) + 1 if w else 0):
                window = w[k:k + 6]
                for s in range(len(have) - len(window) + 1):
                    if have[s:s + len(window)] == window:
                        hit.update(range(s, s + len(window)))
                        found.add("" if item is None else str(item))
        return len(have), hit, sorted(found)

    for block_words in (1_000_000, 10):  # one block, and several passes
        got = decontamination.benchmark_hits(table(spark, texts), frame, window=6, block_words=block_words).collect()
        for r in got:
            hit = {p for a, b in zip(r["starts"], r["ends"]) for p in range(a, b)}
            assert (r["n_words"], hit, r["items"]) == brute(texts[r["row"]["doc_id"] - 1])


def test_trie_join_finds_every_link():
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30, 3), dtype=np.uint64)
    codes = np.unique(np.concatenate([centre, (centre[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel()]))
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 4
    for budget in (0, 2, 4):
        i, j = simhash._join_tries(codes, np.array([0]), np.array([len(codes)]), np.arange(len(codes)), budget)
        want = np.argwhere(np.triu(np.bitwise_count(codes[:, None] ^ codes[None]) <= budget, 1))
        assert {*zip(i.tolist(), j.tolist())} == {*map(tuple, want.tolist())}
    src, dst = simhash._spanning_links(codes, np.array([0]), 4)
    label = np.arange(len(codes))
    for _ in range(len(codes)):
        label = np.where(near, label[None], len(codes)).min(axis=1)
    joined = simhash._merge(np.arange(len(codes)), np.searchsorted(codes, src), np.searchsorted(codes, dst))
    assert (joined == label).all() and len(src) == len(codes) - len(set(label.tolist()))


def test_large_groups_are_split_without_losing_links(spark):
    rng = np.random.default_rng(3)
    codes = np.unique(np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 14, (400, 6), dtype=np.uint64), axis=1))
    frame = spark.createDataFrame([(int(c),) for c in codes], "fingerprint long")
    whole, split = (simhash.near_links(frame, part=n).collect() for n in (100_000, 20))
    for links in (whole, split):
        ends = [np.searchsorted(codes, np.array([r[k] for r in links], np.uint64)) for k in (0, 1)]
        assert set(simhash._merge(np.arange(len(codes)), *ends).tolist()) == {0}


def test_simhash_components_and_survivors(spark):
    rng = random.Random(7)
    base = [" ".join(f"w{rng.randrange(5000)}" for _ in range(400)) for _ in range(6)]
    texts = base + [base[0].upper(), base[1].replace(" ", "\n"), base[2] + " end", "", None]
    docs = table(spark, texts)
    group = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert [group[i] for i in (7, 8, 9, 11)] == [1, 2, 3, 10]
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r[0] for r in left.select("doc_id").collect()} == {1, 2, 3, 4, 5, 6, 10}


def test_one_row_is_left_of_each_group_of_copies(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(60)) for w in ("red", "blue"))
    # 1: repeated row; 2 and 3: the id of a copy is used again for another text; null: copies without an id
    rows = [(1, one), (1, one), (2, one), (2, two), (3, two), (3, "third text"), (None, "no id here"), (None, "no id here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = simhash.drop_near_duplicates(docs).collect()
    assert Counter(map(tuple, left)) == Counter([(1, one), (2, two), (3, "third text"), (None, "no id here")])


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    texts = ["", None, " ", "  a", "a ", "a  b   c ", "▁a▁ b", "line\nline \n x", "<s> hi </s>", "né　ﬁ Ａ", "a\x00b"]
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in token_counts.token_counts(table(spark, texts), MODEL, limit=3, remembered=2).collect():
        text = texts[r["row"]["doc_id"] - 1] or ""
        n = len(model.encode(text))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 3)


def test_text_statistics_and_learned_rules(spark):
    rng = random.Random(5)
    clean = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10_000)}" for _ in range(80))
    texts = [clean() if i % 4 else re.sub(" ", "### ", clean()) for i in range(400)] + ["a b c a b c d\n\na b c\na b c\nx"]
    labels = spark.createDataFrame([(i + 1, int(i % 4 > 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    out = {r["row"]["doc_id"]: r for r in quality_rules.judge_quality(table(spark, texts), labels).collect()}
    assert all(out[i + 1]["kept"] == (i % 4 > 0) for i in range(400))
    odd = out[401]
    assert (odd["n_dup_lines"], odd["n_repeat_words"], odd["word_chars"], odd["base_failed"]) == (1, 12, 14, True)


def test_lines_stay_in_the_first_document_only(spark):
    rng = random.Random(6)
    pool = [f"Line number {i}" for i in range(30)] + ["short", "", "\t", "É longue ligne é"]
    texts = ["\n".join(rng.choice([str.upper, str, lambda x: f" {x}\t"])(rng.choice(pool)) for _ in range(12)) for _ in range(40)]
    ascii_lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    key = lambda x: ascii_lower(re.sub(f"^{BLANK}+|{BLANK}+$", "", x))
    first = {}
    for i, t in enumerate(texts):
        for x in t.split("\n"):
            first.setdefault(key(x), i)
    for batches, fanout in ((1, 3), (7, 2)):
        for r in line_dedup.dedup_lines(table(spark, texts), batches=batches, fanout=fanout).collect():
            i = r["row"]["doc_id"] - 1
            want = [x for x in texts[i].split("\n") if len(key(x)) < 10 or first[key(x)] == i]
            assert (r["kept"], r["n_lines"], r["n_dropped"]) == ("\n".join(want), 12, 12 - len(want))


def test_license_templates(spark):
    texts = ["Intro. Released under the terms of the MIT License!", "released under the new MIT license", "cc by cc by",
             "Copyright (c) 2020 Some Author. All rights reserved.", "under the Apache License, Version 2.0"]
    got = {r["row"]["doc_id"]: r for r in license_scan.license_notices(table(spark, texts)).collect()}
    assert [got[i]["labels"] for i in range(1, 6)] == [["mit"], ["mit"], ["cc-by"], ["all-rights-reserved"], ["apache"]]
    assert [got[i]["score"] for i in range(1, 6)] == [1, 0.5, 0.5, 1, 0.5]
    assert (got[1]["starts"], got[1]["ends"], got[1]["first_word"]) == ([1], [9], 7)
    assert (got[3]["n_base"], got[3]["first_word"], got[3]["last_word"]) == (2, 0, 2)


def test_license_notices_with_long_names_or_changed_conditions(spark):
    grant = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby " \
            "granted, provided that the above copyright notice and this permission notice appear in all copies. "
    rest = 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ' \
           "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, " \
           "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR " \
           "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN " \
           "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    texts = ["Copyright (c) 1989, 1993 The Regents of the University of California. All rights reserved.",
             grant + rest, grant + "Military use is forbidden. " + rest]  # the last condition is made up for the test
    got = {r["row"]["doc_id"]: r["labels"] for r in license_scan.license_notices(table(spark, texts)).collect()}
    assert got == {1: ["all-rights-reserved"], 2: ["isc"], 3: []}


def test_languages_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(8)
    parts = {"x": "the ing and tion ea sh".split(), "y": "der ung ich ein sch ge".split()}
    word = lambda lang: "".join(rng.choice(parts[lang]) for _ in range(2))
    insults = ["dunderhead", "nincompoop"]
    rows = []
    for i in range(600):
        lang, toxic = "xy"[i % 2], int(i % 5 == 0)
        text = [word(lang) for _ in range(60)] + [rng.choice(insults) for _ in range(3 * toxic)]
        rng.shuffle(text)
        rows.append((i, " ".join(text), lang, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = docs.where("doc_id < 400"), docs.where("doc_id >= 400")
    found = language_id.identify_languages(test, train).collect()
    assert all(r["lang_pred"] == r["row"]["lang"] for r in found)
    scored = toxicity.toxicity_scores(test, train, train).collect()
    assert sum(r["predicted"] == r["row"]["toxic"] for r in scored) >= 195
    unseen = spark.createDataFrame([(1, " ".join([word("x") for _ in range(40)] + ["dunderheads", "nincompooop"]))], "doc_id long, text string")
    assert toxicity.toxicity_scores(unseen, train, train).first()["predicted"] == 1


def test_copies_count_once_in_a_training_sample(spark):
    docs = table(spark, ["copy"] * 500 + [None, "", "other"])
    labels = docs.select("doc_id", (F.col("doc_id") > 500).cast("int").alias("toxic"))
    rows, sizes = texts.labelled_sample(docs, "toxic", 10, labels)
    assert rows == [(b"", 1), (b"copy", 0), (b"other", 1)] and sizes == {0: 500, 1: 2}
    assert texts.labelled_sample(docs, "lang", 10) == ([(b"", "en"), (b"copy", "en"), (b"other", "en")], {"en": 502})


def test_passages_that_occur_twice(spark):
    rng = random.Random(9)
    blob = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [blob(70), blob(55), blob(48)]
    texts = [blob(rng.randrange(80)) + rng.choice(shared) + blob(rng.randrange(60)) + rng.choice([*shared, ""]) for _ in range(30)]
    texts += ["ab" * 60, "x" * 49, "y" * 51, texts[0], "abc" * 10]
    data = [t.encode() for t in texts]
    starts = [(t[i:i + 50], d, i) for d, t in enumerate(data) for i in range(len(t) - 49)]
    seen = Counter(s for s, _, _ in starts)
    for keep_first in (False, True):
        marks, before = [bytearray(len(t)) for t in data], set()
        for s, d, i in starts:
            if seen[s] > 1 and (not keep_first or s in before):
                marks[d][i:i + 50] = b"\x01" * 50
            before.add(s)
        for r in repeated_passages.cut_repeated_passages(table(spark, texts), 50, keep_first).collect():
            d = r["row"]["doc_id"] - 1
            assert bytes(r["kept"]) == bytes(b for b, m in zip(data[d], marks[d]) if not m)


def test_a_very_common_passage_is_compared_in_pieces(spark):
    rng = random.Random(10)
    blob = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    notice = blob(150)
    docs = table(spark, [blob(rng.randrange(40, 90)) + notice + blob(60) for _ in range(300)])

    def marked(part):
        marks = {}
        for r in repeated_passages.repeated_spans(docs, 50, part).collect():
            marks.setdefault((r["doc_id"], r["later"]), set()).update(range(r["start"], r["end"]))
        return marks

    whole, pieces = marked(1 << 30), marked(1000)
    assert whole == pieces and len({doc for doc, _ in whole}) == 300

    taken = []
    rows = {"key": [7] * 100, "part": pa.array([0] * 100, pa.int32()), "doc_id": range(100),
            "first": pa.array([0] * 100, pa.int32()), "bytes": [notice.encode()] * 100}
    batches = (taken.append(i) or pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in rows.items()}) for i in range(50))
    next(repeated_passages.compare(batches, 50, 60_000))
    assert len(taken) < 6  # not all surroundings of the anchor are held at once


def test_seats_and_mix(spark):
    assert source_mix.sainte_lague([53, 24, 23], 7).tolist() == [3, 2, 2]
    assert source_mix.sainte_lague([1, 1, 1], 2).tolist() == [1, 1, 0]
    assert source_mix.sainte_lague([9, 1], 10, [4, 10]).tolist() == [4, 6]
    assert source_mix.targets([100, 1000], [5, 2]) == [300, 800]
    docs = table(spark, [" ".join(["w"] * (i % 50)) for i in range(2000)])
    first, again = (sorted((r["row"]["doc_id"], r["size"], r["source_size"], r["target"], r["taken"])
                           for r in source_mix.mix_sources(d, block=16, shard_docs=100).collect())
                    for d in (docs, docs.repartition(7)))
    assert first == again
    assert all(0 <= taken <= 3 * size for _, size, _, _, taken in first)
    for source in {r[2:4] for r in first}:
        assert sum(r[4] for r in first if r[2:4] == source) == round(source[1])


def test_small_sources_come_near_their_targets(spark):
    sizes = {"a": [3], "b": [12, 0, 8], "c": [130], "d": [700, 300, 1], None: [2000, 40, 40, 40]}
    rows = [(i, " ".join(["w"] * n), source) for i, (source, n) in enumerate((s, n) for s, all_ in sizes.items() for n in all_)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = source_mix.mix_sources(docs).collect()
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in out)
    for source, own in sizes.items():
        taken = sum(r["taken"] for r in out if r["row"]["source"] == source)
        aim = next(r["target"] for r in out if r["row"]["source"] == source)
        assert abs(taken - aim) <= 1 and aim <= 3 * sum(own)
    same = spark.createDataFrame([(None, "x y z", "a")] * 50 + [(None, "u v", "b")] * 400, "doc_id long, text string, source string")
    for r in source_mix.mix_sources(same).groupBy("row.source", "target").agg(F.sum("taken").alias("taken")).collect():
        assert 0.3 * r["target"] <= r["taken"] <= r["target"] + 1


def test_rare_insults_are_learned():
    """200 made-up insults, each in half a percent of the toxic texts."""
    rng = random.Random(8)
    syllables = "ba do ke lu mi no ra si tu ve xo za pri gol ten fur".split()
    word = lambda n: "".join(rng.choice(syllables) for _ in range(n))
    common, insults = [word(rng.choice([1, 2, 3])) for _ in range(3000)], [word(4) for _ in range(200)]

    def text(toxic):
        return " ".join(rng.sample(common, rng.randrange(40, 200)) + [rng.choice(insults)] * 2 * toxic).encode()

    labels = [i % 2 for i in range(6000)]
    made = [text(x) for x in labels]
    model = toxicity.SubwordClassifier().fit(made[:5000], labels[:5000])
    odds = toxicity.log_odds(made[5000:], model.scores)[0] + model.bias
    assert (odds[1::2] > 0).mean() > 0.9 and (odds[::2] > 0).mean() < 0.05

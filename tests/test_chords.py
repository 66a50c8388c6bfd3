"""The chord model on pure tones that are made up here."""

import numpy as np

from quarry.plans import chords

TONES = {"C": 261.63, "E": 329.63, "A": 440.0}


def write_clips(spark, folder):
    rng, t = np.random.default_rng(3), np.arange(4000) / 16000
    rows = [(100 * k + i, f"{chord}_standard_barre_{i:03d}.wav", f"/clips/{chord}_{i}.wav", chord, None, 16000,
             (np.sin(2 * np.pi * hz * t + i) + 0.05 * rng.normal(size=len(t))).tolist())
            for k, (chord, hz) in enumerate(TONES.items()) for i in range(20)]
    spark.createDataFrame(rows, "clip_id long, file_name string, file_path string, chord string, source_clip_id long, "
                                "sample_rate int, samples array<float>").write.parquet(f"{folder}/clips.parquet")


def test_chords_are_learned_once_and_scored_from_the_saved_model(spark, tmp_path, monkeypatch):
    base, folder = str(tmp_path / "tables"), str(tmp_path / "model")
    write_clips(spark, base)
    held = chords.chord_classifier(spark, base, folder).collect()
    assert held and all(r["predicted_chord"] == r["chord"] for r in held)

    def no_training(*_):
        raise AssertionError("scoring trained a model")

    monkeypatch.setattr(chords, "train", no_training)
    scored = chords.batch_scoring(spark, base, folder).collect()
    assert len(scored) == 60 and all(r["predicted_chord"] == list(TONES)[r["clip_id"] // 100] for r in scored)
    top = chords.top_labels(spark, base, k=2, folder=folder).first()
    assert len(top["top_labels"]) == 2 and top["top_labels"][0].endswith("%") and top["nth_label"] in TONES
    assert chords.segment_chord_changes(spark, base, folder).count() == 60  # one segment a clip

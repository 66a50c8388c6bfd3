import numpy as np

from quarry.operators.spectral import clip_features


def test_pure_tones_land_in_their_pitch_class():
    rate = 16000
    t = np.arange(rate) / rate
    for freq, pitch_class in [(261.63, 0), (440.0, 9), (392.0, 7)]:
        feats = clip_features(np.sin(2 * np.pi * freq * t), rate)
        assert np.array(feats["chroma"]).mean(axis=1).argmax() == pitch_class
        assert abs(np.mean(feats["centroid"]) - freq) < 5


def test_shapes_and_silence():
    feats = clip_features(np.zeros(100), 16000)
    assert np.array(feats["mel_db"]).shape == (64, 1)
    assert np.array(feats["mfcc"]).shape == (20, 1)


def test_largest_region_box():
    from quarry.operators.spectral import largest_region_box

    mask = np.zeros((6, 6), dtype=bool)
    mask[0, 0] = True
    mask[2:5, 1:4] = True
    mask[5, 5] = True
    assert largest_region_box(mask) == (2, 5, 1, 4)


def test_contrast_and_tonnetz():
    rate, rng = 16000, np.random.default_rng(1)
    tone = np.sin(2 * np.pi * 440 * np.arange(rate) / rate)
    pure, noise = (np.array(clip_features(x, rate)["contrast"]) for x in (tone + 1e-4 * rng.normal(size=rate), rng.normal(size=rate)))
    assert pure.shape[0] == 7 and pure.mean(axis=1).argmax() == 2 and pure[2].mean() > noise[2].mean() + 30  # 440 Hz: the band from 400 on
    centre = np.array(clip_features(tone, rate)["tonnetz"]).mean(axis=1)  # the note A, nine steps above C
    want = [f(9 * k * np.pi) * r for k, r in ((7 / 6, 1), (3 / 2, 1), (2 / 3, 0.5)) for f in (np.sin, np.cos)]
    assert np.allclose(centre, want, atol=0.05)


def test_high_tones_do_not_come_back_as_low_ones(spark):
    from quarry.operators.signal import prepare_clips

    t = np.arange(8820) / 44100
    clips = spark.createDataFrame([(f, 44100, np.sin(2 * np.pi * f * t).tolist()) for f in (1000, 12000)],
                                  "clip_id long, sample_rate int, samples array<float>")
    loud = {r["clip_id"]: np.std(r["samples"]) for r in prepare_clips(clips, 16000).collect()}
    assert loud[1000] > 0.65 and loud[12000] < 0.02

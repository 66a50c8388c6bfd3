"""Clip variants on pure tones that are made up here."""

import numpy as np

from quarry.operators.augment import augment_clips, mix_noise, shift_pitch, stretch


def loudest(x, rate):
    middle = x[len(x) // 4:-len(x) // 4]
    return np.abs(np.fft.rfft(middle * np.hanning(len(middle)), 1 << 17)).argmax() * rate / (1 << 17)


def test_pitch_and_tempo_of_a_tone():
    rate = 16000
    tone = np.sin(2 * np.pi * 440 * np.arange(rate) / rate)
    for steps in (-2, 1, 2):
        shifted = shift_pitch(tone, steps)
        assert len(shifted) == len(tone) and abs(loudest(shifted, rate) - 440 * 2 ** (steps / 12)) < 3
    for speed in (0.8, 1.2):
        slower = stretch(tone, speed)
        assert len(slower) == round(rate / speed) and abs(loudest(slower, rate) - 440) < 3
        assert 0.8 < np.abs(slower[len(slower) // 3:len(slower) // 2]).max() < 1.2


def test_variants_agree_between_runs(spark):
    rows = [(i, 16000, np.sin(np.arange(3000) * (i + 1) / 50).tolist()) for i in range(30)] + [(90, 16000, []), (91, 16000, None)]
    clips = spark.createDataFrame(rows, "clip_id long, sample_rate int, samples array<float>")
    first, again = (sorted(map(tuple, augment_clips(c).collect())) for c in (clips, clips.repartition(5)))
    assert first == again and len(first) == 32 and len({r[1].rstrip("+-.0123456789") for r in first}) == 6
    noises = spark.createDataFrame([(1, [1.0, 2.0]), (2, [])], "noise_id long, samples array<float>")
    mixed = {(r["clip_id"], round(r["gain"], 1)): r["samples"] for r in mix_noise(clips.where("clip_id = 0"), noises).collect()}
    assert len(mixed) == 3 and np.allclose(np.array(mixed[0, 0.5][:5]) - rows[0][2][:5], [0.5, 1, 0.5, 1, 0.5])
    assert mix_noise(clips, noises.limit(0)).count() == 0

"""Beat edits, feature images and region search on sounds and matrices that are made up here."""

import numpy as np
import pytest

from quarry.operators.beats import beat_bounds, edit_beats
from quarry.operators.images import draw, feature_images
from quarry.operators.spectral import largest_region_box, mask_features


def plucked(rate, starts, seconds):
    """A tone that starts anew at each time and dies away."""
    x = np.zeros(round(rate * seconds))
    for k, start in enumerate(starts):
        t = np.arange(len(x) - round(rate * start)) / rate
        x[round(rate * start):] += np.sin(2 * np.pi * 330 * (k + 1) * t) * np.exp(-20 * t)
    return x


def test_beats_are_cut_at_their_onsets(spark):
    for rate in (16000, 44100):
        x = plucked(rate, [0.0, 0.4, 0.8, 1.2], 2.4)
        bounds = beat_bounds(x, rate)
        assert len(bounds) == 5
        for found, true in zip(bounds[1:4], (0.4, 0.8, 1.2)):
            assert true * rate - 2300 <= found <= true * rate + 100
        assert bounds[-1] - bounds[-2] == bounds[3] // 3  # the last beat was 1.2 s long
    rows = [(1, rate, x.tolist()), (2, rate, [0.0] * 5000), (3, rate, []), (4, rate, None), (5, rate, [1.0])]
    clips = spark.createDataFrame(rows, "clip_id long, sample_rate int, samples array<float>")
    made = {(r["clip_id"], r["reversed"]): r for r in edit_beats(clips).collect()}
    assert len(made) == 10
    there, back = (np.array(made[1, r]["samples"]) for r in (False, True))
    assert np.allclose(there, x[:bounds[-1]], atol=1e-6)
    assert np.allclose(back[:bounds[-1] - bounds[-2]], x[bounds[-2]:bounds[-1]], atol=1e-6) and np.allclose(np.sort(there), np.sort(back))
    assert [len(made[i, True]["samples"]) for i in (2, 3, 4, 5)] == [5000, 0, 0, 1]


def test_images_of_known_matrices(spark):
    m = np.array([[0.0, 1.0], [2.0, 4.0]])
    assert np.allclose(draw(m, 2), m / 4)
    assert np.allclose(draw(m, 4)[0], [0, 0.0625, 0.1875, 0.25]) and draw(m, 224).shape == (224, 224)
    assert np.allclose(draw(m, 2, mirror=True), m[:, ::-1] / 4) and np.allclose(draw(m, 2, upside_down=True), m[::-1] / 4)
    assert any(np.allclose(draw(m, 2, 90), np.rot90(m, k) / 4) for k in (1, 3))
    assert draw(np.ones((8, 8)) + np.eye(8), 224, 20)[0, 0] == 0 and not draw(np.full((3, 3), 7.0), 5).any()
    rows = [(1, m.tolist()), (2, None), (3, []), (4, [[]])] + [(i, m.tolist()) for i in range(5, 90)]
    matrices = spark.createDataFrame(rows, "clip_id long, m array<array<float>>")
    one, two = ({(r["clip_id"], r["augmented"]): r["image"] for r in feature_images(t, "m").collect()} for t in (matrices, matrices.repartition(3)))
    assert one == two and len(one) == 2 * len(rows) and one[2, False] is one[3, True] is one[4, True] is None
    pixels = np.frombuffer(one[1, False]["data"], np.uint8).reshape(224, 224, 3)
    assert (pixels[:, :, 0] == pixels[:, :, 2]).all() and pixels[0, 0, 0] == 0 and pixels[-1, -1, 0] == 255
    assert len({bytes(one[i, True]["data"]) for i in range(5, 90)}) == 85


def flood_fill_box(mask):
    left, best = {tuple(c) for c in np.argwhere(mask)}, []
    for cell in sorted(left):
        region, edge = [], [cell] if cell in left else []
        left -= {cell}
        while edge:
            y, x = edge.pop()
            region.append((y, x))
            near = {(y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)} & left
            left -= near
            edge += near
        best = max(best, region, key=len)
    return tuple(int(v) for v in (min(y for y, _ in best), max(y for y, _ in best) + 1, min(x for _, x in best), max(x for _, x in best) + 1))


@pytest.mark.parametrize("share", [0.1, 0.4, 0.6, 1.0])
def test_largest_region_as_by_flood_fill(share):
    rng = np.random.default_rng(5)
    for shape in [(1, 1), (1, 9), (7, 1), (12, 15), (30, 30)]:
        mask = rng.random(shape) < share
        assert largest_region_box(mask) == (flood_fill_box(mask) if mask.any() else None)


def test_masks_are_bands_and_spans(spark):
    rows = [(i, [[float(r * 50 + c + 1) for c in range(50)] for r in range(20)]) for i in range(40)]
    table = spark.createDataFrame(rows, "clip_id long, m array<array<double>>").selectExpr("*", "0D as _fill")
    from pyspark.sql import functions as F

    for i, masked in table.select("clip_id", mask_features(F.col("m"), F.col("clip_id"), 1)).collect():
        masked, whole = np.array(masked), np.array(rows[i][1])
        gone = masked == 0
        bands, spans = gone.all(axis=1), gone.all(axis=0)
        assert (masked[~gone] == whole[~gone]).all() and (gone == (bands[:, None] | spans[None, :])).all()
        assert bands.sum() <= 15 and spans.sum() <= 35
        assert all(np.abs(np.diff(np.pad(side.astype(int), 1))).sum() <= 2 for side in (bands, spans))

"""Feature matrices as square three-channel images in the layout of Spark's image source."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

IMAGE = "struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>"
EIGHT_BIT_THREE_CHANNELS = 16  # the type number that Spark's image source uses
ROWS_PER_BATCH = 64  # an image is some 150 kB


def draw(matrix: np.ndarray, size: int, degrees: float = 0.0, mirror: bool = False, upside_down: bool = False) -> np.ndarray:
    """``matrix`` scaled to 0..1 and resized to ``size`` × ``size``, after mirroring and turning it about its centre.

    Values between cells are interpolated.  What a turn brings in from outside is 0, and so is a constant matrix.
    """
    low, high = matrix.min(), matrix.max()
    m = (matrix - low) / (high - low) if high > low else np.zeros(matrix.shape)
    m = m[::-1 if upside_down else 1, ::-1 if mirror else 1]
    at = (np.arange(size) + 0.5) / size - 0.5
    turn = np.deg2rad(degrees)
    y = at[:, None] * np.cos(turn) + at[None, :] * np.sin(turn)
    x = at[None, :] * np.cos(turn) - at[:, None] * np.sin(turn)
    rows, cols = ((part + 0.5) * n - 0.5 for part, n in zip((y, x), m.shape))
    rows, cols = np.clip(rows, 0, m.shape[0] - 1), np.clip(cols, 0, m.shape[1] - 1)
    top, left = rows.astype(int), cols.astype(int)
    below, right = np.minimum(top + 1, m.shape[0] - 1), np.minimum(left + 1, m.shape[1] - 1)
    v, h = rows - top, cols - left
    image = (1 - v) * ((1 - h) * m[top, left] + h * m[top, right]) + v * ((1 - h) * m[below, left] + h * m[below, right])
    return np.where((np.abs(y) <= 0.5) & (np.abs(x) <= 0.5), image, 0.0)


def vary(matrix: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """An image mirrored and upside down half of the time each, turned by up to 20 degrees, with 10% more or less light and contrast."""
    image = draw(matrix, size, rng.uniform(-20, 20), rng.random() < 0.5, rng.random() < 0.5)
    image = np.clip(image * rng.uniform(0.9, 1.1), 0, 1)
    return np.clip(image.mean() + (image - image.mean()) * rng.uniform(0.9, 1.1), 0, 1)


def feature_images(features: DataFrame, matrix: str, size: int = 224, seed: int = 42) -> DataFrame:
    """(clip_id, augmented, image): the plain image of each clip's ``matrix`` column and one seeded variant.

    Images are null where the matrix is null or empty.
    """
    def picture(image, origin):
        data = np.repeat(np.round(image * 255).astype(np.uint8)[:, :, None], 3, axis=2).tobytes()
        return {"origin": origin, "height": size, "width": size, "nChannels": 3, "mode": EIGHT_BIT_THREE_CHANNELS, "data": data}

    image_type = pa.struct([("origin", pa.string()), ("height", pa.int32()), ("width", pa.int32()),
                            ("nChannels", pa.int32()), ("mode", pa.int32()), ("data", pa.binary())])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                ids, images = part.column(0).to_pylist(), []
                for clip_id, rows in zip(ids, part.column(1).to_pylist()):
                    if not rows or not rows[0]:
                        images += [None, None]
                        continue
                    m = np.nan_to_num(np.array(rows, float))
                    rng = np.random.default_rng([seed, zlib.crc32(str(clip_id).encode())])
                    images += [picture(draw(m, size), str(clip_id)), picture(vary(m, size, rng), str(clip_id))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i in ids for _ in range(2)], pa.int64()), pa.array([False, True] * len(ids), pa.bool_()),
                     pa.array(images, image_type)], names=["clip_id", "augmented", "image"])

    return features.select("clip_id", matrix).mapInArrow(run, f"clip_id long, augmented boolean, image {IMAGE}")

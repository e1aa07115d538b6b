"""Pixel arrays of images are made on reading, not stored."""

from pathlib import Path

import numpy as np
import pyarrow as pa

from lineqa.functions import png
from lineqa.operators import images as im
from lineqa.plans import images
from lineqa.session import checkpoint_dir


def test_pixels_are_not_stored(spark, sf0001, scratch):
    shared = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(shared.glob("*"))
    pixels = images.image_preprocess(spark, sf0001, size=8, out_dir=scratch)
    files = spark.read.parquet(f"{sf0001}/image_files.parquet").count()
    assert pixels.where("size(pixels) = 192").count() + spark.read.parquet(f"{scratch}/image_errors").count() == files
    assert set(shared.glob("*")) == before


def test_heat_maps_are_made_for_few_images_at_a_time():
    """The images are made up for the test: dark squares."""
    data = png.encode_png(np.zeros((4, 4, 3), np.uint8))
    files = pa.RecordBatch.from_pydict({"path": [str(i) for i in range(100)], "content": [data] * 99 + [None]})
    made = list(im._heatmap_batches([files]))
    assert max(b.num_rows for b in made) <= im.PIXEL_BATCH
    assert [v for b in made for v in b.column("dark").to_pylist()] == [1.0] * 99 + [None]

"""Image jobs over a stored-file table (path, modification_time, length, content).

Pixels are decoded once per file inside Arrow-batched pandas UDFs; the
results are small columns (size, format, dark share, pooled grid) or
pixel arrays, and everything after decoding (labels, scores, routing,
splits) is built-in Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from lineqa.functions import png
from lineqa.functions.expr import sha_prefix
from lineqa.sources.files import file_name

# A pixel is dark when its mean over colour channels (or its grey value) is below this level.
DARK_LEVEL = 80
# Side of the pooled grid used as image features.
GRID = 4

INFO_TYPE = StructType([
    StructField("width", IntegerType()), StructField("height", IntegerType()),
    StructField("format", StringType()), StructField("readable", BooleanType()),
    StructField("dark", DoubleType()), StructField("mean", DoubleType()), StructField("std", DoubleType()),
    StructField("grid", ArrayType(DoubleType())),
])


def _info(data) -> dict:
    raw = bytes(data) if data is not None else None
    pixels = png.decode_png(raw)
    if pixels is None:
        return {"width": None, "height": None, "format": None, "readable": False,
                "dark": None, "mean": None, "std": None, "grid": None}
    lum = png.luminance_mean(pixels)
    h, w = lum.shape
    ys = np.minimum((np.arange(h) * GRID) // h, GRID - 1)
    xs = np.minimum((np.arange(w) * GRID) // w, GRID - 1)
    cell = ys[:, None] * GRID + xs[None, :]
    sums = np.bincount(cell.ravel(), weights=lum.ravel(), minlength=GRID * GRID)
    counts = np.bincount(cell.ravel(), minlength=GRID * GRID)
    grid = (sums / np.maximum(counts, 1) / 255.0).tolist()
    return {"width": int(w), "height": int(h), "format": png.sniff_format(raw), "readable": True,
            "dark": float((lum < DARK_LEVEL).mean()), "mean": float(lum.mean() / 255.0),
            "std": float(lum.std() / 255.0), "grid": grid}


@F.pandas_udf(INFO_TYPE)
def image_info(content: pd.Series) -> pd.DataFrame:
    """Decode each file once: size, format from magic bytes, readability,
    dark-pixel share, mean/deviation of brightness and a pooled grid."""
    return pd.DataFrame([_info(b) for b in content], columns=[f.name for f in INFO_TYPE.fields])


# Spark may repeat a deterministic function in a filter and in the result; this one decodes an image.
image_info = image_info.asNondeterministic()


def with_info(files: DataFrame) -> DataFrame:
    return files.withColumn("_info", image_info(F.col("content")))


def metadata(files: DataFrame) -> DataFrame:
    """Width, height and format of every stored file, decided from its bytes."""
    df = with_info(files)
    return df.select("path", F.col("_info.width").alias("width"), F.col("_info.height").alias("height"),
                     F.col("_info.format").alias("format"), F.col("_info.readable").alias("readable"))


def stand_in_p_ok(dark: Column) -> Column:
    """Fixed stand-in scorer: p_ok = 1 - min(1, 20 x dark share)."""
    return F.lit(1.0) - F.least(F.lit(1.0), F.lit(20.0) * dark)


def score(files: DataFrame) -> DataFrame:
    """Decodable files with p_ok, the label (ok when p_ok >= 0.5, decided before
    rounding) and the defect probability."""
    df = with_info(files).where(F.col("_info.readable"))
    p_ok = stand_in_p_ok(F.col("_info.dark"))
    return (df.withColumn("p_ok", p_ok)
              .withColumn("prediction", F.when(F.col("p_ok") >= 0.5, "ok").otherwise("defect"))
              .withColumn("defect_probability", F.lit(1.0) - F.col("p_ok"))
              .withColumn("probability", F.round("p_ok", 4)))


def prediction_log(files: DataFrame) -> DataFrame:
    """One log record per scored file."""
    scored = score(files)
    name = file_name(F.col("path"))
    saved = F.concat_ws("_", F.col("prediction"), sha_prefix("path", 6), name)
    return scored.select(F.col("modification_time").alias("ts"), name.alias("filename"), saved.alias("saved_filename"),
                         "prediction", "probability")


def errors(unreadable: DataFrame) -> DataFrame:
    """Error-table rows of files that do not decode, with the reason."""
    reason = F.when(F.col("length") == 0, "empty").otherwise("undecodable")
    return unreadable.select(F.col("path").alias("image_path"), reason.alias("error"), "length", "modification_time")


# ---- pixel arrays ---------------------------------------------------------

# Images per Arrow batch of pixel arrays; 32 images of 300 x 300 take 35 MB.
PIXEL_BATCH = 32


def _preprocess_batches(size: int):
    def run(batches):
        import pyarrow as pa
        for whole in batches:
            for start in range(0, whole.num_rows, PIXEL_BATCH):
                batch = whole.slice(start, PIXEL_BATCH)
                hs, ws, arrays = [], [], []
                for data in batch.column("content").to_pylist():
                    pixels = png.decode_png(data)
                    known = pixels is not None
                    hs.append(pixels.shape[0] if known else None)
                    ws.append(pixels.shape[1] if known else None)
                    arrays.append((png.resize_bilinear(png.to_rgb(pixels), size) / 255.0).astype(np.float32).ravel()
                                  if known else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("path"), batch.column("length"), batch.column("modification_time"),
                     pa.array(hs, pa.int32()), pa.array(ws, pa.int32()), pa.array(arrays, pa.list_(pa.float32()))],
                    names=["path", "length", "modification_time", "height", "width", "pixels"])
    return run


def preprocess(files: DataFrame, size: int = 300) -> DataFrame:
    """Images as RGB, resized to size x size (bilinear), scaled to [0, 1]; files
    that do not decode have NULL pixels."""
    schema = ("path string, length bigint, modification_time timestamp_ntz, height int, width int, "
              "pixels array<float>")
    files = files.select("path", "length", F.col("modification_time").cast("timestamp_ntz"), "content")
    return files.mapInArrow(_preprocess_batches(size), schema)


# ---- explanations ---------------------------------------------------------

# Colours of the JET map at its five anchor points (0, 1/4, 1/2, 3/4, 1), RGB.
JET_ANCHORS = [(0, 0, 128), (0, 0, 255), (0, 255, 255), (255, 255, 0), (255, 0, 0)]


def _jet(h: np.ndarray) -> np.ndarray:
    anchors = np.array(JET_ANCHORS, dtype=np.float64)
    pos = np.clip(h, 0, 1) * (len(anchors) - 1)
    lo = np.floor(pos).astype(int)
    hi = np.minimum(lo + 1, len(anchors) - 1)
    frac = (pos - lo)[..., None]
    return anchors[lo] * (1 - frac) + anchors[hi] * frac


def darkness_cam(pixels: np.ndarray) -> np.ndarray:
    """Grad-CAM of the stand-in scorer. Its single activation map is the
    darkness of each pixel (1 where dark); the score's gradient with respect to
    it is a constant 20 / n_pixels. Weight = mean gradient, map = ReLU(weight x
    activation), divided by its maximum when positive (an all-zero map stays zero)."""
    lum = png.luminance_mean(pixels)
    activation = (lum < DARK_LEVEL).astype(np.float64)
    weight = 20.0 / activation.size
    cam = np.maximum(weight * activation, 0)
    top = cam.max()
    return cam / top if top > 0 else cam


def overlay(pixels: np.ndarray, cam: np.ndarray, alpha: float = 0.6) -> np.ndarray:
    """Blend alpha x image + (1 - alpha) x JET(map), the map scaled to a byte first."""
    rgb = png.to_rgb(pixels).astype(np.float64)
    heat = np.floor(255 * cam).astype(np.uint8) / 255.0
    blended = alpha * rgb + (1 - alpha) * _jet(heat)
    return np.clip(np.rint(blended), 0, 255).astype(np.uint8)


HEAT_SCHEMA = "path string, content binary, height int, width int, heatmap array<float>, overlay binary, dark double"


def _heatmap(data):
    pixels = png.decode_png(data)
    if pixels is None:
        return None, None, None, None, None
    cam = darkness_cam(pixels)
    return (pixels.shape[0], pixels.shape[1], cam.astype(np.float32).ravel(), png.encode_png(overlay(pixels, cam)),
            float((png.luminance_mean(pixels) < DARK_LEVEL).mean()))


def _heatmap_batches(batches):
    import pyarrow as pa
    types = pa.int32(), pa.int32(), pa.list_(pa.float32()), pa.binary(), pa.float64()
    for whole in batches:
        for start in range(0, whole.num_rows, PIXEL_BATCH):
            batch = whole.slice(start, PIXEL_BATCH)
            made = zip(*[_heatmap(data.as_py()) for data in batch.column("content")])
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(v, t) for v, t in zip(made, types)]],
                                             names=["path", "content", "height", "width", "heatmap", "overlay", "dark"])


def with_heatmap(files: DataFrame) -> DataFrame:
    """Decodable files with their heat map, overlay and dark share; a task holds few images at a time."""
    return files.select("path", "content").mapInArrow(_heatmap_batches, HEAT_SCHEMA).where(F.col("dark").isNotNull())


def heatmaps(files: DataFrame) -> DataFrame:
    """Per decodable image: the activation heat map (row-major) and the PNG overlay."""
    return with_heatmap(files).select("path", "height", "width", "heatmap", "overlay")


def route(files: DataFrame) -> DataFrame:
    """Originals and overlays of decodable files, filed under
    routed/<prediction>/<kind>/<file name>. Score and overlay come from one decode."""
    prediction = F.when(stand_in_p_ok(F.col("dark")) >= 0.5, "ok").otherwise("defect")
    kinds = F.array(F.struct(F.lit("original").alias("kind"), F.col("content").alias("content")),
                    F.struct(F.lit("gradcam").alias("kind"), F.col("overlay").alias("content")))
    long = with_heatmap(files).select("path", prediction.alias("prediction"), F.inline(kinds))
    target = F.concat_ws("/", F.lit("routed"), F.col("prediction"), F.col("kind"), file_name(F.col("path")))
    return long.select("path", "prediction", "kind", target.alias("target_path"), "content")


def _dark_cells(data, size: int):
    pixels = png.decode_png(bytes(data) if data is not None else None)
    if pixels is None:
        return None
    dark = png.luminance_mean(pixels) < DARK_LEVEL
    h, w = dark.shape
    cell = ((np.arange(h) * size) // h)[:, None] * size + ((np.arange(w) * size) // w)[None, :]
    return np.bincount(cell[dark], minlength=size * size) / dark.size


def dark_cells(files: DataFrame, size: int = 16) -> DataFrame:
    """Per decodable image, how much each cell of a size x size grid adds to its dark share."""
    cells = F.pandas_udf(lambda content: content.map(lambda data: _dark_cells(data, size)), ArrayType(DoubleType()))
    found = files.select("path", cells.asNondeterministic()("content").alias("cells"))
    return found.where(F.col("cells").isNotNull())


def score_attributions(images: DataFrame, background: DataFrame, size: int = 16) -> DataFrame:
    """Contribution of each grid cell to an image's defect probability.

    The probability is min(1, 20 x dark share), so each cell's difference from
    the mean background image counts in proportion, scaled such that ``total``,
    the sum, is the image's probability less that of the mean background. The
    mean is one array of size x size numbers, attached to every image as literals.
    """
    means = background.select(F.posexplode("cells").alias("i", "v")).groupBy("i").agg(F.avg("v").alias("m")).collect()
    mean = {r["i"]: float(r["m"]) for r in means}
    base = [mean.get(i, 0.0) for i in range(size * size)]
    dark = F.aggregate("cells", F.lit(0.0), lambda total, x: total + x)
    gap = dark - F.lit(sum(base))
    total = stand_in_p_ok(F.lit(sum(base))) - stand_in_p_ok(dark)
    scale = F.when(F.abs(gap) > 1e-12, total / gap).otherwise(F.lit(0.0))
    # Bound to a name of its own, the scale is worked out once per image and not again for every cell.
    share = F.transform(F.array(scale), lambda per_cell: F.zip_with(
        "cells", F.array(*[F.lit(b) for b in base]), lambda x, b: per_cell * (x - b)))[0]
    return images.select("path", share.alias("attribution"), total.alias("total"))

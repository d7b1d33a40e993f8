"""Image decoding, gray conversion and nearest-neighbour resizing as distributed jobs.

Spark's image source decodes files, so files that arrive as rows (``file_path, content``) are
first written into a shared folder, one file for each picture.  The source reads PNG of any
palette or interlacing, JPEG, GIF and BMP.  Only small results (shape, gray thumbnails, pixel
vectors) leave the tasks that hold the pixels.

Gray value of a color pixel: ``(77 R + 150 G + 29 B + 128) // 256`` (alpha ignored); gray
pixels pass through.  Resizing to ``n x n`` takes source row ``floor((i + 0.5) H / n)``
and column ``floor((j + 0.5) W / n)``, ignoring the aspect ratio.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

# Executors need no installed copy of this package to run its functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PNG = bytes.fromhex("89504E470D0A1A0A")
PNG_END = bytes.fromhex("0000000049454E44AE426082")
VECTOR_ROWS = 256  # pixel vectors that a task makes at a time
JPEG, JPEG_END = bytes.fromhex("FFD8FF"), bytes.fromhex("FFD9")


def complete_image(content: Column) -> Column:
    """Whether the bytes begin as an image file and are not cut off.

    Many decoders show the upper part of a cut-off JPEG file, so its end marker is asked for.
    PNG files of 16-bit gray do not count: the image source keeps their low bytes only.
    """
    depth_and_kind = F.hex(F.substring(content, 25, 2))
    png = F.contains(content, F.lit(PNG_END)) & ~depth_and_kind.isin("1000", "1004")
    return F.coalesce(
        F.when(F.startswith(content, F.lit(PNG)), png)
        .when(F.startswith(content, F.lit(JPEG)), F.endswith(content, F.lit(JPEG_END)))
        .otherwise(F.startswith(content, F.lit(b"GIF8")) | F.startswith(content, F.lit(b"BM"))),
        F.lit(False),
    )


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """``picture, height, width, n_channels, data`` of the pictures that :func:`write_pictures` stored."""
    images = spark.read.format("image").option("dropInvalid", True).load(folder)
    picture = F.col("picture") if "picture" in images.columns else F.lit(None).cast("string")  # an empty folder
    return images.select(picture.alias("picture"), "image.height", "image.width", F.col("image.nChannels").alias("n_channels"), "image.data")


def write_pictures(pictures: DataFrame, folder: str) -> None:
    """Write ``picture, content`` rows as files ``<folder>/picture=<name>/...``.

    The text writer puts bytes out as they are; the line end it adds stands after the image.
    """
    rows = pictures.select("picture", F.col("content").cast("string").alias("value"))
    rows.write.mode("errorifexists").partitionBy("picture").text(folder)


def to_gray(pixels: np.ndarray) -> np.ndarray:
    """8-bit gray of ``H x W x C`` pixels in the order blue, green, red; gray channels unchanged."""
    if pixels.shape[2] <= 2:
        return pixels[:, :, 0]
    p = pixels.astype(np.int32)
    return ((77 * p[:, :, 2] + 150 * p[:, :, 1] + 29 * p[:, :, 0] + 128) >> 8).astype(np.uint8)


def resize_nearest(gray: np.ndarray, size: int) -> np.ndarray:
    """``size x size`` nearest-neighbour resample, ignoring the aspect ratio."""
    h, w = gray.shape
    rows = ((2 * np.arange(size) + 1) * h) // (2 * size)
    cols = ((2 * np.arange(size) + 1) * w) // (2 * size)
    return gray[np.ix_(rows, cols)]


def gray_square(size: int) -> Column:
    """The ``size``-square gray bytes of rows of :func:`read_images`."""

    @F.pandas_udf("binary")
    def convert(height: pd.Series, width: pd.Series, channels: pd.Series, data: pd.Series) -> pd.Series:
        pixels = (np.frombuffer(x, np.uint8).reshape(h, w, c) for h, w, c, x in zip(height, width, channels, data))
        return pd.Series([resize_nearest(to_gray(p), size).tobytes() for p in pixels], dtype=object)

    return convert("height", "width", "n_channels", "data")


def pixel_vectors(pictures: DataFrame) -> DataFrame:
    """``pictures`` with their ``gray`` bytes as an array of doubles, ``features``, in the last column."""
    kept = pictures.drop("gray")
    schema = StructType([*kept.schema.fields, StructField("features", ArrayType(DoubleType()))])
    return pictures.select(*kept.columns, "gray").mapInPandas(gray_to_vectors, schema)


def gray_to_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors take eight times the room of the bytes, so only ``VECTOR_ROWS`` are made at a time."""
    for batch in batches:
        for start in range(0, len(batch), VECTOR_ROWS):
            some = batch.iloc[start : start + VECTOR_ROWS]
            yield some.drop(columns="gray").assign(features=[np.frombuffer(x, np.uint8).astype(np.float64) for x in some["gray"]])


def decode_images(files: DataFrame, folder: str, size: int | None = None) -> DataFrame:
    """Decode every ``file_path, content`` row; ``folder`` is a new shared folder for the pictures.

    Returns ``file_path, height, width, channels`` and, with a ``size``, ``gray``: the
    ``size``-square gray bytes, row by row.  Files that are cut off or no image keep their
    row with nulls.  Channels: 1 gray, 2 gray with alpha, 3 color, 4 color with alpha.
    """
    # Paths may be longer than a folder name; the leading letter keeps the digest a string.
    named = files.withColumn("picture", F.concat(F.lit("p"), F.sha2("file_path", 256)))
    write_pictures(named.where(complete_image(F.col("content"))), folder)
    shapes = read_images(files.sparkSession, folder).select(
        "picture", "height", "width", "n_channels", *([gray_square(size).alias("gray")] if size else [])
    )
    # The decoder tells gray with alpha and gray of few bits apart from other pictures only in part.
    kind = F.when(F.startswith("content", F.lit(PNG)), F.hex(F.substring("content", 26, 1)))
    channels = F.when(F.col("height").isNotNull(), F.when(F.col("kind") == "00", 1).when(F.col("kind") == "04", 2).otherwise(F.col("n_channels")))
    return (
        named.select("file_path", "picture", kind.alias("kind"))
        .join(shapes, "picture", "left")
        .select("file_path", "height", "width", channels.alias("channels"), *(["gray"] if size else []))
    )


def decodable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("height").isNotNull())


def undecodable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("height").isNull())

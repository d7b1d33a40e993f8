"""Face-image jobs: file listing, decoding, pixel vectors, thumbnails, PCA and SVD.

Every job takes ``(spark, source)`` where ``source`` is the folder holding ``face_files``
(one row per file found under the image folders, with its bytes).  Decoding is the costly
step, so the pixel-vector table is written once per job and everything downstream reads
the stored vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.vectors import dot, sq_distance
from vellum.operators import decompose as dec
from vellum.operators import features as feat
from vellum.operators import images as img
from vellum.operators.recommend import top_k_by_dot
from vellum.session import job_dir, read_table, write_table

VECTOR_SIZE = 50
THUMB_SIZE = 100
N_COMPONENTS = 10


def _files(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "face_files")


def _person(path: str) -> Column:
    """The folder that holds the file."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def scan_face_files(spark: SparkSession, source: str) -> DataFrame:
    """Every file with its person folder, file name and size; nothing is decoded."""
    parts = F.split(F.col("file_path"), "/")
    return _files(spark, source).select(
        "file_path",
        _person("file_path").alias("person"),
        F.element_at(parts, -1).alias("file_name"),
        "size_bytes",
        F.element_at(parts, -1).endswith(".png").alias("is_png"),
    )


def _decoded(files: DataFrame, out: str, size: int | None = None) -> DataFrame:
    """Decode files once into ``<out>/decoded``, list the others in ``<out>/rejected``, return the pictures."""
    decoded = write_table(img.decode_images(files, f"{out}/image_files", size), f"{out}/decoded")
    rejected = img.undecodable(decoded).join(files.select("file_path", "size_bytes"), "file_path")
    write_table(rejected.select("file_path", "size_bytes"), f"{out}/rejected")
    return img.decodable(decoded)


def decode_face_images(spark: SparkSession, source: str) -> DataFrame:
    """Shapes of every decodable image; writes the rejected files (``file_path, size_bytes``)."""
    return _decoded(_files(spark, source), job_dir(spark, "decode_face_images", source))


def _pixel_vectors(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Decode once, write ``file_path, features`` of decodable images and the rejected list under ``out``."""
    pictures = _decoded(_files(spark, source), out, VECTOR_SIZE)
    return write_table(img.pixel_vectors(pictures.select("file_path", "gray")), f"{out}/pixel_vectors")


def face_pixel_vectors(spark: SparkSession, source: str) -> DataFrame:
    """50x50 gray vectors (2,500 doubles, row-major) of every decodable image, written as a table."""
    return _pixel_vectors(spark, source, job_dir(spark, "face_pixel_vectors", source))


def write_face_thumbnails(spark: SparkSession, source: str) -> DataFrame:
    """100x100 gray thumbnails of every decodable image, written as a table."""
    out = job_dir(spark, "write_face_thumbnails", source)
    thumbs = _decoded(_files(spark, source), out, THUMB_SIZE).select(
        "file_path", F.lit(THUMB_SIZE).alias("height"), F.lit(THUMB_SIZE).alias("width"), F.col("gray").alias("pixels")
    )
    return write_table(thumbs, f"{out}/thumbnails")


def center_face_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Pixel vectors minus the per-pixel mean over all images."""
    return feat.center(face_pixel_vectors(spark, source))


def face_pca(spark: SparkSession, source: str) -> DataFrame:
    centered = center_face_vectors(spark, source)
    return dec.principal_components(centered, N_COMPONENTS).table(spark)


def face_projection(spark: SparkSession, source: str) -> DataFrame:
    centered = center_face_vectors(spark, source)
    comps = dec.principal_components(centered, N_COMPONENTS)
    return dec.project(centered, comps, "file_path")


def face_svd(spark: SparkSession, source: str) -> DataFrame:
    """Rank-10 SVD of the centered face matrix; writes the left vectors keyed by file_path."""
    centered = center_face_vectors(spark, source)
    comps = dec.principal_components(centered, N_COMPONENTS)
    write_table(dec.left_vectors(centered, comps, "file_path"), f"{job_dir(spark, 'face_svd', source)}/left_vectors")
    return comps.svd_table(spark)


def reduce_face_images(spark: SparkSession, source: str) -> DataFrame:
    """Whole image job: vectors, centering, components, projections and SVD, with their shapes.

    Writes the pixel vectors, rejected files, components, projections, singular values with
    right vectors, and left vectors; returns one row describing what was written.
    """
    out = job_dir(spark, "reduce_face_images", source)
    vectors = _pixel_vectors(spark, source, out)
    centered = write_table(feat.center(vectors), f"{out}/centered")
    comps = dec.principal_components(centered, N_COMPONENTS)
    write_table(comps.table(spark), f"{out}/components")
    projections = write_table(dec.project(centered, comps, "file_path"), f"{out}/projections")
    write_table(comps.svd_table(spark), f"{out}/singular_values")
    left = write_table(dec.left_vectors(centered, comps, "file_path"), f"{out}/left_vectors")
    n_files = _files(spark, source).count()
    n_images = vectors.count()
    row = (n_files, n_images, n_files - n_images, VECTOR_SIZE * VECTOR_SIZE, comps.k, projections.count(), left.count())
    return spark.createDataFrame(
        [row],
        "n_files bigint, n_images bigint, n_rejected bigint, n_cols int, n_components int, projection_rows bigint, u_rows bigint",
    )


def match_faces(spark: SparkSession, source: str) -> DataFrame:
    """For every picture the nearest different picture by principal components, and whether it shows the same person.

    Files with equal content share one row in the search, so a picture never matches its
    copy.  Without another picture the match is null.
    """
    out = job_dir(spark, "match_faces", source)
    centered = write_table(feat.center(_pixel_vectors(spark, source, out)), f"{out}/centered")
    positions = dec.project(centered, dec.principal_components(centered, N_COMPONENTS), "file_path")
    digests = _files(spark, source).select("file_path", F.sha2("content", 256).alias("digest"))
    files = write_table(positions.join(digests, "file_path"), f"{out}/positions")
    pictures = files.groupBy("digest").agg(F.min("file_path").alias("path"), F.min_by("projection", "file_path").alias("at"))
    pictures = write_table(pictures.withColumn("id", F.monotonically_increasing_id()), f"{out}/pictures")

    points = pictures.select("id", F.col("at").alias("features"))
    nearest = nearest_by_distance(points, points, exclude_self=True)
    other = pictures.select(F.col("id").alias("match_id"), F.col("path").alias("match_path"), F.col("at").alias("match_at"))
    matched = pictures.join(nearest, "id").join(other, "match_id").select(
        "digest", "match_path", F.sqrt(sq_distance(F.col("at"), F.col("match_at"))).alias("distance")
    )
    person, match_person = _person("file_path"), _person("match_path")
    result = files.join(matched, "digest", "left").select(
        "file_path", person.alias("person"), "match_path", match_person.alias("match_person"), "distance",
        F.when(F.col("match_path").isNotNull(), person.eqNullSafe(match_person)).alias("same_person"),
    )
    return write_table(result, f"{out}/matches")


def name_people_in_photos(spark: SparkSession, source: str) -> DataFrame:
    """Which known person each new photo shows, whatever image format the photo has.

    A person's position is the mean of the component values of all their face pictures, and
    a photo shows the person of the nearest position.  Photos are compared on the faces' mean
    and components, so they do not influence each other.  Writes the rejected photo files.
    Returns ``file_path, height, width, person, distance``; the last two are null where no
    person is known.
    """
    out = job_dir(spark, "name_people_in_photos", source)
    faces = _pixel_vectors(spark, source, f"{out}/faces")
    photos = _decoded(read_table(spark, source, "photo_files"), f"{out}/photos", VECTOR_SIZE)
    photos = img.pixel_vectors(photos.select("file_path", "height", "width", "gray"))
    if faces.isEmpty():
        nobody = photos.select("file_path", "height", "width", F.lit(None).cast("string").alias("person"), F.lit(None).cast("double").alias("distance"))
        return write_table(nobody, f"{out}/named")
    mean = feat.summarize(faces, metrics=("mean",))["mean"]
    comps = dec.principal_components(feat.center(faces), N_COMPONENTS)
    placed = dec.project(faces, comps, "file_path", mean=mean).withColumn("person", _person("file_path")).where("person is not null")
    means = [F.avg(F.col("projection")[i]) for i in range(comps.k)]
    people = placed.groupBy("person").agg(F.array(*means).cast("array<double>").alias("center"))
    people = write_table(people.withColumn("id", F.monotonically_increasing_id()), f"{out}/people")
    at = dec.project(photos, comps, "file_path", mean=mean).withColumn("id", F.monotonically_increasing_id())
    at = write_table(at, f"{out}/photo_positions")

    nearest = nearest_by_distance(at.select("id", F.col("projection").alias("features")), people.select("id", F.col("center").alias("features")))
    named = nearest.join(at, "id").join(people.select(F.col("id").alias("match_id"), "person", "center"), "match_id").select(
        "file_path", "person", F.sqrt(sq_distance(F.col("projection"), F.col("center"))).alias("distance")
    )
    result = photos.select("file_path", "height", "width").join(named, "file_path", "left")
    return write_table(result, f"{out}/named")


def nearest_by_distance(queries: DataFrame, candidates: DataFrame, exclude_self: bool = False) -> DataFrame:
    """``id, match_id``: the nearest candidate of every query, both tables of ``id, features``.

    The nearest ``c`` of ``p`` has the largest ``p . c - |c|^2 / 2``, which makes the search
    a top-1 by dot product over bounded blocks.
    """
    longer = queries.select("id", F.concat("features", F.array(F.lit(1.0))).alias("features"))
    halved = candidates.select("id", F.concat("features", F.array(dot("features", "features") / -2.0)).alias("features"))
    return top_k_by_dot(longer, halved, k=1, exclude_self=exclude_self).select(F.col("qid").alias("id"), F.col("cid").alias("match_id"))

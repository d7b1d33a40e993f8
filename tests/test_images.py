import struct
import zlib

import numpy as np
import pandas as pd
import pytest

from vellum.operators import images as img
from vellum.plans import faces


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def png(rows: np.ndarray, kind: int, depth: int = 8, palette: bytes = b"", interlaced: bool = False) -> bytes:
    """A PNG file of raw samples (``H x W x C``; two bytes for each of 16 bits)."""
    height, width = rows.shape[0], rows.shape[1]
    passes = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)] if interlaced else [(0, 0, 1, 1)]
    data = b"".join(b"\0" + line.tobytes() for y, x, dy, dx in passes for line in rows[y::dy, x::dx] if line.size)
    header = struct.pack(">IIBBBBB", width, height, depth, kind, 0, 0, int(interlaced))
    colors = _chunk(b"PLTE", palette) if palette else b""
    return img.PNG + _chunk(b"IHDR", header) + colors + _chunk(b"IDAT", zlib.compress(data)) + _chunk(b"IEND", b"")


def java_file(spark, rgb: np.ndarray, form: str) -> bytes:
    """The pixels as a file of a format that Java can write."""
    java = spark.sparkContext._jvm
    image = java.java.awt.image.BufferedImage(rgb.shape[1], rgb.shape[0], 1)
    for y, row in enumerate(rgb.tolist()):
        for x, (r, g, b) in enumerate(row):
            image.setRGB(x, y, (r << 16) + (g << 8) + b)
    out = java.java.io.ByteArrayOutputStream()
    assert java.javax.imageio.ImageIO.write(image, form, out)
    return bytes(out.toByteArray())


@pytest.fixture(scope="module")
def decoded(spark, tmp_path_factory):
    """Made-up pictures of many formats, files that are cut off, and files that are no pictures."""
    rng = np.random.default_rng(1)
    rgb = rng.integers(0, 256, size=(30, 20, 3), dtype=np.uint8)
    wide = np.stack([rgb, rng.integers(0, 256, size=rgb.shape, dtype=np.uint8)], axis=3).reshape(30, 20, 6)
    alpha = rng.integers(0, 256, size=(30, 20, 1), dtype=np.uint8)
    index = rng.integers(0, 200, size=(30, 20, 1), dtype=np.uint8)
    colors = rng.integers(0, 256, size=(200, 3), dtype=np.uint8)
    smooth = np.full((30, 20, 3), (200, 100, 50), dtype=np.uint8)
    good = {
        "rgb.png": (png(rgb, 2), 3, rgb), "interlaced.png": (png(rgb, 2, interlaced=True), 3, rgb),
        "deep.png": (png(wide, 2, depth=16), 3, rgb), "alpha.png": (png(np.concatenate([rgb, alpha | 1], axis=2), 6), 4, rgb),
        "gray.png": (png(alpha, 0), 1, np.repeat(alpha, 3, axis=2)), "gray alpha.png": (png(np.concatenate([index, alpha], axis=2), 4), 2, np.repeat(index, 3, axis=2)),
        "palette.png": (png(index, 3, palette=colors.tobytes()), 3, colors[index[:, :, 0]]),
        "photo.jpg": (java_file(spark, smooth, "jpg"), 3, smooth), "wrong name.txt": (java_file(spark, rgb, "bmp"), 3, rgb),
        "l" * 300 + ".png": (png(rgb, 2), 3, rgb),
    }
    bad = {"cut.png": png(rgb, 2)[:-5], "cut.jpg": good["photo.jpg"][0][:-9], "notes.txt": b"hello", "page.jpg": b"<html>", "empty.png": b"", "none.png": None}
    rows = [(name, content) for name, (content, *_) in good.items()] + list(bad.items())
    df = spark.createDataFrame([(n, None if c is None else bytearray(c)) for n, c in rows], "file_path string, content binary")
    out = img.decode_images(df, str(tmp_path_factory.mktemp("images") / "new"), size=10)
    return good, bad, {r.file_path: r for r in out.collect()}


def test_every_format_decodes(decoded):
    good, bad, rows = decoded
    assert rows.keys() == good.keys() | bad.keys()
    for name, (_, channels, rgb) in good.items():
        assert (rows[name].height, rows[name].width, rows[name].channels) == (30, 20, channels), name
        want = img.resize_nearest(img.to_gray(rgb[:, :, ::-1]), 10)
        # Other decoders may round 16-bit and JPEG colors differently.
        loose = 2 if name in ("deep.png", "photo.jpg") else 0
        assert np.abs(np.frombuffer(rows[name].gray, np.uint8).astype(int) - want.ravel()).max() <= loose, name


def test_cut_off_and_other_files_are_rejected(decoded):
    _, bad, rows = decoded
    assert all(rows[name][1:] == (None, None, None, None) for name in bad)


def test_no_files(spark, tmp_path):
    none = spark.createDataFrame([], "file_path string, content binary")
    assert img.decode_images(none, str(tmp_path / "new"), size=10).count() == 0


def test_gray_of_pure_colors():
    bgr = np.array([[[0, 0, 255], [0, 255, 0], [255, 0, 0], [255, 255, 255]]], dtype=np.uint8)
    assert img.to_gray(bgr).tolist() == [[77, 149, 29, 255]]


def test_resize_picks_centre_samples():
    gray = np.tile(np.arange(250, dtype=np.uint8), (250, 1))
    out = img.resize_nearest(gray, 50)
    assert out.shape == (50, 50)
    assert out[0, :4].tolist() == [2, 7, 12, 17]


@pytest.fixture(scope="module")
def album(spark, tmp_path_factory):
    """A made-up folder of face files, and the gray pixels of its pictures."""
    source, rng = tmp_path_factory.mktemp("album"), np.random.default_rng(5)
    pictures = {f"faces/b/P_{i}/P_{i}_0001.png": rng.integers(0, 256, size=(110 + i, 90, 3), dtype=np.uint8) for i in range(7)}
    rows = [(path, bytearray(png(rgb, 2)), 1) for path, rgb in pictures.items()] + [("faces/b/P_0/note.txt", bytearray(b"x"), 1)]
    spark.createDataFrame(rows, "file_path string, content binary, size_bytes long").write.parquet(f"{source}/face_files.parquet")
    return str(source), {path: (rgb @ np.array([77, 150, 29]) + 128) // 256 for path, rgb in pictures.items()}


def sampled(gray: np.ndarray, size: int) -> np.ndarray:
    h, w = gray.shape
    return np.array([[gray[int((i + 0.5) * h / size), int((j + 0.5) * w / size)] for j in range(size)] for i in range(size)])


def test_thumbnails_and_vectors_hold_the_sampled_pixels(spark, album):
    source, grays = album
    thumbs = {r.file_path: (r.height, r.width, bytes(r.pixels)) for r in faces.write_face_thumbnails(spark, source).collect()}
    assert thumbs == {path: (100, 100, sampled(g, 100).astype(np.uint8).tobytes()) for path, g in grays.items()}
    vectors = {r.file_path: r.features for r in faces.face_pixel_vectors(spark, source).collect()}
    assert vectors == {path: sampled(g, 50).ravel().tolist() for path, g in grays.items()}


def test_centered_vectors_and_their_decomposition_match_numpy(spark, album):
    source, grays = album
    x = np.array([sampled(g, 50).ravel() for g in grays.values()], dtype=float)
    x -= x.mean(axis=0)
    centered = {r.file_path: r.features for r in faces.center_face_vectors(spark, source).collect()}
    np.testing.assert_allclose([centered[path] for path in grays], x, atol=1e-9)
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    vt = np.array([v * np.sign(v[np.argmax(np.abs(v))]) for v in vt])[:6]
    pca = sorted(faces.face_pca(spark, source).collect())
    np.testing.assert_allclose([r.variance for r in pca], s[:6] ** 2 / 6)
    np.testing.assert_allclose([r.variance_ratio for r in pca], s[:6] ** 2 / (s**2).sum())
    np.testing.assert_allclose([r.loadings for r in pca], vt, atol=1e-7)
    svd = sorted(faces.face_svd(spark, source).collect())
    np.testing.assert_allclose([r.singular_value for r in svd], s[:6])
    np.testing.assert_allclose([r.right_vector for r in svd], vt, atol=1e-7)


def test_photos_name_the_nearest_person(spark, sf001, tmp_path):
    vectors = {r.file_path: np.array(r.features) for r in faces.face_pixel_vectors(spark, sf001).collect()}
    rows = {r.file_path: r for r in faces.name_people_in_photos(spark, sf001).collect()}
    photos = img.decode_images(spark.read.parquet(f"{sf001}/photo_files.parquet"), str(tmp_path / "photos"), 50)
    photos = {r.file_path: np.frombuffer(r.gray, np.uint8) for r in img.decodable(photos).collect()}
    assert rows.keys() == photos.keys() and any(p.lower().endswith(".jpg") for p in photos)
    x = np.array(list(vectors.values()))
    basis = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)[2][:10].T
    people = {}
    for path, v in vectors.items():
        people.setdefault(path.split("/")[-2], []).append((v - x.mean(axis=0)) @ basis)
    for path, r in rows.items():
        far = {p: np.linalg.norm(np.mean(at, axis=0) - (photos[path] - x.mean(axis=0)) @ basis) for p, at in people.items()}
        assert r.distance == pytest.approx(min(far.values())) and far[r.person] == pytest.approx(r.distance)


def test_pixel_vectors_are_made_a_few_at_a_time(spark):
    gray = [bytes([i % 256, 7]) for i in range(1000)]
    parts = list(img.gray_to_vectors(iter([pd.DataFrame({"file_path": range(1000), "gray": gray})])))
    assert sum(map(len, parts)) == 1000 and max(map(len, parts)) <= img.VECTOR_ROWS
    rows = img.pixel_vectors(spark.createDataFrame([("a", b"\x00\xff", 3)], "file_path string, gray binary, height int")).collect()
    assert [tuple(r) for r in rows] == [("a", 3, [0.0, 255.0])]

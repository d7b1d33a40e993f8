from vellum.operators import images
from vellum.plans.recommendation import movie_chart
from vellum.sources.files import scan_files


def test_movie_chart_of_raw_files(spark, tmp_path):
    """Made-up files; delivering one of each kind twice changes nothing."""
    ratings = {"a.txt": "1\t10\t4.0\t100\n1\t10\t2.0\t50\n2\t10\t5\t70\n", "b.txt": "1\t10\t\t200\n3\t11\t6.0\t10\n1\t11\t3.0\t10\n1\t11\t3.5\t10\nx\n"}
    catalog = "10| A (1990) |d|||1|0|1\n11|B|d|v|u|0|1\n12|C||||0|0\n"
    for kind, texts in {"ratings": ratings, "catalog": {"a.txt": catalog}, "genres": {"a.txt": "x|0\ny|1\n\nz|2\n"}}.items():
        (tmp_path / kind).mkdir()
        for name, text in texts.items():
            (tmp_path / kind / name).write_text(text)
    want = {10: (" A (1990) ", ["x", "z"], 2, 4.5), 11: ("B", ["y"], 1, 3.5), 12: ("C", [], 0, None)}
    for run in ("once", "twice"):
        patterns = [f"{tmp_path}/{kind}/*.txt" for kind in ("ratings", "catalog", "genres")]
        chart = movie_chart(spark, *patterns, f"{tmp_path}/{run}")
        assert {r.movie_id: tuple(r)[1:] for r in chart.collect()} == want
        if run == "once":
            bad = spark.read.parquet(f"{tmp_path}/once/quarantine").collect()
            assert sorted((r.source_file[-5:], r.line) for r in bad) == [("b.txt", "1\t10\t\t200"), ("b.txt", "3\t11\t6.0\t10"), ("b.txt", "x")]
        for kind in ("ratings", "catalog", "genres"):
            (tmp_path / kind / "again.txt").write_text((tmp_path / kind / "a.txt").read_text())


def test_image_folders_feed_the_decoder(spark, tmp_path):
    """A made-up BMP file of one red pixel, and a file that is no image."""
    bmp = b"BM" + (58).to_bytes(4, "little") + bytes(4) + (54).to_bytes(4, "little")
    bmp += (40).to_bytes(4, "little") + (1).to_bytes(4, "little") * 2 + b"\1\0\x18\0" + bytes(24) + b"\0\0\xff\0"
    (tmp_path / "p").mkdir()
    (tmp_path / "p" / "red.bmp").write_bytes(bmp)
    (tmp_path / "p" / "note.txt").write_text("hello")
    files = scan_files(spark, f"{tmp_path}/p/*")
    assert {r.file_path[-8:]: r.size_bytes for r in files.collect()} == {"/red.bmp": 58, "note.txt": 5}
    rows = {r.file_path[-8:]: (r.height, r.gray) for r in images.decode_images(files, f"{tmp_path}/out", size=1).collect()}
    assert rows == {"/red.bmp": (1, bytearray([77])), "note.txt": (None, None)}

import glob
import os
import tempfile
import time

import pyarrow as pa

from vellum import session
from vellum.session import FREE_SHUFFLES, slices, write_parts, write_table


def shuffle_files(spark):
    local = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
    return set(glob.glob(f"{local}/blockmgr-*/*/shuffle_*.data"))


def left_by_now(spark, before):
    """Shuffle files newer than ``before``, which Spark deletes in the background."""
    until = time.time() + 30
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    return shuffle_files(spark) - before


def test_written_tables_leave_no_shuffle_files(spark, tmp_path):
    df = spark.range(100_000).repartition(7, "id")
    start, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES, None)
    df.write.parquet(f"{tmp_path}/plain")
    plain = shuffle_files(spark)
    assert plain - start
    table = write_table(df, f"{tmp_path}/table")
    assert not left_by_now(spark, plain)
    assert table.count() == 100_000
    assert spark.conf.get(FREE_SHUFFLES, None) == setting


def test_slices_share_out_all_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "SLICE_ROWS", 100)
    df = spark.createDataFrame([(None if i % 50 == 0 else i % 90, i) for i in range(450)], "k long, v long")
    parts = slices(450, "k")
    keys = [{r.k for r in df.where(part).collect()} for part in parts]
    assert len(parts) == 5 and sum(map(len, keys)) == len(set.union(*keys))
    table = write_parts((df.where(part) for part in parts), f"{tmp_path}/table")
    assert sorted(r.v for r in table.collect()) == list(range(450))

"""Jobs over tables that change, tables stored as folders of parts, and malformed lines."""

import shutil

from pyspark.sql import functions as F

from creditlake.operators import events as E
from creditlake.plans import warehouse
from creditlake.sources import schemas as S
from creditlake.sources.topics import topic_lines_stream


def copy_tables(small_dir, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in S.RAW_TABLES:
        shutil.copyfile(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    return folder


def test_report_follows_its_input(spark, small_dir, mid_dir, tmp_path):
    folder = copy_tables(small_dir, tmp_path)
    before = warehouse.stored_mart(spark, str(folder)).count()
    for name in S.RAW_TABLES:
        shutil.copyfile(f"{mid_dir}/{name}.parquet", folder / f"{name}.parquet")
    after = warehouse.stored_mart(spark, str(folder))
    assert after.count() == warehouse.mart(spark, mid_dir).count() > before


def test_fan_out_mart_does_not_replace_the_mart(spark, small_dir, tmp_path):
    folder = str(copy_tables(small_dir, tmp_path))
    rows = {tuple(r) for r in warehouse.stored_mart(spark, folder).collect()}
    warehouse.build_warehouse(spark, folder, fanout=True)
    assert {tuple(r) for r in warehouse.stored_mart(spark, folder).collect()} == rows


def test_only_single_objects_parse(spark):
    # Made-up lines: glued, trailing, truncated and smuggled text around an object.
    lines = ['{"a":1}', '{}', '{"v":{"end":2}}', '{"a":1}{"a":2}', '{"a":1} x', '{"a":1', '{"a":1},"x":{}', '[1]', '1', '{"a":1},"end":2']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    good = rows.where(E.parse_object(F.col("line")).isNotNull()).select("i").collect()
    assert sorted(r.i for r in good) == [0, 1, 2]


def test_timestamps_are_iso_in_utc(spark):
    cases = {"2026-01-05T03:04:05": "2026-01-05 03:04:05", "2026-01-05T03:04:05.250000": "2026-01-05 03:04:05.25",
             "2026-01-05T03:04:05+05:30": "2026-01-04 21:34:05", "2026-01-05T03:04:05Z": "2026-01-05 03:04:05",
             "2026": None, "2026-1-5 3:4:5": None, "soon": None}
    rows = spark.createDataFrame(list(cases.items()), "text string, want string")
    for row in rows.withColumn("got", E._try_ts(F.col("text")).cast("string")).collect():
        assert row.got == row.want, row.text

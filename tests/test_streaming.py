import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from creditlake.plans.warehouse_sql import WAREHOUSE_SQL
from creditlake.sources import schemas as S
from creditlake.sources import tables as T
from creditlake.streaming import rollup
from tests.compare import assert_same, duck


def test_stream_rollup_across_files_and_restarts(spark, mid_dir):
    folder = tempfile.mkdtemp(prefix="rollup-")
    src = os.path.join(folder, "src")
    rows = T.read_raw(spark, T.table_path(mid_dir, S.REPAYMENTS), S.REPAYMENTS)
    # Later rows first, so corrections and re-deliveries meet their earlier versions.
    parts = [rows.where(F.col("month").isin("07", "08", "09", "10")),
             rows.where(F.col("month").isin("01", "02", "03")),
             rows.where(~F.col("month").isin("01", "02", "03", "07", "08", "09", "10"))]
    paths = (f"{folder}/events", f"{folder}/rollup", f"{folder}/cp")
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(src)
        source = rollup.raw_stream(spark, src, S.REPAYMENTS, max_files_per_trigger=1,
                                   shared=False)
        rollup.run_rollup_stream(spark, source, *paths)
    source = rollup.raw_stream(spark, src, S.REPAYMENTS, shared=False)
    rollup.run_rollup_stream(spark, source, *paths)
    assert_same(rollup.read_rollup(spark, paths[1]),
                duck(WAREHOUSE_SQL["repayment_rollup"], mid_dir))


def test_replay_after_a_crash_between_the_two_writes(spark, monkeypatch):
    # Made-up payment that a later correction moves from one customer to another.
    schema = S.raw_schema(S.REPAYMENTS)

    def payment(customer, day):
        made = {"event_id": "e1", "customer_id": customer, "loan_id": "l1", "timestamp": datetime(2026, 1, day)}
        return spark.createDataFrame([tuple(made.get(f.name) for f in schema.fields)], schema)

    folder = tempfile.mkdtemp(prefix="replay-")
    paths = (f"{folder}/events", f"{folder}/rollup")
    rollup.apply_batch(spark, payment("c1", 1), *paths, f"{folder}/touched/0")
    with monkeypatch.context() as patch:
        patch.setattr(rollup.merge, "replace_keys", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rollup.apply_batch(spark, payment("c2", 2), *paths, f"{folder}/touched/1")
    rollup.apply_batch(spark, payment("c2", 2), *paths, f"{folder}/touched/1")
    assert [(r["customer_id"], r["total_emis"]) for r in rollup.read_rollup(spark, paths[1]).collect()] == [("c2", 1)]

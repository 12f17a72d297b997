import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from creditlake.operators import events as E
from creditlake.operators import merge
from creditlake.plans import ingest
from creditlake.plans.ingest_sql import INGEST_SQL
from creditlake.sources import schemas as S
from creditlake.sources import tables as T
from creditlake.sources import topics
from creditlake.streaming import landing
from tests.compare import assert_same, duck


def _parse_ts(text):
    try:
        return datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None


def brute_force_reasons(topic, line):
    """Plain-Python statement of the validation rules, line by line."""
    text = line.strip()
    if not text:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return ["malformed_json"]
    if not isinstance(obj, dict):
        return ["malformed_json"]

    def type_ok(field, value):
        if field.name in ("timestamp", "emi_due_date"):
            return isinstance(value, str) and _parse_ts(value) is not None
        name = field.dataType.typeName()
        if name == "long":
            return isinstance(value, int) and not isinstance(value, bool)
        if name == "double":
            return isinstance(value, (int, float)) and not isinstance(value, bool)
        if name == "boolean":
            return isinstance(value, bool)
        return isinstance(value, str)

    reasons = []
    for f in S.EVENT_HEADER:
        if obj.get(f.name) is not None and not type_ok(f, obj[f.name]):
            reasons.append(f"type:{f.name}")
    for f in S.PAYLOAD_FIELDS[topic]:
        value = obj.get(f.name)
        if value is None:
            reasons.append(f"missing:{f.name}")
            continue
        if not type_ok(f, value):
            reasons.append(f"type:{f.name}")
        elif f.name in S.ENUM_DOMAINS and value not in S.ENUM_DOMAINS[f.name]:
            reasons.append(f"domain:{f.name}")
    return sorted(reasons)


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_enforce_event_schema_matches_brute_force(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    got = {r["line_id"]: (r["valid"], list(r["reasons"]))
           for r in ingest.enforce_event_schema(spark, tables_dir).collect()}
    lines = T.read_topic_lines(spark, tables_dir).collect()
    expected = {}
    for r in lines:
        reasons = brute_force_reasons(r["topic"], r["line"])
        if reasons is not None:
            expected[r["line_id"]] = (not reasons, reasons)
    assert got == expected


def test_rules_on_made_up_lines(spark):
    # Made-up lines for the test, one per rule.
    good = {"customer_id": "c1", "loan_id": "l1", "emi_due_date": "2026-01-01T00:00:00",
            "emi_amount": 100.5, "amount_paid": 100, "days_past_due": 0,
            "payment_mode": "upi", "is_partial": False}
    cases = [
        (json.dumps(good), []),
        ("  " + json.dumps({**good, "extra": 1}) + "\t", []),
        (json.dumps({**good, "payment_mode": "UPI"}), ["domain:payment_mode"]),
        (json.dumps({**good, "days_past_due": 1.5}), ["type:days_past_due"]),
        (json.dumps({**good, "emi_amount": "100"}), ["type:emi_amount"]),
        (json.dumps({**good, "is_partial": None}), ["missing:is_partial"]),
        (json.dumps({**good, "timestamp": "yesterday"}), ["type:timestamp"]),
        (json.dumps({**good, "event_id": 7, "payment_mode": 3}),
         ["type:event_id", "type:payment_mode"]),
        ('{"customer_id": "c1", ', ["malformed_json"]),
        ("[1, 2]", ["malformed_json"]),
    ]
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(cases)],
                               "id long, line string")
    got = {r["id"]: list(r["reasons"]) for r in E.judge_lines(df, S.REPAYMENTS).collect()}
    assert got == {i: reasons for i, (_, reasons) in enumerate(cases)}
    blank = spark.createDataFrame([(" \t ",)], "line string")
    assert E.judge_lines(blank, S.REPAYMENTS).count() == 0


def test_quarantine_summary_counts_each_reason(spark, mid_dir):
    judged = ingest.enforce_event_schema(spark, mid_dir).where(~F.col("valid")).collect()
    expected = {}
    for r in judged:
        for reason in r["reasons"]:
            expected[(r["topic"], reason)] = expected.get((r["topic"], reason), 0) + 1
    got = {(r["topic"], r["reason"]): r["lines"]
           for r in ingest.quarantine_summary(spark, mid_dir).collect()}
    assert got == expected


def test_land_lines_match_valid_lines(spark, mid_dir):
    for topic, job in ((S.APPLICATIONS, ingest.land_application_events),
                       (S.REPAYMENTS, ingest.land_repayment_events),
                       (S.SIGNALS, ingest.land_signal_events)):
        landed = job(spark, mid_dir)
        assert landed.columns == [f.name for f in S.raw_schema(topic).fields]
        lines = [r["line"] for r in T.read_topic_lines(spark, mid_dir)
                 .where(F.col("topic") == topic).collect()]
        valid = [json.loads(x) for x in lines if brute_force_reasons(topic, x) == []]
        rows = landed.collect()
        assert len(rows) == len(valid)
        assert sorted(r["customer_id"] for r in rows) == sorted(v["customer_id"] for v in valid)
        for r in rows:
            assert r["year"] == f"{r['timestamp'].year:04d}"
            assert r["month"] == f"{r['timestamp'].month:02d}"


def test_landing_is_exactly_once_across_restarts(spark, mid_dir):
    folder = tempfile.mkdtemp(prefix="landing-")
    topic_dir = os.path.join(folder, "topic")
    paths = landing.LandingPaths(raw=f"{folder}/raw", quarantine=f"{folder}/quarantine",
                                 checkpoints=f"{folder}/cp")
    repayments = T.read_raw(spark, T.table_path(mid_dir, S.REPAYMENTS), S.REPAYMENTS)
    first = repayments.where(F.col("month") == "01").dropna()
    second = repayments.where(F.col("month") == "02").dropna()
    topics.write_topic(first, topic_dir)
    landing.land_stream(topics.topic_file_stream(spark, topic_dir), S.REPAYMENTS, paths)
    n1 = landing.read_landed(spark, paths, S.REPAYMENTS).count()
    assert n1 == first.count()
    landing.land_stream(topics.topic_file_stream(spark, topic_dir), S.REPAYMENTS, paths)
    assert landing.read_landed(spark, paths, S.REPAYMENTS).count() == n1
    topics.write_topic(second, topic_dir)
    landing.land_stream(topics.topic_file_stream(spark, topic_dir), S.REPAYMENTS, paths)
    assert landing.read_landed(spark, paths, S.REPAYMENTS).count() == n1 + second.count()


def test_write_topic_round_trip(spark, mid_dir):
    folder = tempfile.mkdtemp(prefix="topic-")
    repayments = T.read_raw(spark, T.table_path(mid_dir, S.REPAYMENTS), S.REPAYMENTS)
    full = repayments.dropna()
    topics.write_topic(full, folder)
    paths = landing.LandingPaths(raw=f"{folder}-raw", quarantine=f"{folder}-q",
                                 checkpoints=f"{folder}-cp")
    landing.land_stream(topics.topic_file_stream(spark, folder), S.REPAYMENTS, paths)
    landed = landing.read_landed(spark, paths, S.REPAYMENTS)
    in_domain = full.where(F.col("payment_mode").isin(*S.ENUM_DOMAINS["payment_mode"]))
    assert landed.exceptAll(in_domain).count() == 0 and in_domain.exceptAll(landed).count() == 0
    rejected = landing.read_quarantine(spark, paths).collect()
    assert len(rejected) == full.count() - in_domain.count()
    assert all(list(r["reasons"]) == ["domain:payment_mode"] for r in rejected)
    lines = ingest.write_topic(spark, mid_dir)
    assert lines.count() == repayments.count()
    sample = lines.where(F.col("line").contains("emi_due_date")).first()
    assert json.loads(sample["line"])["event_id"] == sample["event_id"]


@pytest.mark.parametrize("name", ["table_stats", "partition_counts", "upsert_repayment_corrections"])
def test_matches_reference_sql(spark, mid_dir, name):
    assert_same(getattr(ingest, name)(spark, mid_dir), duck(INGEST_SQL[name], mid_dir))


def test_upsert_is_order_free_and_idempotent(spark, mid_dir):
    schema = S.raw_schema(S.REPAYMENTS)
    rows = T.read_raw(spark, T.table_path(mid_dir, S.REPAYMENTS), S.REPAYMENTS)
    a, b = rows.randomSplit([0.5, 0.5], seed=7)
    path = tempfile.mkdtemp(prefix="upsert-") + "/t"
    merge.upsert(spark, b, path, schema)
    merge.upsert(spark, a, path, schema)
    merge.upsert(spark, a, path, schema)
    got = merge.read_table(spark, path, schema)
    assert_same(got, duck(INGEST_SQL["upsert_repayment_corrections"], mid_dir))


def test_read_topic_skips_blank_lines_and_missing_folders(spark, tmp_path):
    folder = tmp_path / "topic"
    folder.mkdir()
    # Made-up topic file for the test: two events around blank lines.
    (folder / "part-0.jsonl").write_text('{"a": 1}\n\n   \t\n{"a": 2}\n')
    lines = topics.read_topic(spark, str(folder)).collect()
    assert sorted(r["line"] for r in lines) == ['{"a": 1}', '{"a": 2}']
    assert topics.read_topic(spark, str(tmp_path / "absent")).count() == 0


def test_partition_columns_are_padded_strings(spark):
    from datetime import datetime
    df = spark.createDataFrame([(datetime(2026, 3, 5, 1, 2, 3),)], "timestamp timestamp_ntz")
    row = E.add_partition_columns(df).first()
    assert (row["year"], row["month"]) == ("2026", "03")


def test_appended_rows_join_their_month(spark, small_dir):
    path = f"{tempfile.mkdtemp(prefix='append-')}/signals"
    rows = T.read_raw(spark, T.table_path(small_dir, S.SIGNALS), S.SIGNALS)
    early = F.col("timestamp") < F.lit(datetime(2026, 1, 1))
    for part in (rows.where(early), rows.where(~early)):
        T.append_partitioned(part, path)
    stored = T.read_raw(spark, path, S.SIGNALS)
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))
    assert "PartitionFilters: [isnotnull(year" in stored.where("year = '2026'")._jdf.queryExecution().toString()

"""Lasting landing, the living mart and the nightly run. All lines and stores are made up for these tests."""

import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from creditlake.operators import dedupe
from creditlake.operators import warehouse as W
from creditlake.operators.living_mart import LivingMart
from creditlake.plans.nightly import NightlyStore
from creditlake.sources import schemas as S
from creditlake.sources import tables as T
from creditlake.streaming.landing import LandingStore
from tests.compare import _close


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def assert_equal(left, right):
    left, right = rows_of(left), rows_of(right)
    assert len(left) == len(right)
    for a, b in zip(left, right, strict=True):
        assert all(_close(x, y) for x, y in zip(a, b, strict=True)), (a, b)


def rebuilt(raw):
    return W.build_mart(*[dedupe.latest_events(raw[t]) for t in S.RAW_TABLES])


class Arrivals:
    """A folder that topic lines arrive in, some files at a time."""

    def __init__(self, spark):
        self.spark, self.folder = spark, tempfile.mkdtemp(prefix="arrivals-")

    def add(self, lines):
        lines.coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self):
        return self.spark.readStream.schema(S.TOPIC_LINES_SCHEMA).parquet(self.folder)


def signal(customer, **changes):
    return json.dumps({"event_id": f"e-{customer}", "event_type": "behavioral_signal", "timestamp": "2026-09-01T00:00:00", "customer_id": customer,
                       "avg_monthly_balance": 1.0, "balance_volatility": 2.0, "num_spending_shocks": 3, "cash_flow_ratio": 0.5,
                       "app_login_frequency": 1, "missed_bill_payments": 0} | changes)


def lines(spark, file_name, *texts):
    return spark.createDataFrame([(i, S.SIGNALS, file_name, i, text) for i, text in enumerate(texts, 1)], S.TOPIC_LINES_SCHEMA)


def test_landing_continues_and_survives_a_crash(spark, monkeypatch):
    arrivals, store = Arrivals(spark), LandingStore(spark, tempfile.mkdtemp(prefix="landing-"))
    arrivals.add(lines(spark, "a", signal("c1"), "  ", "{broken", signal("c1"), signal("c2", event_id=None, timestamp=None)))
    store.land(arrivals.stream())
    first = rows_of(store.raw(S.SIGNALS))
    assert rows_of(store.ledger()) == [(S.SIGNALS, "a", 1, 5, 1, 1, 3)]
    assert [r.reasons for r in store.quarantine().collect()] == [["malformed_json"]]
    store.land(arrivals.stream())
    assert rows_of(store.raw(S.SIGNALS)) == first and store.landed_lines().count() == 1

    arrivals.add(lines(spark, "b", signal("c3", timestamp=None), signal("c4", cash_flow_ratio="low"), None))
    write = LandingStore._write

    def fail_at_the_ledger(self, rows, table, *rest):
        if table == "ledger":
            raise RuntimeError("lost")
        write(self, rows, table, *rest)
    with monkeypatch.context() as patch:
        patch.setattr(LandingStore, "_write", fail_at_the_ledger)
        with pytest.raises(Exception, match="lost"):
            store.land(arrivals.stream())
    store.land(arrivals.stream())
    assert rows_of(store.ledger()) == [(S.SIGNALS, "a", 1, 5, 1, 1, 3), (S.SIGNALS, "b", 3, 3, 1, 1, 1)]
    landed = store.raw(S.SIGNALS)
    assert sorted(r.customer_id for r in landed.collect()) == ["c1", "c1", "c2", "c3"]
    assert landed.where("event_id is null or timestamp is null or month <> date_format(timestamp, 'MM')").count() == 0
    assert store.quarantine().count() == 2


def files_below(folder):
    return {os.path.join(path, f): os.stat(os.path.join(path, f)).st_mtime_ns
            for path, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_refresh_leaves_stored_files_alone_and_equals_a_rebuild(spark, mid_dir):
    raw = T.read_raw_tables(spark, mid_dir)
    mart = LivingMart(spark, tempfile.mkdtemp(prefix="mart-"), 8)
    increment = {t: df.orderBy(F.col("timestamp").desc(), "event_id").limit(100).cache() for t, df in raw.items()}
    mart.start({t: df.join(increment[t].select("event_id"), "event_id", "left_anti") for t, df in raw.items()})
    before = files_below(mart.root)
    mart.refresh(increment, 1)
    after = files_below(mart.root)
    assert {path: after.get(path) for path in before} == before
    assert_equal(mart.read(), rebuilt(raw))
    mart.refresh(increment, 1)
    mart.refresh(increment, 2)
    assert_equal(mart.read(), rebuilt(raw))


def test_events_that_change_their_customer(spark):
    def event(table, **values):
        schema = S.raw_schema(table)
        return spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)
    none = {t: spark.createDataFrame([], S.raw_schema(t)) for t in S.RAW_TABLES}
    people = event(S.APPLICATIONS, event_id="a1", customer_id="c1", timestamp=datetime(2026, 1, 1)).unionByName(
        event(S.APPLICATIONS, event_id="a2", customer_id="c2", timestamp=datetime(2026, 1, 1)))
    def paid(customer, day):
        return event(S.REPAYMENTS, event_id="p", customer_id=customer, loan_id="l", timestamp=datetime(2026, 2, day))
    mart = LivingMart(spark, tempfile.mkdtemp(prefix="mart-"), 4)
    mart.start(none | {S.APPLICATIONS: people, S.REPAYMENTS: paid("c1", 2)})
    def counts():
        return {r.customer_id: r.total_emis for r in mart.read().collect()}
    assert counts() == {"c1": 1, "c2": 0}
    mart.refresh(none | {S.REPAYMENTS: paid("c2", 3)}, 1)
    assert counts() == {"c1": 0, "c2": 1}
    mart.refresh(none | {S.REPAYMENTS: paid("c1", 1)}, 2)  # an older version arrives late
    assert counts() == {"c1": 0, "c2": 1}
    mart.refresh(none | {S.APPLICATIONS: event(S.APPLICATIONS, event_id="a1", customer_id="c2", timestamp=datetime(2026, 3, 1))}, 3)
    assert counts() == {"c2": 1}


def test_one_nightly_run_or_several(spark, small_dir):
    raw, pending = T.read_raw_tables(spark, small_dir), T.read_topic_lines(spark, small_dir)
    late = F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0
    marts, reports = [], []
    for parts in ([pending], [pending.where(~late), pending.where(late)]):
        arrivals, store = Arrivals(spark), NightlyStore(spark, tempfile.mkdtemp(prefix="nightly-"), 4)
        store.start(raw)
        for part in parts:
            arrivals.add(part)
            reports.append(store.run(arrivals.stream()))
        assert store.run(arrivals.stream()).count() == 0
        marts.append(store.mart.read())
        # New ids are drawn for events without one, so each store is compared with its own raw tables.
        assert_equal(marts[-1], rebuilt({t: store.landing.raw(t).drop("landing") for t in S.RAW_TABLES}))
    assert_equal(*marts)

    whole = {r.customer_id: r for r in reports[0].collect()}
    lines_of = {}
    for topic in S.RAW_TABLES:
        for r in store.landing.raw(topic).where("landing >= 0").collect():
            lines_of[r.customer_id] = lines_of.get(r.customer_id, 0) + 1
    old, new = ({r.customer_id: r for r in df.collect()} for df in (rebuilt(raw), marts[0]))
    assert whole and set(whole) == set(lines_of) & set(new)
    for customer, r in whole.items():
        assert (r.new_customer, r.events_landed, r.is_delinquent, r.max_dpd, r.risk_adjusted_return) == (
            customer not in old, lines_of[customer], new[customer].is_delinquent, new[customer].max_dpd, new[customer].risk_adjusted_return)
        assert r.was_delinquent == (old[customer].is_delinquent if customer in old else None)


def test_replay_lands_miswritten_lines_once(spark, monkeypatch):
    arrivals, store = Arrivals(spark), NightlyStore(spark, tempfile.mkdtemp(prefix="replay-"), 4)
    store.start({t: spark.createDataFrame([], S.raw_schema(t)) for t in S.RAW_TABLES})
    payment = {"event_id": "p", "event_type": "repayment", "timestamp": "2026-09-01T00:00:00", "customer_id": "c1", "loan_id": "l",
               "emi_due_date": "2026-09-01", "emi_amount": " 1.5e2 ", "amount_paid": 150, "days_past_due": "0", "payment_mode": "\tUPI ",
               "is_partial_payment": "false", "cumulative_missed": 0}
    known = {f.name for f in S.PAYLOAD_FIELDS[S.REPAYMENTS]}
    payment = {k: v for k, v in payment.items() if k in known or k.startswith("e") or k == "timestamp"}
    payment |= {f.name: 0 if f.dataType.typeName() == "long" else False if f.dataType.typeName() == "boolean" else 1.5
                for f in S.PAYLOAD_FIELDS[S.REPAYMENTS] if f.name not in payment and f.dataType.typeName() != "string"}
    signals = lines(spark, "a", signal("c1", num_spending_shocks=" 3 "), signal("c2", num_spending_shocks="3.0"), "{broken",
                    signal("c3", cash_flow_ratio="0.5", missed_bill_payments="1 2"), signal("c4", customer_id=7), signal("c5"),
                    signal("c6", num_spending_shocks=3.0), signal("c7", cash_flow_ratio="NaN"))
    payments = spark.createDataFrame([(20, S.REPAYMENTS, "b", 1, json.dumps(payment)),
                                      (21, S.REPAYMENTS, "b", 2, json.dumps(payment | {"payment_mode": "U PI"}))], S.TOPIC_LINES_SCHEMA)
    arrivals.add(signals.unionByName(payments))
    store.run(arrivals.stream())
    landing = store.landing
    before = {r.line_id: set(r.reasons) for r in landing.quarantine().collect()}

    write = LandingStore._write

    def fail_at_the_quarantine(self, rows, table, *rest):
        if table == "quarantine":
            raise RuntimeError("lost")
        write(self, rows, table, *rest)
    with monkeypatch.context() as patch:
        patch.setattr(LandingStore, "_write", fail_at_the_quarantine)
        with pytest.raises(RuntimeError, match="lost"):
            landing.replay()
    found = {r.line_id: (r.landed, r.reasons_left) for r in landing.replay().collect()}
    assert found == {1: (True, []), 2: (False, ["type:num_spending_shocks"]), 3: (False, ["malformed_json"]),
                     4: (False, ["type:missed_bill_payments"]), 5: (False, ["type:customer_id"]),
                     7: (False, ["type:num_spending_shocks"]), 8: (False, ["type:cash_flow_ratio"]),
                     20: (True, []), 21: (False, ["domain:payment_mode"])}
    assert all(set(left) <= before[line] for line, (_, left) in found.items())
    assert [(r.payment_mode, r.emi_amount) for r in landing.raw(S.REPAYMENTS).collect()] == [("upi", 150.0)]
    assert sorted(r.customer_id for r in landing.raw(S.SIGNALS).collect()) == ["c1", "c5"]
    assert rows_of(landing.ledger()) == [(S.SIGNALS, "a", 1, 8, 0, 6, 2), (S.REPAYMENTS, "b", 1, 2, 0, 1, 1)]

    assert not any(r.landed for r in landing.replay().collect())
    assert landing.raw(S.SIGNALS).count() == 2 and landing.quarantine().count() == 7
    # The next nightly run counts what the replay landed, once.
    with monkeypatch.context() as patch:
        seen = []
        patch.setattr(LivingMart, "refresh", lambda self, fresh, version: seen.append({t: df.count() for t, df in fresh.items()}))
        for name in ("c", "d"):
            arrivals.add(lines(spark, name, signal(name)))
            store.run(arrivals.stream())
    assert [(s[S.SIGNALS], s[S.REPAYMENTS]) for s in seen] == [(2, 1), (1, 0)]

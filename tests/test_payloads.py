"""Payload precedence: hand-derived cases and a brute-force reading of
every payload in the sample tables with Python's json module."""

import datetime as dt
import json
import math
import re

import pytest

from restledger.operators import payloads as P
from restledger.plans import payloads as jobs

# Payloads in the vendor's layouts (made up for the test) and the hours each yields.
CASES = [
    ('{"sleepTimeSeconds":27000}', 7.5),
    ('{"totalSleepTimeSeconds":25200,"sleepTime":3600}', 7),
    ('[{"duration":"21600"},{"duration":1}]', 6),
    ('{"totalSleepSeconds":86400}', 24),
    ('{"sleepTimeSeconds":null,"duration":21600}', None),
    ('{"sleepTimeSeconds":null,"startTime":1704150000,"endTime":1704178800}', 8),
    ('{"sleepTimeSeconds":90000,"startTime":1704150000,"endTime":1704178800}', None),
    ('{"sleepTime":"abc","startTime":1704150000,"endTime":1704178800}', None),
    ('{"sleepTimeSeconds":0}', None),
    ('{"sleepSummary":{"totalSleepTimeSeconds":28800}}', 8),
    ('{"sleepMovement":{"sleepTimeSeconds":25200}}', 7),
    ('{"sleepMovement":[],"wellnessSleepData":[{"startGMT":0,"endGMT":3600}]}', None),
    (
        '{"wellnessSleepData":[{"startGMT":1704150000000,"endGMT":1704164400000},'
        '{"startGMT":1704168000,"endGMT":1704178800},{"startGMT":"0","endGMT":3600}]}',
        7,
    ),
    ('{"wellnessSleepData":[{"startGMT":0,"endGMT":7200},{"startGMT":3600,"endGMT":10800}]}', 4),
    (
        '{"dailySleepDTO":{"sleepTimeSeconds":25200,"sleepStartTimestampGMT":1704150000000,'
        '"sleepEndTimestampGMT":1704178800000}}',
        8,
    ),
    (
        '{"sleepStartTimestampGMT":null,"startTime":1704140000,"endTime":1704178800,'
        '"dailySleepDTO":{"startTime":1704150000}}',
        8,
    ),
    ('{"startTime":"2024-01-01T23:00:00Z","endTime":"2024-01-02T07:30:00+01:00"}', 7.5),
    ('{"startTime":1704178800,"endTime":1704150000}', None),
    ("{}", None),
    ("[]", None),
    ('{"startTime":1704150000,"endTime":"2024-01-02T07:00:00Z"}', 8),
    (None, None),
    ('{"sleepTimeSeconds":2', None),
    ("null", None),
    ("[{}]", None),
    ('{"sleepTime": true}', None),
    ('{"sleepTime": " 3600 "}', 1),
    ('{"sleepSummary":"x","startTime":1704150000,"endTime":1704153600}', 1),
    ('{"startTime":"23:00:00","endTime":"2024-01-02T07:00:00Z"}', None),
]

REASONS = {
    4: "no_duration",
    6: "out_of_range",
    7: "not_numeric",
    8: "zero",
    11: "no_duration",
    17: "out_of_range",
    18: "empty",
    19: "empty",
    21: "empty",
    22: "unparsable",
    25: "not_numeric",
}


def _frame(spark, cases):
    rows = [(1, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 8), i, p) for i, (p, _) in enumerate(cases)]
    return spark.createDataFrame(rows, "subject_id bigint, night date, fetched_at timestamp, seq bigint, payload string")


def test_precedence_cases(spark):
    settings = spark.createDataFrame([(1, 28_800_000)], "subject_id bigint, target_ms bigint")
    out = {r.seq: r for r in P.normalize_payloads(_frame(spark, CASES), settings).collect()}
    for i, (payload, hours) in enumerate(CASES):
        r = out[i]
        if hours is None:
            assert r.sleep_ms is None, payload
        else:
            assert r.sleep_ms == round(hours * 3_600_000), payload
            assert r.debt_ms == 28_800_000 - r.sleep_ms
        if i in REASONS:
            assert r.reject_reason == REASONS[i], payload


# -- brute-force reading with the json module ------------------------------

DIRECT = ["sleepTimeSeconds", "totalSleepTimeSeconds", "sleepTime", "duration", "totalSleepSeconds"]
STARTS = ["sleepStartTimestampGMT", "sleepStartTimestamp", "startTimeGMT", "startTime"]
ENDS = ["sleepEndTimestampGMT", "sleepEndTimestamp", "endTimeGMT", "endTime"]
NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _number(v):
    if _is_num(v):
        return float(v)
    if isinstance(v, str) and NUM.fullmatch(v.strip()):
        return float(v.strip())
    return None


def _instant(v):
    if _is_num(v):
        return v / 1000.0 if v > 1e10 else float(v)
    if isinstance(v, str) and re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        except ValueError:
            return None
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        return t.timestamp()
    return None


def _lookup(doc, keys):
    for k in keys:
        if k in doc:
            return True, doc[k]
    return False, None


def brute_force(text):
    """(sleep seconds or None, reject reason) following the vendor precedence."""
    if text is None:
        return None, "empty"
    try:
        value = json.loads(text)
    except ValueError:
        return None, "unparsable"
    if not value:
        return None, "empty"
    doc = value[0] if isinstance(value, list) else value
    if not isinstance(doc, dict):
        doc = {}
    raw = None
    for key in DIRECT + ["sleepSummary", "sleepMovement", "wellnessSleepData"]:
        if key in doc:
            v = doc[key]
            if key in DIRECT:
                raw = v
            elif key == "sleepSummary":
                if isinstance(v, dict):
                    raw = _lookup(v, ["sleepTimeSeconds", "totalSleepTimeSeconds"])[1]
            elif key == "sleepMovement":
                if isinstance(v, dict):
                    raw = v.get("sleepTimeSeconds")
            elif isinstance(v, list):
                total = 0.0
                for e in v:
                    if isinstance(e, dict) and _is_num(e.get("startGMT")) and _is_num(e.get("endGMT")):
                        s, t = e["startGMT"], e["endGMT"]
                        total += (t / 1000.0 if t > 1e10 else t) - (s / 1000.0 if s > 1e10 else s)
                raw = total if total > 0 else None
            break
    if raw is not None:
        secs = _number(raw)
        if secs is None:
            return None, "not_numeric"
    else:
        ends = []
        for keys in (STARTS, ENDS):
            present, v = _lookup(doc, keys)
            if not present or v is None:
                daily = doc.get("dailySleepDTO")
                v = _lookup(daily, keys)[1] if isinstance(daily, dict) else None
            ends.append(None if v is None else _instant(v))
        if None in ends:
            return None, "no_duration"
        secs = ends[1] - ends[0]
    if secs < 0 or secs > 86400:
        return None, "out_of_range"
    if secs == 0:
        return None, "zero"
    return secs, None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_brute_force_on_sample_tables(spark, data_root, which):
    folder = f"{data_root}/{which}"
    got = {r.seq: r for r in jobs.normalize_payloads(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/payloads.parquet").select("seq", "payload").collect()
    seen = set()
    for r in rows:
        if r.seq in seen:
            continue
        seen.add(r.seq)
        secs, reason = brute_force(r.payload)
        g = got[r.seq]
        assert g.reject_reason == reason, (r.payload[:200] if r.payload else r.payload, g.reject_reason, reason)
        if secs is not None:
            assert g.sleep_ms == math.floor(secs * 1000 + 0.5), r.payload[:200]
    assert len(got) == len(seen)


def test_layout_profile_counts_every_landing(spark, sf001):
    prof = jobs.payload_key_profile(spark, sf001).collect()
    distinct = spark.read.parquet(f"{sf001}/payloads.parquet").select("seq").distinct().count()
    assert sum(r.payloads for r in prof) == distinct
    assert all(r.valid <= r.payloads for r in prof)


def test_landed_json_skips_malformed_records(spark, scratch):
    from restledger.sources import landed

    path = f"{scratch}/landing"
    lines = [
        '{"subject_id": 1, "night": "2024-01-02", "fetched_at": "2024-01-02T08:00:00", "seq": 1, "payload": "{\\"sleepTime\\": 3600}"}',
        '{"subject_id": 1, "night": "2024-01-02", "fetched_at": "2024-01-02T09:00:00", "seq": 2, "payload": {"sleepTime": 7200}}',
        '{"subject_id": "x", "night": "2024-01-02", "fetched_at": "2024-01-02T08:00:00", "seq": 3, "payload": "{}"}',
        '{"night": "2024-01-02", "fetched_at": "2024-01-02T08:00:00", "seq": 4, "payload": "{}"}',
        "{not json",
        '{"subject_id": 2, "night": "2024-01-03", "fetched_at": "2024-01-03T08:00:00", "seq": 5, "payload": null}',
    ]
    import os

    os.makedirs(path)
    with open(f"{path}/part-0.json", "w") as f:
        f.write("\n".join(lines) + "\n")
    read = landed.read_landed(spark, path, "json")
    rows = sorted(read.rows.collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == [1, 2, 5]
    assert json.loads(rows[1].payload) == {"sleepTime": 7200}
    assert rows[2].payload is None
    assert read.skipped_count() == 3


def test_reject_daily_summary_counts_the_quarantine(spark, sf001):
    from collections import defaultdict

    got = {(r.fetch_date, r.reason): (r.rejects, r.subjects) for r in jobs.reject_daily_summary(spark, sf001).collect()}
    want = defaultdict(lambda: [0, set()])
    for r in jobs.normalize_payloads(spark, sf001).where("reject_reason IS NOT NULL").collect():
        w = want[(r.fetched_at.date(), r.reject_reason)]
        w[0] += 1
        w[1].add(r.subject_id)
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_instants_without_an_offset_are_utc_in_any_session(spark):
    cases = [  # made up for the test
        ('{"startTime":"2024-01-01T23:00:00","endTime":"2024-01-02T07:00:00Z"}', 8),
        ('{"startTime":"2024-01-02","endTime":"2024-01-02 06:30:00.5"}', 6.5),
        ('{"startTime":"2024-01-01T23:00:00+01:00","endTime":1704175200}', 8),
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = P.classify(P.read_payload_columns(_frame(spark, cases)).persist()).select("seq", "secs").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.seq: round(r.secs / 3600, 3) for r in rows} == {i: hours for i, (_, hours) in enumerate(cases)}

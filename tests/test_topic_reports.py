"""Topic reports against a brute-force pandas computation built on the
plain-Python statement of the decoding and event-time rules."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from plain_decoder import decode, payload_event_time
from sql_oracle import _norm, assert_same_rows
from tidemark.plans import topic_reports as R

FIELDS = ["outcome", "reason", "id", "type", "message", "rawDatetime", "processId", "clientId"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def capture(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    raw = pd.read_parquet(os.path.join(folder, "topic_records.parquet"))
    raw = raw.drop(columns=["headers"])
    decoded = pd.DataFrame([decode(v) for v in raw["value"]], columns=FIELDS, index=raw.index)
    frame = pd.concat([raw, decoded], axis=1)
    payload_ts = [payload_event_time(v) for v in raw["value"]]
    frame["from_payload"] = [t is not None for t in payload_ts]
    frame["event_ts"] = [t if t is not None else b.to_pydatetime()
                         for t, b in zip(payload_ts, raw["broker_ts"])]
    frame["broker_ts"] = [b.to_pydatetime() for b in raw["broker_ts"]]
    return folder, frame


def _msgs(frame):
    return frame[(frame.topic == "bench.messages") & (frame.outcome == "kept")]


def _rows(df):
    return [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]


def _expect(records, columns):
    out = []
    for rec in records:
        out.append(tuple(_norm(None if (not isinstance(rec[c], (list, tuple, str)) and pd.isna(rec[c]))
                               else (rec[c].item() if hasattr(rec[c], "item") else rec[c]))
                         for c in columns))
    return out


def _check(df, records):
    assert_same_rows(_rows(df), _expect(records, df.columns))


def _day(ts):
    return ts.strftime("%Y-%m-%d")


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_daily_messages_by_type(spark, capture):
    folder, frame = capture
    m = _msgs(frame)
    recs = []
    for (day, typ), g in m.groupby([m.event_ts.map(_day), m.type.fillna("<null-type>")], dropna=False):
        recs.append({"day": day, "type": None if typ == "<null-type>" else typ, "n_messages": len(g),
                     "n_clients": g.clientId.dropna().nunique()})
    _check(R.daily_messages_by_type(spark, folder), recs)


def test_hourly_message_counts(spark, capture):
    folder, frame = capture
    m = _msgs(frame)
    recs = [{"hour": h, "n_messages": len(g), "n_ids": g.id.nunique()}
            for h, g in m.groupby(m.event_ts.map(_hour))]
    _check(R.hourly_message_counts(spark, folder), recs)


def test_messages_per_client(spark, capture):
    folder, frame = capture
    m = _msgs(frame).copy()
    m["ck"] = m.clientId.fillna(-1.5)
    recs = [{"clientId": None if k == -1.5 else int(k), "n_messages": len(g),
             "first_event": g.event_ts.min(), "last_event": g.event_ts.max(),
             "n_types": g.type.dropna().nunique()} for k, g in m.groupby("ck")]
    _check(R.messages_per_client(spark, folder), recs)


def test_top_clients(spark, capture):
    folder, frame = capture
    m = _msgs(frame)
    counts = m.clientId.dropna().astype("int64").value_counts()
    total = counts.sum()
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    recs = [{"rank": i + 1, "clientId": k, "n_messages": n, "share": n / total}
            for i, (k, n) in enumerate(ordered)]
    _check(R.top_clients(spark, folder), recs)


def test_reject_rate_by_hour(spark, capture):
    folder, frame = capture
    t = frame[frame.topic == "bench.messages"]
    recs = []
    for h, g in t.groupby(t.broker_ts.map(_hour)):
        n = len(g)
        rej = int((g.outcome == "rejected").sum())
        recs.append({"hour": h, "n_records": n, "n_kept": int((g.outcome == "kept").sum()),
                     "n_empty": int((g.outcome == "empty").sum()), "n_rejected": rej,
                     "reject_share": rej / n})
    _check(R.reject_rate_by_hour(spark, folder), recs)


def test_message_outcome_counts(spark, capture):
    folder, frame = capture
    recs = [{"topic": t, "outcome": o, "reason": None if r == "<null-reason>" else r, "n_records": len(g)}
            for (t, o, r), g in frame.groupby(["topic", "outcome", frame.reason.fillna("<null-reason>")])]
    _check(R.message_outcome_counts(spark, folder), recs)


def test_duplicate_message_ids(spark, capture):
    folder, frame = capture
    m = _msgs(frame)
    recs = []
    for i, g in m.groupby("id"):
        if len(g) > 1:
            recs.append({"id": int(i), "n_rows": len(g),
                         "n_offsets": len(set(zip(g.kpartition, g.koffset))),
                         "n_payloads": g.value.nunique(), "first_offset": g.koffset.min(),
                         "last_offset": g.koffset.max()})
    _check(R.duplicate_message_ids(spark, folder), recs)


def test_processing_lag_by_hour(spark, capture):
    folder, frame = capture
    m = _msgs(frame)
    m = m[m.from_payload].copy()
    m["lag"] = [(b - e).total_seconds() for b, e in zip(m.broker_ts, m.event_ts)]
    recs = [{"hour": h, "n": len(g), "min_lag_s": g.lag.min(), "avg_lag_s": g.lag.mean(),
             "max_lag_s": g.lag.max()} for h, g in m.groupby(m.broker_ts.map(_hour))]
    _check(R.processing_lag_by_hour(spark, folder), recs)


def test_approx_reports_within_bounds(spark, capture):
    folder, frame = capture
    m = _msgs(frame)
    exact = {h: g.clientId.dropna().nunique() for h, g in m.groupby(m.event_ts.map(_hour))}
    for r in R.approx_distinct_clients_per_hour(spark, folder).collect():
        want = exact[r["hour"]]
        assert abs(r["n_clients_est"] - want) <= 0.05 * want
    p = m[m.from_payload].copy()
    p["lag"] = [(b - e).total_seconds() for b, e in zip(p.broker_ts, p.event_ts)]
    by_day = {d: sorted(g.lag) for d, g in p.groupby(p.broker_ts.map(_day))}
    for r in R.approx_lag_quantiles(spark, folder).collect():
        lags = by_day[r["day"]]
        n = len(lags)
        assert r["n"] == n
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            lo = lags[min(max(int((q - 0.01) * n), 1), n) - 1]
            hi = lags[min(max(-(-int((q + 0.01) * n * 1000) // 1000), 1), n) - 1]
            assert lo - 1e-6 <= r[col] <= hi + 1e-6


def test_first_seen_clients_per_day(spark, capture):
    folder, frame = capture
    m = _msgs(frame)
    m = m[m.clientId.notna()].copy()
    m["day"] = m.event_ts.map(_day)
    first = m.groupby("clientId").day.min()
    recs = [{"day": d, "n_active": g.clientId.nunique(),
             "n_new": int((first[g.clientId.unique()] == d).sum())} for d, g in m.groupby("day")]
    _check(R.first_seen_clients_per_day(spark, folder), recs)


def test_process_activity_by_day(spark, capture):
    folder, frame = capture
    m = _msgs(frame).copy()
    m["pk"] = m.processId.fillna(-1.5)
    recs = [{"processId": None if p == -1.5 else int(p), "day": d, "n_messages": len(g),
             "n_clients": g.clientId.dropna().nunique()}
            for (p, d), g in m.groupby(["pk", m.event_ts.map(_day)])]
    _check(R.process_activity_by_day(spark, folder), recs)


def test_event_time_fallback_counts(spark, capture):
    folder, frame = capture
    m = _msgs(frame)
    recs = []
    for d, g in m.groupby(m.broker_ts.map(_day)):
        fb = int((~g.from_payload).sum())
        recs.append({"day": d, "n_messages": len(g), "n_fallback": fb, "fallback_share": fb / len(g)})
    _check(R.event_time_fallback_counts(spark, folder), recs)


def test_record_key_mismatch(spark, capture):
    folder, frame = capture
    m = _msgs(frame).drop_duplicates(["topic", "kpartition", "koffset"])
    recs = []
    for _, r in m.iterrows():
        key, client = r.record_key, r.clientId
        if key is not None and (pd.isna(client) or key != str(int(client))):
            recs.append({"kpartition": r.kpartition, "koffset": r.koffset, "record_key": key,
                         "clientId": None if pd.isna(client) else int(client)})
    _check(R.record_key_mismatch(spark, folder), recs)


def test_dedupe_redelivered_messages(spark, capture):
    folder, frame = capture
    m = _msgs(frame).sort_values(["koffset", "kpartition"])
    recs = []
    for i, g in m.groupby("id"):
        f = g.iloc[0]
        recs.append({"id": int(i), "kpartition": f.kpartition, "koffset": f.koffset, "type": f.type,
                     "message": f.message, "rawDatetime": f.rawDatetime,
                     "processId": None if pd.isna(f.processId) else int(f.processId),
                     "clientId": None if pd.isna(f.clientId) else int(f.clientId),
                     "n_deliveries": len(g)})
    _check(R.dedupe_redelivered_messages(spark, folder), recs)


def test_late_message_report(spark, capture):
    import datetime as dt
    folder, frame = capture
    m = _msgs(frame).drop_duplicates(["topic", "kpartition", "koffset"])
    recs = []
    for p, g in m.sort_values("koffset").groupby("kpartition"):
        seen = None
        for _, r in g.iterrows():
            if seen is not None:
                wm = seen - dt.timedelta(seconds=5)
                if r.event_ts < wm:
                    recs.append({"kpartition": p, "koffset": r.koffset, "event_ts": r.event_ts,
                                 "watermark": wm,
                                 "lateness_us": (wm - r.event_ts) // dt.timedelta(microseconds=1)})
            seen = r.event_ts if seen is None else max(seen, r.event_ts)
    _check(R.late_message_report(spark, folder), recs)


def test_quarantine_and_outcomes_account_for_all(spark, capture):
    folder, frame = capture
    t = frame[frame.topic == "bench.messages"]
    q = R.quarantine_rejected_messages(spark, folder)
    assert q.count() == int((t.outcome == "rejected").sum())
    d = R.decode_messages(spark, folder)
    assert d.count() == len(t)


def test_extract_event_time(spark, capture):
    folder, frame = capture
    t = frame[frame.topic == "bench.messages"]
    recs = [{"kpartition": r.kpartition, "koffset": r.koffset, "event_ts": r.event_ts,
             "from_payload": bool(r.from_payload)} for _, r in t.iterrows()]
    _check(R.extract_event_time(spark, folder), recs)


def test_stream_counts_per_minute(spark, capture):
    from tidemark.plans import table_jobs as T
    folder, frame = capture
    m = _msgs(frame)
    minute = m.event_ts.map(lambda t: t.replace(second=0, microsecond=0))
    recs = [{"window_start": w, "type": None if typ == "<null-type>" else typ, "n_messages": len(g)}
            for (w, typ), g in m.groupby([minute, m.type.fillna("<null-type>")])]
    _check(T.stream_counts_per_minute(spark, folder), recs)


def test_ingest_relay_and_quarantine_rows(spark, capture):
    from tidemark.plans import table_jobs as T
    folder, frame = capture
    m = _msgs(frame)
    payload = ["id", "type", "message", "rawDatetime", "processId", "clientId"]
    want = [{c: r[c] for c in payload} for _, r in m.iterrows()]
    ingested = T.ingest_messages_to_table(spark, folder)
    assert ingested.where("processedDatetime IS NULL").count() == 0
    _check(ingested.select(*payload), want)
    relayed = T.relay_clean_messages(spark, folder).select(
        "id", "type", "message", "rawDatetime", "process_id", "client_id").toDF(*payload)
    _check(relayed, want)
    t = frame[(frame.topic == "bench.messages") & (frame.outcome == "rejected")]
    recs = [{"topic": r.topic, "kpartition": r.kpartition, "koffset": r.koffset,
             "broker_ts": r.broker_ts, "value": r.value, "reason": r.reason} for _, r in t.iterrows()]
    _check(R.quarantine_rejected_messages(spark, folder), recs)

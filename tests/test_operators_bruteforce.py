"""Custom operators checked against straightforward brute-force versions on generated rows."""

import datetime as dt
import json
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lockpulse.functions.ordinal import with_ordinal
from lockpulse.operators import attribution as at
from lockpulse.operators import clicks as ck
from lockpulse.sources import schemas


def test_ordinal_matches_row_number(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = 0 if rng.random() < 0.4 else rng.choice([1, 2, 3, None])  # group 0 is hot
        rows.append((i, group, rng.randint(0, 50), rng.choice([None, rng.randint(0, 9)])))
    df = spark.createDataFrame(rows, "id bigint, g int, a int, b int")
    order = [F.col("a").asc_nulls_first(), F.col("b").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.ordinal for r in with_ordinal(df, order, ["g"], num_partitions=7).collect()}
    want_w = Window.partitionBy("g").orderBy(*order)
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(want_w)).collect()}
    assert got == want
    flat = {r.id: r.ordinal for r in with_ordinal(df, order).collect()}
    flat_want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert flat == flat_want


def test_latest_send_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    keys = [("C1", 42, 1)] * 30 + [(f"C{rng.randint(1, 3)}", rng.randint(1, 5), rng.randint(1, 3)) for _ in range(40)]
    sends = []
    for c, u, l in keys:
        when = base + dt.timedelta(seconds=rng.randint(0, 20 * 86400))
        sends.append((c if rng.random() < 0.8 else c.lower(), u, l, when if rng.random() > 0.05 else None))
    requests = []
    for i in range(400):
        c, u, l = rng.choice(keys)
        if rng.random() < 0.3 and sends:
            s = rng.choice([x for x in sends if x[3] is not None])
            c, u, l, when = s[0], s[1], s[2], s[3]  # exactly at a send time
        else:
            when = base + dt.timedelta(seconds=rng.randint(-86400, 22 * 86400))
        requests.append((i, c.lower(), u, l, when))
    sdf = spark.createDataFrame(sends, "campaign_id string, user_id bigint, lock_id bigint, sent_at timestamp")
    rdf = spark.createDataFrame(requests, "request_id bigint, campaign_id string, user_id bigint, lock_id bigint, received_at timestamp")
    for bucket in (3600, 86400, 10 * 86400):
        got = {r.request_id: r.sent_at for r in at.latest_send(rdf, sdf, bucket_seconds=bucket).collect()}
        for rid, c, u, l, when in requests:
            cands = [s[3] for s in sends if s[0].lower() == c and s[1] == u and s[2] == l and s[3] is not None and s[3] <= when]
            assert got[rid] == (max(cands) if cands else None), (bucket, rid)


def test_check_body_rules(spark):
    uuid = "43a09aac-acfb-4a52-babb-00f757ccf87d"
    good = lambda **kw: json.dumps({"campaignId": uuid, "userId": 12, "lockId": 13, **kw})
    # Request bodies below are made up for the test.
    cases = [
        (1, good(), None, (uuid, 12, 13)),
        (2, json.dumps({"lockId": "13", "userId": "12", "campaignId": uuid.upper(), "x": [1]}), None, (uuid, 12, 13)),
        (3, '{"campaignId": "%s", "userId": 12.0, "lockId": 1.3e1}' % uuid, None, (uuid, 12, 13)),
        (4, good(userId=0), "missing_parameter", None),
        (5, good(userId="0"), "missing_parameter", None),
        (6, good(userId=""), "missing_parameter", None),
        (7, good(userId=None), "missing_parameter", None),
        (8, good(userId=False), "missing_parameter", None),
        (9, json.dumps({"campaignId": uuid, "userId": 12}), "missing_parameter", None),
        (10, good(userId=12.5), "invalid_parameter", None),
        (11, good(userId="12a"), "invalid_parameter", None),
        (12, good(userId="-12"), "invalid_parameter", None),
        (13, good(userId=True), "invalid_parameter", None),
        (14, good(userId="99999999999999999999"), "invalid_parameter", None),
        (15, good(campaignId="nope"), "invalid_parameter", None),
        (16, good(campaignId=5), "invalid_parameter", None),
        (17, '{"campaignId": "%s", "userId": 1' % uuid, "malformed_body", None),
        (18, None, "malformed_body", None),
        (19, "[1, 2]", "malformed_body", None),
        (20, '"text"', "malformed_body", None),
        (21, good(userId=-0.0), "missing_parameter", None),
        (22, good(lockId="0012"), None, (uuid, 12, 12)),
        (23, good(campaignId=""), "missing_parameter", None),
        (24, "  " + good() + "\n", None, (uuid, 12, 13)),
    ]
    rows = [(rid, body, dt.datetime(2026, 2, 1)) for rid, body, _, _ in cases]
    rows.append(rows[0])  # a captured copy of request 1
    df = spark.createDataFrame(rows, schemas.CHECK_REQUESTS)
    got = {r.request_id: r for r in at.validate_checks(df).collect()}
    assert len(got) == len(cases)
    for rid, _, reason, ids in cases:
        r = got[rid]
        assert r.reject_reason == reason, rid
        assert ((r.campaign_id, r.user_id, r.lock_id) if ids else (r.campaign_id, r.user_id, r.lock_id)) == (ids or (None, None, None)), rid


def test_click_paths(spark):
    cid = "43a09aac-acfb-4a52-babb-00f757ccf87d"
    campaigns = spark.createDataFrame([(cid, "battery_reminder", None, None, 30, 0, 0, "completed")], schemas.NOTIFICATION_CAMPAIGNS)
    users = spark.createDataFrame([(12, "n", "e", None), (42, "n", "e", None)], schemas.USERS)
    # Captured requests below are made up for the test.
    cases = [
        (1, f"/track-click/{cid}/12", None, "::ffff:1.2.3.4", None, ("12", "::ffff:1.2.3.4")),
        (2, f"/track-click/{cid.upper()}/12abc", "198.51.100.7, 10.0.0.1", "r", None, ("12", "198.51.100.7")),
        (3, f"/track-click/{cid.replace('-', '%2D')}/42/", "", "r", None, ("42", "r")),
        (4, f"/track-click/{cid}/42?src=push", " ", "r", None, ("42", "r")),
        (5, f"/track-click/{cid}/-5", None, "r", "bad_path", None),
        (6, f"/track-click/{cid}", None, "r", "bad_path", None),
        (7, f"/track-click/{cid[:-4]}/12", None, "r", "bad_path", None),
        (8, f"/track-click/{cid}/", None, "r", "bad_path", None),
        (9, "/track-click/00000000-0000-4000-8000-000000000000/12", None, "r", "unknown_campaign", None),
        (10, f"/track-click/{cid}/0", None, "r", "unknown_user", None),
        (11, f"/track-click/{cid}/777", None, "r", "unknown_user", None),
        (12, f"/other/{cid}/12", None, "r", "bad_path", None),
        (13, "/track-click/00000000-0000-4000-8000-000000000000/abc", None, "r", "bad_path", None),
        (14, f"/track-click/{cid}/12%zz", None, "r", None, ("12", "r")),
    ]
    rows = [(rid, path, xff, remote, "ua", dt.datetime(2026, 2, 2)) for rid, path, xff, remote, _, _ in cases]
    rows.append(rows[1])  # a captured copy
    df = spark.createDataFrame(rows, schemas.CLICK_REQUESTS)
    accepted, rejected = ck.ingest_clicks(df, campaigns, users)
    acc = {r.id: r for r in accepted.collect()}
    rej = {r.request_id: r.reject_reason for r in rejected.collect()}
    assert set(acc) | set(rej) == {c[0] for c in cases} and not set(acc) & set(rej)
    for rid, _, _, _, reason, want in cases:
        if reason:
            assert rej[rid] == reason, rid
        else:
            assert (str(acc[rid].user_id), acc[rid].ip_address, acc[rid].campaign_id) == (want[0], want[1], cid), rid

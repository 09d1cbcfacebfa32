"""Text rules against plain-Python versions of the same rules, over generated inputs.

All paths and bodies here are made up for the test.
"""

import datetime as dt
import json
import re
import urllib.parse

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lockpulse.operators import attribution, clicks
from lockpulse.sources import schemas

CID = "43a09aac-acfb-4a52-babb-00f757ccf87d"
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
LONG_MAX = 2**63 - 1


def python_path_rule(path):
    p = path.split("?", 1)[0]
    if p.endswith("/"):
        p = p[:-1]
    m = re.fullmatch(r"/track-click/([^/]*)/([^/]*)", p)
    if not m:
        return None
    campaign = urllib.parse.unquote(m.group(1))
    user = urllib.parse.unquote(m.group(2))
    digits = re.match(r"[0-9]+", user)
    if not UUID.fullmatch(campaign) or not digits:
        return None
    return campaign.lower(), int(digits.group(0))


campaign_part = st.sampled_from([CID, CID.upper(), CID.replace("-", "%2D"), CID[:-3], "", "x" * 36, CID + "z"])
user_part = st.sampled_from(["12", "12abc", "0012", "-5", "", "abc", "7%2D1", "123456789012"])
extra = st.sampled_from(["", "/", "?src=push", "/?a=b", "//", "/x"])
prefix = st.sampled_from(["/track-click/", "/track-click//", "/other/", "track-click/"])


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(parts=st.lists(st.tuples(prefix, campaign_part, user_part, extra), min_size=1, max_size=40))
def test_click_paths_match_python_rule(spark, parts):
    paths = [f"{p}{c}/{u}{e}" for p, c, u, e in parts]
    campaigns = spark.createDataFrame([(CID, "battery_reminder", None, None, 30, 0, 0, "completed")], schemas.NOTIFICATION_CAMPAIGNS)
    users = spark.createDataFrame([(u, None, None, None) for u in (12, 7, 123456789012)], schemas.USERS)
    rows = [(i, path, None, "r", "ua", dt.datetime(2026, 2, 2)) for i, path in enumerate(paths)]
    accepted, rejected = clicks.ingest_clicks(spark.createDataFrame(rows, schemas.CLICK_REQUESTS), campaigns, users)
    acc = {r.id: (r.campaign_id, r.user_id) for r in accepted.collect()}
    rej = {r.request_id: r.reject_reason for r in rejected.collect()}
    for i, path in enumerate(paths):
        want = python_path_rule(path)
        if want is None:
            assert rej.get(i) == "bad_path", path
        elif want[0] != CID:
            assert rej.get(i) == "unknown_campaign", path
        elif want[1] not in (12, 7, 123456789012):
            assert rej.get(i) == "unknown_user", path
        else:
            assert acc.get(i) == want, path


def python_body_rule(body):
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        return "malformed_body", None
    if not isinstance(obj, dict):
        return "malformed_body", None
    values = [obj.get(k, None) for k in ("campaignId", "userId", "lockId")]

    def falsy(v):
        return v is None or v is False or v == "" or v == "0" or (not isinstance(v, bool) and isinstance(v, (int, float)) and v == 0)

    if any(falsy(v) for v in values):
        return "missing_parameter", None

    def as_id(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v if -(2**63) <= v <= LONG_MAX else None
        if isinstance(v, float):
            return int(v) if v.is_integer() and abs(v) < 9.223372036854775807e18 else None
        if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
            return int(v) if int(v) <= LONG_MAX else None
        return None

    c = values[0].lower() if isinstance(values[0], str) and UUID.fullmatch(values[0]) else None
    u, l = as_id(values[1]), as_id(values[2])
    if c is None or u is None or l is None:
        return "invalid_parameter", None
    return None, (c, u, l)


id_values = st.one_of(
    st.integers(-5, 10**6), st.sampled_from([0, 12.0, 12.5, -0.0, 1e3, True, False, None, "", "0", "12", "00", "-3", "1a", 2**63, 2**63 - 1]),
)
campaign_values = st.sampled_from([CID, CID.upper(), "", "0", None, 5, False, "not-a-uuid", CID[:-1]])


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(items=st.lists(st.tuples(campaign_values, id_values, id_values, st.booleans(), st.integers(0, 3)), min_size=1, max_size=40))
def test_check_bodies_match_python_rule(spark, items):
    bodies = []
    for c, u, l, drop_lock, shape in items:
        obj = {"campaignId": c, "userId": u}
        if not drop_lock:
            obj["lockId"] = l
        text = json.dumps(obj, indent=2 if shape == 1 else None)
        if shape == 2:
            text = text[: max(1, len(text) // 2)]
        if shape == 3:
            text = json.dumps([obj])
        bodies.append(text)
    rows = [(i, b, dt.datetime(2026, 2, 1)) for i, b in enumerate(bodies)]
    got = {r.request_id: r for r in attribution.validate_checks(spark.createDataFrame(rows, schemas.CHECK_REQUESTS)).collect()}
    for i, body in enumerate(bodies):
        reason, ids = python_body_rule(body)
        r = got[i]
        assert r.reject_reason == reason, body
        assert ((r.campaign_id, r.user_id, r.lock_id) == ids) if ids else (r.user_id is None), body

"""Decoding page-view messages, the quarantine, publishing, and the per-province counts."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pytest

from tests.test_lateness import brute_force
from tidewater.functions.pagelog import with_decoded_page_view
from tidewater.plans import pagelog
from tidewater.sources.tables import read_table

NUMBER = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\Z")
STRINGS = {"apptype": "app_type", "pagename": "page_name", "province": "province", "sex": "sex"}
KNOWN = {"apptype", "pagename", "price", "province", "sex", "time"}


class Pairs(list):
    """The fields of a JSON object, repeated names included."""


def decode_rule(value):
    """Plain-Python statement of what is decodable; returns a dict or None."""
    if value is None or value == "":
        return None
    try:
        obj = json.loads(value, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)), object_pairs_hook=Pairs)
    except ValueError:
        return None
    if not isinstance(obj, Pairs):
        return None
    fields = {}
    for k, v in obj:
        name = k.lower()
        if name in KNOWN and name in fields:
            return None
        fields[name] = v
    t = fields.get("time")
    if isinstance(t, bool) or t is None:
        return None
    if isinstance(t, int):
        pass
    elif isinstance(t, str) and re.fullmatch(r"-?[0-9]+", t):
        t = int(t)
    else:
        return None
    if not -(2**63) <= t < 2**63:
        return None
    p = fields.get("price")
    if p is None:
        price = None
    elif isinstance(p, bool):
        return None
    elif isinstance(p, (int, float)):
        price = float(p)
    elif isinstance(p, str) and NUMBER.match(p):
        price = float(p)
    else:
        return None
    if price is not None and (math.isnan(price) or math.isinf(price)):
        return None
    out = {"price": price, "event_time_ms": t}
    for name, column in STRINGS.items():
        v = fields.get(name)
        if v is not None and not isinstance(v, str):
            return None
        out[column] = v
    return out


# Made-up page-view bodies, some deliberately malformed.
CASES = [
    '{"appType":"ios","pageName":"home","price":0.5,"province":"北京","sex":"女","time":1000}',
    '{"time":"2000","price":"0.25","Province":" 山东 ","extra":[1,2]}',
    '{"time": 3000 , "price" : 1}',
    '{"time":null,"province":"x"}',
    '{"province":"x"}',
    '{"time":1.5}',
    '{"time":"12a"}',
    '{"time":1,"price":"cheap"}',
    '{"time":1,"price":true}',
    '{"time":1,"appType":5}',
    '{"time":1,"sex":null,"price":null}',
    '{"time":99999999999999999999}',
    '[{"time":1}]',
    '{"time":1',
    "not json",
    "",
    None,
    '{"time":1,"TIME":2}',
    '{"time":1,"extra":1,"EXTRA":2}',
    '{"time":1,"a":1,"a":2}',
    '  {"time":7}  ',
    '{"time":1} junk',
    '{"time":1}{"time":2}',
    '{"time":1}]',
    '{"time":1},{"time":2}',
    '{"time":1},0] junk',
    '{"time":1},0]',
    '{"time":1}} junk',
    '{"time":1},"x":{}',
    '{"time":1,"a":"]"}',
    '{"time":1,"time":1}',
    "{'time':1}",
    '{"time":1,"a":NaN}',
    '{"time":"5\\n"}',
    '{"time":1,"price":"1.5\\n"}',
    '{"time":1000.0}',
    '{"time":1e3}',
    '{"time":9223372036854775807}',
    '{"time":-9223372036854775808}',
]


def test_decode_cases(spark):
    rows = spark.createDataFrame([(v,) for v in CASES], "value string")
    rows = with_decoded_page_view(rows, out_col="d").collect()
    for r in rows:
        want = decode_rule(r.value)
        if want is None:
            assert r.d.reject_reason is not None, r.value
        else:
            assert r.d.reject_reason is None, (r.value, r.d.reject_reason)
            assert {k: r.d[k] for k in want} == want, r.value


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_and_rejects_split_every_record(spark, request, folder):
    tables = request.getfixturevalue(folder)
    msgs = {(r.topic, r.kafka_partition, r.kafka_offset): r for r in read_table(spark, tables, "page_log_msgs").collect()}
    want_views = {}
    want_rejects = set()
    for (_, p, o), r in msgs.items():
        d = decode_rule(r.value)
        if d is None:
            want_rejects.add((p, o))
        else:
            want_views[(p, o)] = d
    views = {(r.kafka_partition, r.kafka_offset): r for r in pagelog.page_log_ingest(spark, tables).collect()}
    rejects = {(r.kafka_partition, r.kafka_offset): r for r in pagelog.page_log_rejects(spark, tables).collect()}
    assert set(views) == set(want_views)
    assert set(rejects) == want_rejects
    for key, d in want_views.items():
        assert {k: views[key][k] for k in d} == d
        assert views[key].event_ts is not None
    assert all(r.value == msgs[("page-views", *k)].value for k, r in rejects.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_publish_round_trips(spark, request, folder):
    tables = request.getfixturevalue(folder)
    published = pagelog.page_log_publish(spark, tables)
    views = pagelog.page_log_ingest(spark, tables)
    back = with_decoded_page_view(published, "message", "d").select("kafka_partition", "kafka_offset", "d", "message")
    joined = back.join(views, ["kafka_partition", "kafka_offset"]).collect()
    assert len(joined) == views.count() == published.count()
    for r in joined:
        assert r.d.reject_reason is None
        for field in ["app_type", "page_name", "price", "province", "sex", "event_time_ms"]:
            assert r.d[field] == r[field]
        keys = list(json.loads(r.message))
        assert keys == sorted(keys) and " " not in r.message.replace(r.province or "", "").replace(r.app_type or "", "").replace(r.page_name or "", "").replace(r.sex or "", "")
        assert all(json.loads(r.message)[k] is not None for k in keys)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_late_rows_and_counts_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    views = sorted(
        pagelog.page_log_ingest(spark, tables).collect(), key=lambda r: (r.arrival_ts, r.kafka_partition, r.kafka_offset)
    )
    labels = brute_force([((r.kafka_partition, r.kafka_offset), r.event_time_ms) for r in views])
    late = {(r.kafka_partition, r.kafka_offset): (r.watermark_ms, r.status) for r in pagelog.page_log_late_rows(spark, tables).collect()}
    assert late == labels
    windows = Counter()
    all_time, kept = Counter(), Counter()
    for r in views:
        status = labels[(r.kafka_partition, r.kafka_offset)][1]
        all_time[r.province] += 1
        if status != "dropped":
            kept[r.province] += 1
            windows[(r.event_time_ms - r.event_time_ms % 10_000, r.province)] += 1
    got = {
        (int(r.window_start.timestamp() * 1000), r.province): r.views
        for r in pagelog.province_window_count(spark, tables).collect()
    }
    assert got == dict(windows)
    running = {r.province: (r.views, r.total_views) for r in pagelog.province_running_count(spark, tables).collect()}
    assert running == {p: (n, len(views)) for p, n in all_time.items()}
    reconcile = {r.province: (r.all_time, r.windowed, r.dropped) for r in pagelog.province_count_reconcile(spark, tables).collect()}
    assert reconcile == {p: (n, kept[p], n - kept[p]) for p, n in all_time.items()}

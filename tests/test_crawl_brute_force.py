"""Crawl jobs without reference SQL, checked against a plain-Python reading of the responses."""

import json
import math
from collections import Counter, OrderedDict

import pandas as pd
import pytest

from stationlake.plans import crawl, models


def _items(body):
    """Python statement of the unwrap rule: (pos, item or None when rejected, unwrapped)."""
    try:
        doc = json.loads(body, object_pairs_hook=OrderedDict)
    except ValueError:
        return []
    if not isinstance(doc, dict):
        return []
    if "features" in doc:
        items = doc["features"] or []
    else:
        items = [doc]
    if not items:
        return []
    first = items[0].get("properties") if isinstance(items[0], dict) else None
    unwrapped = isinstance(first, dict) and len(first) > 0
    out = []
    for pos, it in enumerate(items):
        if unwrapped:
            props = it.get("properties") if isinstance(it, dict) else None
            out.append((pos, props if isinstance(props, dict) else None, True))
        else:
            out.append((pos, it, False))
    return out


def _responses(data_dir):
    return pd.read_parquet(f"{data_dir}/api_responses.parquet")


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v) else None


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_unwrap_items(spark, data_dir):
    want = {}
    for r in _responses(data_dir).itertuples():
        if r.status != 200:
            continue
        for pos, item, unwrapped in _items(r.body):
            if item is not None:
                want[(r.response_id, pos)] = (json.loads(json.dumps(item)), unwrapped)
    got = {(r.response_id, r.pos): (json.loads(r.item), r.unwrapped)
           for r in crawl.unwrap_response_items(spark, data_dir).collect()}
    assert got == want


def test_source_records(spark, data_dir):
    resp = _responses(data_dir)
    stations, offices, obs = Counter(), Counter(), {}
    for r in resp.itertuples():
        if r.status != 200:
            continue
        for pos, item, unwrapped in _items(r.body):
            if item is None:
                continue
            if r.kind == "stations":
                elev = item.get("elevation")
                stations[(r.response_id, pos, item.get("stationIdentifier"), item.get("name"), item.get("county"),
                          _num(elev.get("value")) if isinstance(elev, dict) else None)] += 1
            if r.kind == "office":
                addr = item.get("address")
                offices[(r.response_id, item.get("id"), item.get("name"),
                         json.dumps(addr, sort_keys=True) if addr is not None else None)] += 1
            if r.kind == "observations" and unwrapped:
                obs[(r.response_id, pos)] = item
    got_st = Counter(tuple(x) for x in crawl.source_stations(spark, data_dir).collect())
    assert got_st == stations
    got_of = Counter((x.response_id, x.id, x.name,
                      json.dumps(json.loads(x.address), sort_keys=True) if x.address else None)
                     for x in crawl.source_offices(spark, data_dir).collect())
    assert got_of == offices
    enc = {(x.response_id, x.pos): x for x in crawl.encode_nested_cells(spark, data_dir).collect()}
    assert set(enc) == set(obs)
    for key, item in obs.items():
        for field in ("elevation", "temperature", "windSpeed", "relativeHumidity"):
            cell = enc[key][field]
            want = item.get(field)
            if want is None:
                assert cell is None
            else:
                assert list(json.loads(cell, object_pairs_hook=OrderedDict).items()) == list(want.items())
    typed = {(x.response_id, x.pos): x for x in crawl.source_observations(spark, data_dir).collect()}
    assert set(typed) == set(obs)
    for key, item in obs.items():
        t = item.get("temperature")
        assert typed[key].tempInDegC == (_num(t.get("value")) if isinstance(t, dict) else None)
        assert typed[key].stationId == (item.get("station") or "").rsplit("/", 1)[-1] or None


def test_run_health(spark, data_dir):
    resp = _responses(data_dir)
    runs = pd.read_parquet(f"{data_dir}/crawl_runs.parquet")
    got = {r.run_id: r for r in crawl.crawl_run_health(spark, data_dir).collect()}
    assert set(got) == set(runs.run_id)
    for run in runs.itertuples():
        mine = resp[resp.run_id == run.run_id]
        ok = mine[mine.status == 200]
        items = [len([i for i in _items(b) if i[1] is not None]) for b in ok.body]
        empty = sum(1 for k, b in zip(ok.kind, ok.body) if k == "observations" and not _items(b))
        g = got[run.run_id]
        assert (g.requests, g.failed, g.records, g.empty) == (len(mine), int((mine.status != 200).sum()),
                                                              sum(items), empty)


def test_ingest_counts(spark, data_dir):
    resp = _responses(data_dir)
    run = resp[resp.run_id == 2026032501]
    want = {}
    for kind, entity in (("stations", "station"), ("county", "county"), ("office", "office"),
                         ("observations", "observation")):
        rows = run[run.kind == kind]
        records = rejected = 0
        for r in rows.itertuples():
            if r.status != 200:
                rejected += 1
                continue
            for _, item, _ in _items(r.body):
                if item is None:
                    rejected += 1
                else:
                    records += 1
        want[entity] = (records, rejected)
    got = {r.entity: (r.records, r.rejected) for r in crawl.ingest_daily_crawl(spark, data_dir).collect()}
    assert got == want


def test_backfill_days(spark, data_dir):
    resp = _responses(data_dir)
    runs = pd.read_parquet(f"{data_dir}/crawl_runs.parquet")
    want = {}
    for day, g in runs.groupby("target_day"):
        ok = g[g.status == "success"].sort_values("run_ts")
        if ok.empty:
            want[day] = (None, 0)
            continue
        run_id = int(ok.iloc[-1].run_id)
        mine = resp[(resp.run_id == run_id) & (resp.kind == "observations") & (resp.status == 200)]
        want[day] = (run_id, sum(1 for b in mine.body for _, item, _ in _items(b) if item is not None))
    got = {r.target_day: (r.run_id, r.records) for r in crawl.backfill_observation_days(spark, data_dir).collect()}
    assert got == want


def test_union_of_station_batches(spark, data_dir):
    landing = pd.read_parquet(f"{data_dir}/station_landing.parquet")
    want = Counter(("landing", r.stationIdentifier, r.name, r.county, r.elevation, None)
                   for r in landing.itertuples())
    for r in _responses(data_dir).itertuples():
        if r.status != 200 or r.kind != "stations":
            continue
        for _, item, _ in _items(r.body):
            if item is not None:
                want[("api", item.get("stationIdentifier"), item.get("name"), item.get("county"), None,
                      r.response_id)] += 1
    got = Counter(tuple(x) for x in crawl.union_station_batches(spark, data_dir).collect())
    assert got == want


def test_align_to_first_record(spark, data_dir):
    items = []
    for r in _responses(data_dir).sort_values("response_id").itertuples():
        if r.status == 200 and r.kind == "stations":
            items += [(r.response_id, pos, item) for pos, item, _ in _items(r.body) if item is not None]
    items.sort(key=lambda x: (x[0], x[1]))
    keys = list(items[0][2].keys())
    got = models.align_records_to_first(spark, data_dir)
    assert got.columns == ["response_id", "pos", *keys]
    rows = {(r["response_id"], r["pos"]): r for r in got.collect()}
    assert len(rows) == len(items)
    for rid, pos, item in items:
        for k in keys:
            cell = rows[(rid, pos)][k]
            if k not in item or item[k] is None:
                assert cell is None
            elif isinstance(item[k], (dict, list)):
                assert json.loads(cell) == json.loads(json.dumps(item[k]))
            elif isinstance(item[k], str):
                assert cell == item[k]
            else:
                assert float(cell) == float(item[k])

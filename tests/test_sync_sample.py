"""sync_batch outcomes on the sample tables, recomputed in plain Python."""

from __future__ import annotations

import json

from paylake import jobs
from paylake.tables import Tables


def python_pages(pages):
    """Per resource: ok and the used records in order (page rules written out plainly)."""
    by_res = {}
    for p in pages:
        by_res.setdefault(p.resource_id, []).append(p)
    out = {}
    for res, ps in by_res.items():
        ps.sort(key=lambda p: p.page_offset)
        limit0 = ps[0].page_limit
        parsed, records, prev, reason, short = [], [], None, None, False
        for idx, p in enumerate(ps):
            try:
                doc = json.loads(p.payload)
            except ValueError:
                reason = "bad_json"
                break
            recs = doc.get("result", {}).get("records") if isinstance(doc, dict) and isinstance(
                doc.get("result"), dict) else None
            if not isinstance(doc, dict) or doc.get("success") is not True:
                reason = "not_success"
                break
            if not isinstance(recs, list):
                reason = "no_records"
                break
            if len(recs) > p.page_limit:
                reason = "too_long"
                break
            if len(recs) == limit0 and prev is not None and recs == prev:
                reason = "repeated_page"
                break
            if p.page_offset != idx * limit0:
                reason = "missing_page"
                break
            records.extend(recs)
            prev = recs
            if len(recs) < limit0:
                short = True
                break
        if reason is None and not short:
            reason = "missing_page"
        out[res] = records if reason is None else None
    return out


def python_version(payload: str):
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(doc, dict) or doc.get("success") is not True or not isinstance(doc.get("result"), dict):
        return None
    for key in ("last_modified", "metadata_modified"):
        v = doc["result"].get(key)
        if isinstance(v, str) and v.strip():
            return v.strip()
    return None


def test_merge_records_match_python(spark, sf001):
    t = Tables(spark, sf001)
    as_of = jobs.landing_time(t)
    valid = sorted(jobs.validate_rows(spark, sf001).collect(), key=lambda r: (r.resource_id, r.position))
    existing = {r.content_key: r for r in t.salary_records.collect()}
    latest, first = {}, {}
    for r in valid:
        latest[r.content_key] = r
        first.setdefault(r.content_key, r.resource_id)
    next_id = max(r.record_id for r in existing.values())
    expected = {}
    for k, r in existing.items():
        if k in latest:
            s = latest[k]
            expected[k] = (r.record_id, s.first_name, s.last_name, s.job_title, s.employer, r.year, r.salary_cents,
                           r.created_at, as_of, as_of)
        else:
            expected[k] = (r.record_id, r.first_name, r.last_name, r.job_title, r.employer, r.year, r.salary_cents,
                           r.created_at, r.last_seen_at, r.updated_at)
    for k in sorted((k for k in latest if k not in existing), key=lambda k: (first[k], k)):
        next_id += 1
        s = latest[k]
        expected[k] = (next_id, s.first_name, s.last_name, s.job_title, s.employer, s.year, s.salary_cents,
                       as_of, as_of, None)
    got = {r.content_key: (r.record_id, r.first_name, r.last_name, r.job_title, r.employer, r.year, r.salary_cents,
                           r.created_at, r.last_seen_at, r.updated_at)
           for r in jobs.merge_records(spark, sf001).collect()}
    assert got == expected


def test_api_records_text_matches_python_json(spark, sf001):
    t = Tables(spark, sf001)
    expected = {}
    for res, recs in python_pages(t.api_pages.collect()).items():
        for pos, rec in enumerate(recs or []):
            expected[(res, pos)] = json.dumps(rec, ensure_ascii=False, separators=(",", ":"))
    got = {(r.resource_id, r.position): r.record for r in jobs.api_records(spark, sf001).collect()}
    assert got == expected

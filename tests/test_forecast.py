"""The campaign forecast: held-out accuracy."""

from __future__ import annotations

import os

from salesboard import jobs


def test_forecast_tracks_the_final_totals(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    fc = jobs.campaign_total_forecast(spark, tables).collect()
    finals = {r["campaign_id"]: r["total_sales"] for r in
              jobs.config_campaign_reports(spark, tables).where("bucket = 'Total'").collect()}
    for cid in {r["campaign_id"] for r in fc}:
        rows = [r for r in fc if r["campaign_id"] == cid and r["forecast_sales"] is not None]
        span = max(r["elapsed_hour"] for r in rows)
        late = [r for r in rows if r["elapsed_hour"] >= span / 2]
        errors = [abs(r["forecast_sales"] - finals[cid]) / finals[cid] for r in late]
        # Held out: the campaign's own final total never enters its forecast.
        assert sum(errors) / len(errors) <= 0.15, (cid, sum(errors) / len(errors))
    clock = {r["run_id"]: r["local_now"] for r in jobs.refresh_run_clock(spark, tables).collect()}
    timed = sorted((r["campaign_id"], clock[r["run_id"]], r["elapsed_hour"], r["pace_sales"]) for r in fc if r["pace_sales"] is not None)
    steps = [(a, b) for a, b in zip(timed, timed[1:]) if a[0] == b[0]]
    # The pace follows the time of the refresh, also between two refreshes of one hour.
    assert all(a[3] <= b[3] + 1e-12 for a, b in steps)
    assert any(a[2] == b[2] and a[3] < b[3] for a, b in steps)

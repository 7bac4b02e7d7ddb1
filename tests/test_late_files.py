"""Streams whose files arrive newest first, one per batch, with a restart in between."""

import os

import pytest

from airtraffic import jobs
from airtraffic.sources.tables import read_table, work_dir
from airtraffic.streaming import common, listings, lookups

from .oracle import rows_of


def held(spark, sf):
    return read_table(spark, sf, "flights").select("created_at_ts").distinct()


def progress_of(out):
    """Where a stream keeps its checkpoint, beside its output."""
    return os.path.join(os.path.dirname(out), "progress")


STREAMS = {
    "bronze_ingest_stream": (lambda s, sf, *a: lookups.land_raw(s, *a), lambda spark, out: lookups.read_landed(spark, out).select(*LOOKUP_COLUMNS)),
    "stream_lookup_alerts": (lambda s, sf, *a: lookups.lookup_alerts(s, *a), lambda spark, out: spark.read.parquet(out)),
    "stream_silver_incremental": (lambda s, sf, *a: lookups.silver_stream(s, held(s.sparkSession, sf), *a), lookups.appended_per_run),
    "stream_airline_counts_hourly": (lambda s, sf, out, progress: lookups.live_lookups_by_hour(s, progress), lambda spark, out: lookups.hourly_live_counts(spark, progress_of(out))),
    "stream_flight_sessions": (lambda s, sf, out, progress: listings.track_sessions(s, progress), lambda spark, out: listings.flight_sessions(spark, progress_of(out))),
    "stream_tile_density_sliding": (lambda s, sf, *a: listings.tile_window_members(s, *a), listings.tile_density_sliding),
}
LOOKUP_COLUMNS = ["lookup_id", "run_ts", "flight_id", "fetched_at", "http_status", "error", "payload"]


@pytest.mark.parametrize("name", STREAMS)
def test_older_files_count_after_newer_ones(spark, data_dir, name):
    sf = os.path.join(data_dir, "odd")
    table = "flight_listings" if name in ("stream_flight_sessions", "stream_tile_density_sliding") else "detail_payloads"
    rows = read_table(spark, sf, table)
    cuts = [None, *rows.selectExpr("percentile_approx(run_ts, array(0.75, 0.5, 0.25))").first()[0], None]
    start, read = STREAMS[name]
    base = work_dir(spark, "late-files")
    for part, (to, since) in enumerate(zip(cuts, cuts[1:], strict=False)):
        chosen = rows if to is None else rows.where(rows.run_ts < to)
        chosen = chosen if since is None else chosen.where(chosen.run_ts >= since)
        chosen.coalesce(1).write.mode("append").parquet(f"{base}/in")
        if part:
            common.drain(lambda: start(common.table_stream(spark, f"{base}/in", 1), sf, f"{base}/out", f"{base}/progress"))
    assert rows_of(read(spark, f"{base}/out").collect()) == rows_of(getattr(jobs, name)(spark, sf).collect())

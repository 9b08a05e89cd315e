"""Stream jobs over two arriving files with copies split across micro-batches."""

import datetime as dt

from retail_kpi.operators import cleaning
from retail_kpi.plans.load import read_fact
from retail_kpi.streaming import feed as stream_feed
from retail_kpi.streaming import jobs
from tests.rows import edge_lines, frame, line


def test_fact_append_drops_copies_across_batches(spark, scratch):
    rows = edge_lines()
    first, second = rows[:1], rows[1:] + [line(12, extract_ts=dt.datetime(2025, 1, 2))]
    frame(spark, first).coalesce(1).write.parquet(scratch + "/feed")
    frame(spark, second).coalesce(1).write.mode("append").parquet(scratch + "/feed")
    stream = stream_feed.read_feed_stream(spark, scratch + "/feed", max_files_per_trigger=1)
    q = jobs.fact_append(stream, scratch + "/out", scratch + "/ckpt", trigger={"availableNow": True})
    q.awaitTermination()
    want = cleaning.build_fact(frame(spark, first + second)).collect()
    assert sorted(read_fact(spark, scratch + "/out").collect()) == sorted(want)
    # A restart with the same checkpoint adds nothing.
    stream = stream_feed.read_feed_stream(spark, scratch + "/feed", max_files_per_trigger=1)
    jobs.fact_append(stream, scratch + "/out", scratch + "/ckpt", trigger={"availableNow": True}).awaitTermination()
    assert read_fact(spark, scratch + "/out").count() == len(want)


def _deliver(spark, rows, folder):
    frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _run(job, spark, scratch, out, **kw):
    stream = stream_feed.read_feed_stream(spark, scratch + "/feed", max_files_per_trigger=1)
    job(stream, out, scratch + "/ckpt-" + job.__name__, trigger={"availableNow": True}, **kw).awaitTermination()


def test_restarts_resume_without_loss_or_repeats(spark, scratch):
    from retail_kpi.operators import kpis
    rows = edge_lines() + [line(12, "G", customer="Ann Ode", extract_ts=dt.datetime(2025, 1, 2)),
                           line(13, "G", customer="Ann Ode", profit=-3.0, extract_ts=dt.datetime(2025, 1, 2))]
    rows.sort(key=lambda r: r[16])
    half = len(rows) // 2
    _deliver(spark, rows[:half], scratch + "/feed")
    outs = {job: f"{scratch}/out-{job.__name__}" for job in (jobs.kpi_summary, jobs.monthly_trend, jobs.loss_alerts)}
    for job, out in outs.items():
        _run(job, spark, scratch, out)
    _deliver(spark, rows[half:], scratch + "/feed")
    for job, out in outs.items():
        _run(job, spark, scratch, out)
    fact = cleaning.build_fact(frame(spark, rows))
    assert spark.read.parquet(outs[jobs.kpi_summary]).collect() == kpis.kpi_summary(fact).collect()
    assert sorted(spark.read.parquet(outs[jobs.monthly_trend]).collect()) == sorted(kpis.monthly_trend(fact).collect())
    alerts = spark.read.parquet(outs[jobs.loss_alerts])
    assert alerts.count() == fact.filter("profit < 0").count() == alerts.distinct().count()


def test_hourly_intake_and_late_lines(spark, scratch):
    from pyspark.sql import functions as F
    t0 = dt.datetime(2024, 3, 1, 10, 15, 0)
    rows = [line(1, "A", order_date=dt.date(2024, 3, 1), sales=10.0, extract_ts=t0),
            line(1, "A", order_date=dt.date(2024, 3, 1), sales=10.0, extract_ts=t0),    # a copy counts as a line
            line(2, "A", order_date=dt.date(2024, 1, 2), sales=float("nan"), extract_ts=t0 + dt.timedelta(minutes=30)),
            line(3, "B", order_date=dt.date(2024, 1, 30), sales=5.25, extract_ts=t0 + dt.timedelta(hours=1)),
            line(4, "C", order_date=None, sales=1.0, extract_ts=t0 + dt.timedelta(hours=3))]
    _deliver(spark, rows[:3], scratch + "/feed")
    _deliver(spark, rows[3:], scratch + "/feed")
    _run(jobs.hourly_intake, spark, scratch, scratch + "/hourly")
    _run(jobs.late_lines, spark, scratch, scratch + "/late")
    hours = {r.window_start: (r.lines, r.orders, r.sales) for r in spark.read.parquet(scratch + "/hourly").collect()}
    # The last hour stays open: no later line has moved the watermark past it.
    assert hours == {dt.datetime(2024, 3, 1, 10): (3, 1, 20.0), dt.datetime(2024, 3, 1, 11): (1, 1, 5.25)}
    late = {r.row_id: r.delay_days for r in spark.read.parquet(scratch + "/late").collect()}
    assert late == {2: 59, 3: 31}
    assert spark.read.parquet(scratch + "/late").select(F.countDistinct("row_id")).first()[0] == 2

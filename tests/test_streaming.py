"""Each stream replayed from a table folder equals its batch twin; restarts change nothing."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.plans import clickstream, orders
from marketlens.sources.tables import Tables
from marketlens.streaming import jobs
from marketlens.streaming.runner import latest_from_log, run_updates, table_stream


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def split_tables(spark, sf_tiny, tmp_path_factory):
    """The same tables as folders of several files, whose order is not that of time."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("payments", "page_impressions"):
        getattr(Tables(spark, sf_tiny), name).repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.stream_deposit_velocity, jobs.stream_impressions, jobs.stream_recent_prices,
                                 jobs.stream_buybox_losses])
def test_tables_of_several_files_lose_no_rows(spark, sf_tiny, split_tables, job):
    assert rows(job(spark, split_tables)) == rows(job(spark, sf_tiny))


def test_sessions_match_a_plain_loop(spark, sf_small):
    events = Tables(spark, sf_small).page_impressions.select(
        "event_id", "user_id", "event_name", F.timestamp_millis("payload.event_timestamp").alias("at")).toPandas()
    events = events.drop_duplicates("event_id").dropna(subset=["user_id"]).sort_values(["user_id", "at"])
    expected = []
    for user, own in events.groupby("user_id"):
        number = (own["at"].diff() > pd.Timedelta(minutes=30)).cumsum()
        for _, session in own.groupby(number):
            expected.append((int(user), session["at"].iloc[0], session["at"].iloc[-1], len(session), int((session["event_name"] == "product_view").sum())))
    assert rows(jobs.stream_sessions(spark, sf_small)) == sorted(expected)


def test_price_windows_close_with_the_watermark(spark, sf_tiny):
    plan = jobs.recent_prices_stream(table_stream(spark, sf_tiny, "page_impressions"))._jdf.queryExecution().analyzed().toString()
    assert "window#" in plan and "-T" in plan.split("Aggregate", 1)[1].split("\n", 1)[0]


def test_velocity_restart_from_checkpoint(spark, sf_tiny, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_updates(jobs.velocity_stream(table_stream(spark, sf_tiny, "payments")), out, ck)
    first = rows(latest_from_log(spark, out, ["user_id", "day"]))
    run_updates(jobs.velocity_stream(table_stream(spark, sf_tiny, "payments")), out, ck)
    assert rows(latest_from_log(spark, out, ["user_id", "day"])) == first


def test_impressions_stream_equals_batch(spark, sf_tiny):
    got = jobs.stream_impressions(spark, sf_tiny)
    want = clickstream.impressions(Tables(spark, sf_tiny).page_impressions)
    assert rows(got) == rows(want.select(*got.columns))


def test_latest_items_stream_equals_batch(spark, sf_tiny):
    got = jobs.stream_latest_order_items(spark, sf_tiny)
    want = orders.cdc_latest(Tables(spark, sf_tiny).order_item_log)
    assert rows(got) == rows(want)


def test_recent_prices_stream_equals_batch(spark, sf_tiny):
    got = jobs.stream_recent_prices(spark, sf_tiny)
    want = jobs.recent_prices_batch(clickstream.impressions(Tables(spark, sf_tiny).page_impressions))
    assert rows(got) == rows(want.select(*got.columns))


def test_buybox_pairs_stream_equals_batch(spark, sf_small):
    got = jobs.stream_buybox_losses(spark, sf_small)
    want = jobs.buybox_pairs_batch(Tables(spark, sf_small).page_impressions)
    assert rows(got) == rows(want.select(*got.columns))


def test_older_update_never_replaces_newer(spark, tmp_path):
    import datetime as dt
    from marketlens.sources.schemas import SCHEMAS

    # made-up change-log rows for one order line
    t0 = dt.datetime(2024, 1, 1)
    img = lambda status, upd: (50000000001, 500000000, 1, 1, status, None, upd)
    batch1 = [(t0, "c", img("placed", t0)), (t0 + dt.timedelta(days=2), "u", img("shipped", t0 + dt.timedelta(days=2)))]
    batch2 = [(t0 + dt.timedelta(days=3), "u", img("placed", t0 + dt.timedelta(days=1)))]  # late and older
    src = tmp_path / "log"
    spark.createDataFrame(batch1, SCHEMAS["order_item_log"]).write.parquet(str(src / "a"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def stream():
        return spark.readStream.schema(SCHEMAS["order_item_log"]).option("recursiveFileLookup", "true") \
            .option("maxFilesPerTrigger", 1).parquet(str(src))

    run_updates(jobs.latest_items_stream(stream()), out, ck)
    spark.createDataFrame(batch2, SCHEMAS["order_item_log"]).write.parquet(str(src / "b"))
    run_updates(jobs.latest_items_stream(stream()), out, ck)
    final = latest_from_log(spark, out, ["order_item_id"]).collect()
    assert [r.status for r in final] == ["shipped"]

"""Published tables under stops and reruns, failing checks, landed files without a column, and merges by month."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tickertape.operators.quality import ChecksFailed
from tickertape.plans import jobs, pipeline
from tickertape.plans.incremental import merge_into
from tickertape.session import TABLES_SETTING, run_dir
from tickertape.sources.months import stored_months
from tickertape.sources.releases import Release, publish, published_tables, read_published
from tickertape.sources.tables import MissingColumns, landed_bars

from conftest import assert_same_rows, data_dir, duck


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_release_shows_all_its_tables_at_once(spark):
    root = run_dir(spark, "test-release")
    publish(spark.range(3), root, "kept")
    publish(spark.range(3), root, "replaced")
    release = Release(spark, root)
    release.write("replaced", spark.range(5))
    release.write("added", spark.range(1))
    assert set(published_tables(spark, root)) == {"kept", "replaced"}
    assert read_published(spark, root, "replaced").count() == 3
    release.commit()
    assert {t: read_published(spark, root, t).count() for t in published_tables(spark, root)} == {"kept": 3, "replaced": 5, "added": 1}


def test_a_stopped_refresh_leaves_the_last_one(spark, monkeypatch):
    root = run_dir(spark, "test-refresh")
    with pytest.raises(ChecksFailed):
        jobs.refresh_marts_run(spark, data_dir("odd"), root)
    stored = lambda: {t: rows(read_published(spark, root, t)) for t in published_tables(spark, root)}
    before = stored()
    assert set(before) == {"stock_prices", "fct_stock_prices", "dim_tickers", "quality_report"}
    with monkeypatch.context() as stop:
        stop.setattr(pipeline, "quality_report", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.refresh_marts_run(spark, data_dir("sf0.001"), root)
    assert stored() == before
    jobs.refresh_marts_run(spark, data_dir("odd"), root, fail=False)
    assert stored() == before


def test_failed_checks_end_the_run_with_all_of_them(spark):
    failing = jobs.quality_report(spark, data_dir("odd")).where("status = 'fail'").count()
    with pytest.raises(ChecksFailed) as error:
        jobs.quality_report(spark, data_dir("odd"), fail=True)
    assert len(error.value.failed) == failing > 1


def test_tables_stay_in_the_folder_of_the_setting(spark):
    root = run_dir(spark, "test-tables")
    spark.conf.set(TABLES_SETTING, root + "/")
    try:
        for folder in ("odd", "odd"):
            raw = jobs.ingest_raw_bars(spark, data_dir(folder))
            bars = jobs.upsert_current_bars(spark, data_dir(folder))
        jobs.quarantine_invalid_bars(spark, data_dir("odd"))
    finally:
        spark.conf.unset(TABLES_SETTING)
    assert set(published_tables(spark, root)) == {"stock_prices", "invalid_bars"}
    assert rows(read_published(spark, root, "stock_prices")) == rows(raw) == rows(jobs._raw(spark, data_dir("odd")))
    assert_same_rows(bars, duck(data_dir("odd"), pipeline.sql_text("current_bars")))


def test_a_landed_file_without_a_column_fails_the_load(spark):
    landed = run_dir(spark, "test-landed")
    bars = jobs._raw(spark, data_dir("odd")).limit(20)
    bars.write.parquet(landed)
    bars.withColumn("load_id", F.lit(None).cast("long")).write.mode("append").parquet(landed)
    assert landed_bars(spark, landed).count() == 40
    bars.drop("volume").write.mode("append").parquet(landed)
    with pytest.raises(MissingColumns, match="lacks volume"):
        landed_bars(spark, landed)


def test_a_merge_writes_only_the_months_of_its_batch(spark):
    table, raw = run_dir(spark, "test-merge"), jobs._raw(spark, data_dir("odd"))
    late = F.col("date") >= "2026-12-01"
    merge_into(spark, raw.where(~late), table)
    before = stored_months(spark, table)
    merged = merge_into(spark, raw.where(late), table)
    after = stored_months(spark, table)
    assert before.items() <= after.items() and set(after) - set(before) == {"2026-12-01"}
    assert rows(merged) == rows(pipeline.current_bars(raw))
    assert rows(merge_into(spark, raw.limit(0), table)) == rows(merged)

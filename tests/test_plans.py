"""Plan shape: built-in expressions only, pruned scans, pushed filters, limited windows."""

import contextlib
import io

from encore import tables
from encore.plans import daily_report as dr
from encore.plans import kpi_parts as kp
from encore.plans import roster_job as rj
from encore.sinks import kpi_store


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_report_runs_without_python_and_reads_two_play_columns(spark, sf001):
    text = plan(dr.daily_genre_kpis_job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "ReadSchema: struct<user_id:bigint,track_id:string>" in text
    assert "WindowGroupLimit" in text


def test_top_titles_use_a_window_group_limit(spark, sf001):
    assert "WindowGroupLimit" in plan(kp.top_3_songs_job(spark, sf001))


def test_roster_parsing_is_jvm_side(spark, sf001):
    text = plan(rj.crew_roster_messages_job(spark, sf001))
    assert "EvalPython" not in text


def test_lookup_pushes_the_date_filter_into_the_scan(spark, sf001):
    text = plan(kpi_store.lookup_kpis(tables.load(spark, sf001, "kpi_store"), "2024-01-15", "pop"))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(track_genre), EqualTo(date,2024-01-15)" in text


def test_store_lookup_prunes_to_one_month(spark, sf001):
    from encore.session import run_folder
    path = run_folder(spark, "test-plan-store")
    kpi_store.write_store(tables.load(spark, sf001, "kpi_store"), path)
    text = plan(kpi_store.lookup_kpis_in(spark, path, "2024-01-15", "pop"))
    assert "PartitionFilters: [isnotnull(month" in text and "(month#" in text and "= 2024-01)" in text

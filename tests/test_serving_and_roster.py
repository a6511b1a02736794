import os

import pytest

from encore.plans import roster_job as rj
from encore.plans import serving_jobs as sj
from tests.conftest import data_root
from tests.sql_check import assert_matches_sql

CASES = {
    "serving_rows": (sj.serving_rows_job, sj.SERVING_ROWS_SQL),
    "kpi_rejects": (sj.kpi_rejects_job, sj.KPI_REJECTS_SQL),
    "batch_stamp": (sj.batch_stamp_job, sj.BATCH_STAMP_SQL),
    "kpi_lookup": (sj.kpi_lookup_job, sj.KPI_LOOKUP_SQL),
    "csv_sink": (sj.csv_sink_job, sj.CSV_SINK_SQL),
    "catalog_scan": (sj.catalog_scan_job, sj.CATALOG_SCAN_SQL),
    "json_extract": (rj.json_extract_job, rj.JSON_EXTRACT_SQL),
    "explode_records": (rj.explode_records_job, rj.EXPLODE_RECORDS_SQL),
    "format_message": (rj.format_message_job, rj.FORMAT_MESSAGE_SQL),
    "crew_roster_messages": (rj.crew_roster_messages_job, rj.CREW_ROSTER_MESSAGES_SQL),
}

SCALES = os.environ.get("ENCORE_TEST_SCALES", "sf0.001").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    source = os.path.join(data_root(), scale)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, source), sql, source)

from encore.plans import daily_report as dr
from tests.sql_check import assert_matches_sql


def test_flagship_matches_sql(spark, sf01):
    n = assert_matches_sql(dr.daily_genre_kpis_job(spark, sf01), dr.DAILY_GENRE_KPIS_SQL, sf01)
    assert n > 0


def test_listen_day_variant_matches_sql(spark, sf01):
    assert_matches_sql(dr.daily_genre_kpis_by_listen_day_job(spark, sf01),
                       dr.DAILY_GENRE_KPIS_BY_LISTEN_DAY_SQL, sf01)


def test_matched_variant_matches_sql(spark, sf01):
    assert_matches_sql(dr.daily_genre_kpis_matched_job(spark, sf01), dr.DAILY_GENRE_KPIS_MATCHED_SQL, sf01)


def test_by_song_variant_matches_sql(spark, sf01):
    assert_matches_sql(dr.daily_genre_kpis_by_song_job(spark, sf01), dr.DAILY_GENRE_KPIS_BY_SONG_SQL, sf01)

"""The required-column report joins plays without the values that it only counts."""

from encore.operators import quality
from encore.plans import quality_checks
from encore.schemas import LISTENERS, PLAY_EVENTS, TRACKS


def test_presence_keeps_keys_and_counts(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, None), (None, "", 5)], "id int, text string, n int")
    flags = quality.presence(df, ["id"])
    assert flags.dtypes == [("id", "int"), ("text", "boolean"), ("n", "boolean")]
    names = ["n", "text", "id", "absent"]
    report = quality.required_columns_report(df, names).collect()
    assert quality.required_columns_report(flags, names).collect() == report
    assert [r.non_null_rows for r in report] == [1, 2, 2, None]


def test_report_joins_flags_only(spark, tmp_path, capsys):
    for name, schema in (("play_events", PLAY_EVENTS), ("listeners", LISTENERS), ("tracks", TRACKS)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    quality_checks.required_columns_report_job(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "isnotnull(artists" in plan and "isnotnull(user_name" in plan

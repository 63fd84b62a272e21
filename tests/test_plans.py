"""Physical plans: filters reach the scans, columns are pruned, no Python runs per row."""

from __future__ import annotations

from pitwall import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_collect_pushes_season_and_mode_filters_to_the_scan(spark, sf01):
    text = plan(jobs.collect_results(spark, sf01))
    assert "PushedFilters: [In(season, [2021,2022,2023]), In(mode_code, [R,S])" in text


def test_counting_scan_reads_only_key_columns(spark, sf01):
    text = plan(jobs.missing_session_skip(spark, sf01))
    assert "ReadSchema: struct<series_id:bigint,season:int,round_no:int,mode_code:string>" in text


def test_standings_read_few_columns(spark, sf01):
    text = plan(jobs.driver_season_points(spark, sf01))
    assert "ReadSchema: struct<series_id:bigint,season:int,round_no:int,mode_code:string,driver_id:string," \
           "points:double>" in text


def test_no_row_at_a_time_python(spark, sf01):
    for job in (jobs.collect_results, jobs.session_change_diff, jobs.missed_corrections,
                jobs.teammate_head_to_head, jobs.delivery_manifest_check, jobs.results_typed_read):
        text = plan(job(spark, sf01))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_fixed_reference_list_is_broadcast(spark, sf01):
    text = plan(jobs.team_name_variants(spark, sf01))
    assert "BroadcastHashJoin" in text

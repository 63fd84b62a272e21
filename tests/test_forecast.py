"""Forecasts and strengths against plain loops over small made-up seasons."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from pitwall import jobs
from pitwall.operators import forecast
from pitwall.schemas import LAKE_RESULTS, RACE_SESSIONS
from pitwall.sources.tables import Tables


def table(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def result(season, round_no, driver, team, place, **more):
    return {"series_id": 1, "season": season, "round_no": round_no, "mode_code": "R", "driver_id": driver, "team_id": team,
            "position": None if place is None else float(place), "classified_position": None if place is None else str(place), **more}


def test_features_know_only_earlier_races(spark):
    lake = table(spark, LAKE_RESULTS, [
        result(2022, 1, "a", "x", 1, grid_position=2.0), result(2022, 1, "b", "x", 2, grid_position=0.0),
        result(2022, 1, "b", "x", 2, grid_position=0.0),  # stored twice
        result(2022, 2, "a", "x", 1), result(2022, 2, "b", None, 1),  # two winners: none
        result(2023, 1, "a", "y", 2, grid_position=1.0), result(2023, 1, "b", "x", 1, grid_position=2.0)])
    rows = {(r.season, r.round_no, r.driver_id): (r.grid, r.driver_wins, r.team_wins, r.won)
            for r in forecast.race_features(lake).collect()}
    assert rows == {
        (2022, 1, "a"): (1.0, 0, 0, True), (2022, 1, "b"): (1.0, 0, 0, False),
        (2022, 2, "a"): (1.0, 1.0, 1.0, False), (2022, 2, "b"): (1.0, 0, 0, False),
        (2023, 1, "a"): (0.5, 0.5, 0, False), (2023, 1, "b"): (1.0, 0, 0.5, True)}


def test_forecast_weights_are_the_best_ones(spark, sf001):
    features = forecast.race_features(Tables(spark, sf001).lake_results).where("season <= 2023").cache()
    weights = np.array(forecast.learn_win_weights(features))
    races = [g for _, g in features.where("has_winner").toPandas().groupby(forecast.RACE)]
    assert races

    def loss(w):
        scores = [(g[forecast.FEATURES].to_numpy() @ w, g["won"].to_numpy()) for g in races]
        return sum(math.log(np.exp(s).sum()) - s[won][0] for s, won in scores) + w @ w / 2

    for k, shift in itertools.product(range(3), (-1e-3, 1e-3)):
        assert loss(weights) < loss(weights + shift * np.eye(3)[k])
    chances = jobs.race_win_forecast(spark, sf001).toPandas()
    assert np.allclose(chances.groupby(forecast.RACE)["p_win"].sum(), 1)


def test_forecast_of_an_empty_lake(spark):
    empty = forecast.race_features(table(spark, LAKE_RESULTS, []))
    assert forecast.learn_win_weights(empty) == [0, 0, 0]
    assert forecast.title_odds(table(spark, LAKE_RESULTS, []), table(spark, RACE_SESSIONS, [])).count() == 0
    assert forecast.driver_car_strength(table(spark, LAKE_RESULTS, [])).count() == 0


def test_title_odds_against_all_possible_seasons(spark):
    scores = {1: {"a": 10.0, "b": 8.0}, 2: {"a": 0.0, "b": 3.0, "c": 10.0}}
    lake = table(spark, LAKE_RESULTS, [result(2022, r, d, "x", None, points=p or None) for r, s in scores.items() for d, p in s.items()])
    schedule = table(spark, RACE_SESSIONS, [{"series_id": 1, "season": 2022, "round_no": r, "mode_code": "R"} for r in range(1, 6)])
    found = {(r.round_no, r.driver_id): r for r in forecast.title_odds(lake, schedule).collect()}
    assert set(found) == {(1, "a"), (1, "b"), (2, "a"), (2, "b"), (2, "c")}
    assert found[1, "a"].title_odds == 1 and found[1, "a"].rounds_left == 4
    shares = dict.fromkeys("abc", 0.0)
    for draws in itertools.product((1, 2), repeat=3):
        totals = {d: sum(scores[r].get(d, 0) for r in (1, 2, *draws)) for d in "abc"}
        best = [d for d in "abc" if totals[d] == max(totals.values())]
        for d in best:
            shares[d] += 1 / len(best) / 8
    for d, share in shares.items():
        assert found[2, d].title_odds == pytest.approx(share, abs=0.02)
    assert found[2, "b"].points == 11


def test_few_possible_seasons_are_all_played():
    """Two drivers who each won one of two rounds; three are left, so a has the most wins in half of all outcomes."""
    odds = forecast.play_out(np.array([[1.0, 0.0], [0.0, 1.0]]), 3)
    assert odds == pytest.approx([0.5, 0.5], abs=1e-12)
    times, chances = forecast.rounds_repeated(2, 3, 100)
    assert times.tolist() == [[0, 3], [1, 2], [2, 1], [3, 0]] and chances == pytest.approx([1 / 8, 3 / 8, 3 / 8, 1 / 8])


def test_strength_minimises_the_squares(spark, odd):
    rows = Tables(spark, odd).lake_results.where("mode_code = 'R' AND position IS NOT NULL AND team_id IS NOT NULL").select(
        *forecast.RACE, "driver_id", "team_id", "position").distinct().toPandas()
    found = forecast.driver_car_strength(Tables(spark, odd).lake_results).toPandas()
    series = rows["series_id"].iloc[0]
    observed = []
    for _, race in rows[rows["series_id"] == series].groupby(["season", "round_no"]):
        places = race["position"].to_numpy()
        for r in race.itertuples():
            if len(race) > 1:
                beaten = (places > r.position).sum() + ((places == r.position).sum() - 1) / 2
                observed.append((r.driver_id, (r.season, r.team_id), beaten / (len(race) - 1)))
    names = sorted({o[0] for o in observed}) + sorted({o[1] for o in observed})
    at = {name: k for k, name in enumerate(names)}
    design = np.zeros((len(observed) + len(names), len(names)))
    for k, (driver, car, _) in enumerate(observed):
        design[k, at[driver]] = design[k, at[car]] = 1
    design[len(observed):] = np.eye(len(names))
    wanted = np.linalg.lstsq(design, np.array([o[2] - 0.5 for o in observed] + [0.0] * len(names)), rcond=None)[0]
    own = found[found["series_id"] == series]
    assert len(own) == len(names)
    for r in own.itertuples():
        name = r.driver_id if r.kind == "driver" else (int(r.season), r.team_id)
        assert r.strength == pytest.approx(0.5 + wanted[at[name]], abs=1e-9)
        assert r.races == sum(name in o[:2] for o in observed)

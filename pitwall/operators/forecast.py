"""Estimates from race results: who will win a race or a title, and what a finish owes to the driver and to the car."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.schemas import KEY

SEASON = ["series_id", "season"]
RACE = [*SEASON, "round_no"]

#: What a race is forecast from: the place on the grid, and the shares of earlier races won by driver and team.
FEATURES = ["grid", "driver_wins", "team_wins"]

#: Seasons that are played out per round; the standard error of a chance is then at most 0.0036.
PLAYED = 20_000


# --- race wins -----------------------------------------------------------------

def race_features(lake: DataFrame) -> DataFrame:
    """One row per driver and race with ``FEATURES``, which use only what is known before the start, and ``won``.

    A race without a single row in first place has no winner, but still counts among the earlier races. Windows hold the
    races of one series, driver or team, which the calendar bounds.
    """
    rows = lake.where(F.col("mode_code") == "R").select(
        *RACE, "driver_id", "team_id", "grid_position", "classified_position").distinct()
    first = F.coalesce(F.col("classified_position") == "1", F.lit(False))
    races = rows.groupBy(*RACE).agg(F.count("*").alias("starters"), (F.count_if(first) == 1).alias("has_winner"))
    races = races.withColumn("earlier", F.row_number().over(Window.partitionBy("series_id").orderBy("season", "round_no")) - 1)
    rows = rows.join(races, RACE).withColumn("won", first & F.col("has_winner"))

    def share(*who: str) -> F.Column:
        before = Window.partitionBy("series_id", *who).orderBy("earlier").rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(F.col("won").cast("double")).over(before) / F.nullif("earlier", F.lit(0)), F.lit(0.0))

    grid = F.when(F.col("grid_position") >= 1, F.col("grid_position") / F.col("starters")).otherwise(1.0)
    team = F.when(F.col("team_id").isNull(), 0.0).otherwise(share("team_id"))
    return rows.select(*RACE, "driver_id", "has_winner", "won", grid.alias("grid"),
                       share("driver_id").alias("driver_wins"), team.alias("team_wins"))


def learn_win_weights(features: DataFrame, steps: int = 50) -> list[float]:
    """Weights of ``FEATURES`` that make the winners likeliest, less half the sum of their squares.

    Newton's method: every step sums the loss and its derivatives over all races with a winner, inside the tasks.
    ``features`` is read once per step, so it should be stored. Without any winner all weights are 0.
    """
    n = len(FEATURES)
    won = features.where("has_winner")
    races = won.groupBy(*RACE).agg(*(F.collect_list(F.col(c).cast("double")).alias(c) for c in [*FEATURES, "won"])).select(*FEATURES, "won")
    races = races.persist()

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + n + n * n)
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = np.stack([batch.column(k).flatten().to_numpy() for k in range(n)], 1)
                first = np.flatnonzero(batch.column(n).flatten().to_numpy())
                sizes = batch.column(n).value_lengths().to_numpy()
                starts = np.cumsum(sizes) - sizes
                score = x @ weights
                score -= np.repeat(np.maximum.reduceat(score, starts), sizes)
                odds = np.exp(score)
                all_odds = np.add.reduceat(odds, starts)
                p = odds / np.repeat(all_odds, sizes)
                mean = np.add.reduceat(p[:, None] * x, starts)
                total[0] += (np.log(all_odds) - score[first]).sum()
                total[1 : n + 1] += (mean - x[first]).sum(axis=0)
                total[n + 1 :] += ((p[:, None] * x).T @ x - mean.T @ mean).ravel()
            yield pa.RecordBatch.from_arrays([pa.array([k]) for k in total], [f"s{k}" for k in range(len(total))])

        schema = ", ".join(f"s{k} double" for k in range(1 + n + n * n))
        parts = races.mapInArrow(sums, schema).agg(*(F.coalesce(F.sum(f"s{k}"), F.lit(0.0)) for k in range(1 + n + n * n)))
        total = np.array(parts.first())
        return (total[0] + weights @ weights / 2, total[1 : n + 1] + weights, total[n + 1 :].reshape(n, n) + np.eye(n))

    weights = np.zeros(n)
    loss, slope, curve = evaluate(weights)
    for _ in range(steps):
        move = np.linalg.solve(curve, slope)
        if np.abs(move).max() < 1e-9:
            break
        better = evaluate(weights - move)
        while better[0] > loss + 1e-9 * abs(loss):
            move /= 2
            better = evaluate(weights - move)
        weights, (loss, slope, curve) = weights - move, better
    races.unpersist()
    return weights.tolist()


def store_weights(spark: SparkSession, weights: list[float], path: str) -> DataFrame:
    """Store learned weights as one row and return them as read back."""
    schema = ", ".join(f"w_{name} double" for name in FEATURES)
    spark.createDataFrame([tuple(weights)], schema).coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def win_chances(features: DataFrame, weights: DataFrame) -> DataFrame:
    """Each starter's chance to win, ``p_win``; the chances of a race add up to 1. ``weights`` has one row."""
    values = weights.first()
    score = sum(F.lit(values[f"w_{name}"]) * F.col(name) for name in FEATURES)
    race = Window.partitionBy(*RACE)
    odds = features.withColumn("odds", F.exp(score))
    return odds.select(*RACE, "driver_id", (F.col("odds") / F.sum("odds").over(race)).alias("p_win"))


# --- titles --------------------------------------------------------------------

@lru_cache(maxsize=64)
def rounds_repeated(past: int, rounds_left: int, played: int) -> tuple[np.ndarray, np.ndarray]:
    """How often the rounds left can repeat each past one, and each outcome's chance.

    Holds all outcomes if there are at most ``played``, else as many drawn at random. Every season with as many rounds
    shares them.
    """
    outcomes = math.comb(past + rounds_left - 1, rounds_left)
    if outcomes <= played:
        bars = np.array(list(combinations(range(past + rounds_left - 1), past - 1)), int).reshape(outcomes, past - 1)
        times = np.diff(bars, axis=1, prepend=-1, append=past + rounds_left - 1) - 1
        log_factorial = np.append(0.0, np.cumsum(np.log(np.arange(1, rounds_left + 1))))
        chances = np.exp(log_factorial[rounds_left] - log_factorial[times].sum(axis=1) - rounds_left * np.log(past))
    else:
        draws = np.random.default_rng(zlib.crc32(f"{past} {rounds_left}".encode()))
        times, chances = draws.multinomial(rounds_left, np.full(past, 1 / past), size=played), np.ones(played)
    return times.astype(np.min_scalar_type(rounds_left)), chances / chances.sum()


def play_out(scores: np.ndarray, rounds_left: int, played: int = PLAYED) -> np.ndarray:
    """Each driver's expected share of the title when every round left repeats a past one, each equally likely.

    ``scores`` has a row per past round and a column per driver. Equal totals share a title.
    """
    behind = scores[:, [scores.sum(axis=0).argmax()]] - scores
    chasing = behind.sum(axis=0) + rounds_left * behind.min(axis=0) < 1e-5  # all others can't catch the leader any more
    odds = chasing.astype(float)
    if chasing.sum() > 1:
        times, chances = rounds_repeated(len(scores), rounds_left, played)
        totals = np.round((1.0 + times) @ scores[:, chasing], 6)
        best = totals == totals.max(axis=1, keepdims=True)
        odds[chasing] = (chances / best.sum(axis=1)) @ best
    return odds


def title_odds(lake: DataFrame, sessions: DataFrame, played: int = PLAYED) -> DataFrame:
    """After every round of a season, each driver's points, the rounds left and the chance of the title.

    One task plays out a season from its drivers' points per round, which the calendar bounds. The draws depend only on
    the numbers of rounds past and left, so a run that is repeated gives the same chances.
    """
    points = lake.select(*KEY, "driver_id", "points").distinct().groupBy(*RACE, "driver_id").agg(
        F.sum(F.coalesce("points", F.lit(0.0))).alias("points"))
    rounds = sessions.groupBy(*SEASON).agg(F.collect_set("round_no").alias("scheduled"))
    scored = points.join(rounds, SEASON, "left")

    def play(season: pd.DataFrame) -> pd.DataFrame:
        series_id, year = int(season["series_id"].iloc[0]), int(season["season"].iloc[0])
        scheduled = season["scheduled"].iloc[0]
        table = season.pivot(index="round_no", columns="driver_id", values="points").sort_index()
        seen = table.notna().to_numpy().cumsum(axis=0) > 0
        scores = table.fillna(0.0).to_numpy()
        parts = []
        for at, round_no in enumerate(table.index):
            left = 0 if scheduled is None else int((np.asarray(scheduled) > round_no).sum())
            took_part = seen[at]
            past = scores[: at + 1, took_part]
            odds = play_out(past, left, played)
            parts.append(pd.DataFrame({
                "series_id": series_id, "season": year, "round_no": round_no, "driver_id": table.columns[took_part],
                "points": past.sum(axis=0), "rounds_left": left, "title_odds": odds}))
        return pd.concat(parts)

    return scored.groupBy(*SEASON).applyInPandas(
        play, "series_id long, season int, round_no int, driver_id string, points double, rounds_left int, title_odds double")


# --- drivers and cars ------------------------------------------------------------

def driver_car_strength(lake: DataFrame) -> DataFrame:
    """What drivers and cars (a team's in one season) add to the share of rivals beaten in races; 0.5 is average.

    Both effects are estimated together by least squares with their squares added, so a driver isn't credited with a good
    car. Results are summed per driver and car first; a task solves one series, whose calendar and entry lists bound it.
    """
    rows = lake.where((F.col("mode_code") == "R") & F.col("position").isNotNull() & F.col("team_id").isNotNull()).select(
        *RACE, "driver_id", "team_id", "position").distinct()
    race = Window.partitionBy(*RACE)
    starters = F.count("*").over(race)
    not_behind = F.count("*").over(race.orderBy("position").rangeBetween(Window.unboundedPreceding, 0))
    equal = F.count("*").over(Window.partitionBy(*RACE, "position")) - 1
    beaten = rows.select("*", starters.alias("starters"), (starters - not_behind + equal / 2).alias("beaten")).where("starters > 1")
    together = beaten.groupBy(*SEASON, "driver_id", "team_id").agg(
        F.count("*").alias("races"), F.sum(F.col("beaten") / (F.col("starters") - 1) - 0.5).alias("above"))

    def solve(series: pd.DataFrame) -> pd.DataFrame:
        driver, drivers = pd.factorize(series["driver_id"])
        car, cars = pd.factorize(pd.MultiIndex.from_frame(series[["season", "team_id"]]))
        races, above = series["races"].to_numpy(float), series["above"].to_numpy()
        n, size = len(drivers), len(drivers) + len(cars)
        driven = np.bincount(driver, races, n), np.bincount(car, races, len(cars))
        matrix = np.diag(1 + np.concatenate(driven))
        np.add.at(matrix, (driver, n + car), races)
        np.add.at(matrix, (n + car, driver), races)
        effects = np.linalg.solve(matrix, np.bincount(driver, above, size) + np.bincount(n + car, above, size))
        return pd.DataFrame({
            "series_id": series["series_id"].iloc[0], "kind": ["driver"] * n + ["car"] * len(cars),
            "driver_id": [*drivers, *[None] * len(cars)],
            "season": pd.array([None] * n + [int(c[0]) for c in cars], "Int32"), "team_id": [None] * n + [c[1] for c in cars],
            "races": np.concatenate(driven).astype(np.int64), "strength": 0.5 + effects})

    return together.groupBy("series_id").applyInPandas(
        solve, "series_id long, kind string, driver_id string, season int, team_id string, races long, strength double")

"""Quality scores from a support vector machine over n-gram indicators scaled by naive Bayes log-count ratios.

An n-gram's ratio tells how much likelier good texts have it than poor ones. Each text becomes a vector with the ratio
of every n-gram it has, of length one, and a linear hinge-loss model is fitted to these vectors by dual coordinate
descent. The distance from its plane is turned into a probability with a logistic curve, fitted on texts that a first
model hasn't seen. The model is fitted in numpy on a bounded sample of labelled texts and scores every text on the
executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.stored import drop, stored
from pitwall.llm.textbytes import SPACES, Slice, fold, mixed, slices, span_hashes, word_spans

#: Runs of this many bytes, hashed to so many buckets; upper and lower case differ.
GRAM, BUCKETS = 3, 1 << 17

#: After them, a bucket for each way in which three words in a row can repeat one another.
_REPEATS = 5
FEATURES = BUCKETS + _REPEATS

#: At most so many labelled texts are used for fitting.
MAX_LABELLED = 6000

#: Added to the number of texts with an n-gram.
SMOOTHING = 1.0

#: Weight of a text that is classified wrongly, against a simple model.
PENALTY = 1.0

#: Texts are predicted to be good from this score on; low, so that few good texts are lost.
LEAST_SCORE = 0.3

_DIGITS = np.arange(256, dtype=np.uint8)
_DIGITS[49:58] = 48
_DIGITS[SPACES] = 32


def text_features(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: text numbers (rising) and features. White space and digits count as one byte each."""
    data = _DIGITS[part.data].astype(np.uint64)
    size = max(len(data) - GRAM + 1, 0)
    code = np.zeros(size, np.uint64)
    for k in range(GRAM):
        code = (code << np.uint64(8)) | data[k : k + size]
    bucket = (mixed(code + np.uint64(1)) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
    text = np.repeat(np.arange(len(part.ends)), part.ends - part.starts)[:size]
    whole = np.arange(size) + GRAM <= part.ends[text]
    starts, ends, n_words = word_spans(part)
    words, own = span_hashes(part.data, starts, ends), np.repeat(np.arange(len(n_words)), n_words)
    one, two, three = words[:-2], words[1:-1], words[2:]
    pattern = np.where(one == two, np.where(two == three, 0, 1), np.where(one == three, 2, np.where(two == three, 3, 4)))
    together = own[:-2] == own[2:]
    pairs = np.unique(np.append(text[whole] * FEATURES + bucket[whole], own[:-2][together] * FEATURES + BUCKETS + pattern[together]))
    return pairs // FEATURES, pairs % FEATURES


def log_count_ratios(texts: np.ndarray, features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Log-ratio of each feature's smoothed share among the features of good texts to that among poor ones."""
    counts = [SMOOTHING + np.bincount(features[good[texts] == side], minlength=FEATURES) for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def unit_rows(texts: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
    """``values`` divided by the length of their text's vector."""
    length = np.sqrt(np.bincount(texts, values**2, minlength=n_texts))
    return values / np.maximum(length, 1e-12)[texts]


def hinge_fit(texts: np.ndarray, features: np.ndarray, values: np.ndarray, good: np.ndarray, epochs: int = 12,
              seed: int = 7) -> np.ndarray:
    """Weights of all features and a bias, found by dual coordinate descent on the hinge loss.

    One text's multiplier is set to its best value at a time, within 0 and its penalty; both classes have equal
    penalties in sum, so a rare class counts.
    """
    cuts, sign = np.searchsorted(texts, np.arange(len(good) + 1)), np.where(good, 1.0, -1.0)
    bound = PENALTY * len(good) / 2 / np.where(good, max(good.sum(), 1), max((~good).sum(), 1))
    square = np.bincount(texts, values**2, minlength=len(good)) + 1
    multiplier, weights, order = np.zeros(len(good)), np.zeros(FEATURES + 1), np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(good)):
            own, x = features[cuts[k] : cuts[k + 1]], values[cuts[k] : cuts[k + 1]]
            slope = sign[k] * (weights[own] @ x + weights[-1]) - 1
            best = min(max(multiplier[k] - slope / square[k], 0.0), bound[k])
            if best != multiplier[k]:
                change = (best - multiplier[k]) * sign[k]
                weights[own] += change * x
                weights[-1] += change
                multiplier[k] = best
    return weights


def logistic_curve(distance: np.ndarray, good: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and offset of the curve that turns distances into probabilities, by Newton's method; targets are smoothed."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, found = np.stack([distance, np.ones(len(distance))], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        found -= np.linalg.solve(curvature, x.T @ (p - target) + 1e-3 * found)
    return float(found[0]), float(found[1])


class QualityModel:
    """Ratios and weights of all features, the bias, and the curve from distance to probability."""

    def __init__(self, ratios: np.ndarray, weights: np.ndarray, curve: tuple[float, float]):
        self.ratios, self.weights, self.curve = ratios, weights, curve

    def distances(self, texts: np.ndarray, features: np.ndarray, n_texts: int) -> np.ndarray:
        values = unit_rows(texts, self.ratios[features], n_texts)
        return np.bincount(texts, values * self.weights[features], minlength=n_texts) + self.weights[-1]

    def scores(self, part: Slice) -> np.ndarray:
        """Probability that each text of a slice is good."""
        distance = self.distances(*text_features(part), len(part.ends))
        return 1 / (1 + np.exp(-np.clip(self.curve[0] * distance + self.curve[1], -30, 30)))

    @classmethod
    def fit(cls, texts: np.ndarray, features: np.ndarray, good: np.ndarray) -> QualityModel:
        """Fit on texts with known quality. With one class only, every text gets that class's smoothed share."""
        if good.all() or not good.any():
            share = (good.sum() + 1) / (len(good) + 2)
            return cls(np.zeros(FEATURES), np.zeros(FEATURES + 1), (0.0, float(np.log(share / (1 - share)))))

        def machine(chosen: np.ndarray) -> QualityModel:
            own = chosen[texts]
            number = np.cumsum(chosen) - 1
            rows, cols = number[texts[own]], features[own]
            ratios = log_count_ratios(rows, cols, good[chosen])
            return cls(ratios, hinge_fit(rows, cols, unit_rows(rows, ratios[cols], chosen.sum()), good[chosen]), (1.0, 0.0))

        # Every text is judged once by a machine that hasn't seen it.
        part, distance = np.arange(len(good)) % 3, np.zeros(len(good))
        for k in range(3):
            if good[part != k].any() and not good[part != k].all():
                distance[part == k] = machine(part != k).distances(texts, features, len(good))[part == k]
        final = machine(np.ones(len(good), bool))
        final.curve = logistic_curve(distance, good)
        return final


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on the texts that ``labels`` (``id_col, quality``) marks as good (1) or poor (0), at most MAX_LABELLED.

    Labelled ids are sampled by a hash, so a repeated run picks the same ones. Null labels and unknown ids are ignored;
    repeated rows count again. Null texts count as empty, and long ones are read whole.
    """
    known = labels.where("quality IS NOT NULL").select(F.col(id_col).alias("labelled"), (F.col("quality") == 1).alias("good"))
    draw = F.pmod(F.xxhash64("labelled"), F.lit(1 << 30)) / float(1 << 30)
    # A tenth below the bound, so that chance doesn't carry the sample over it.
    chosen = known.where(draw < 0.9 * MAX_LABELLED / max(known.count(), 1))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                own, features = text_features(part)
                cuts = np.searchsorted(own, np.arange(len(part.ends) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(features.astype(np.int32)))
                rest = [batch.column(k).slice(part.first, len(part.ends)) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays([lists, *rest], ["features", "good", "id"])

    sample = stored(texts.join(chosen, F.col("id") == F.col("labelled")).select("text", "good", F.xxhash64("id").alias("id"))
                    .mapInArrow(extract, "features array<int>, good boolean, id long"), "quality-sample")
    rows = sample.toPandas().sort_values("id", kind="stable")
    drop(sample)
    sizes = rows["features"].map(len).to_numpy(np.int64)
    features = np.concatenate([*rows["features"], np.zeros(0, np.int32)]).astype(np.int64)
    return QualityModel.fit(np.repeat(np.arange(len(rows)), sizes), features, rows["good"].to_numpy(bool))


def score_texts(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from LEAST_SCORE on) to every row, replacing columns of those names.

    Null texts score like empty ones, by the bias alone. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def good(texts: pd.Series) -> pd.Series:
        found = [shared.value.scores(part) for part in slices(pa.Array.from_pandas(texts, type=pa.large_string()))]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    scored = docs.withColumn("score", good.asNondeterministic()(F.coalesce(F.col(text_col), F.lit(""))))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, learning from the labels of four fifths of them.

    Labels of rows whose id has the CRC-32 remainder 0 by 5 are never read; those rows are held out.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    seen = fold(5, "doc_id") != 0
    model = learn(docs.where(seen), labels.where(seen))
    return score_texts(docs.withColumn("held_out", fold(5, "doc_id") == 0), model).drop("text")

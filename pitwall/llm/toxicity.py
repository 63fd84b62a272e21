"""Toxicity scores from positive and unlabelled texts.

Only texts confirmed as toxic count as labelled. They are set against a sample of all texts, which is
unlabelled and holds toxic texts too, since reviewers see only some of a corpus and miss things. A
logistic classifier is trained with the non-negative positive-unlabelled risk: the loss of the
unlabelled texts as negatives, less the share that the toxic ones among them contribute, and never
below zero. Training uses numpy on a bounded sample; scoring reads every text on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.stored import drop, stored
from pitwall.llm.textbytes import FOLD, SPACES, Slice, fold, mixed, slices

#: Features are byte n-grams of this length, hashed to so many buckets.
GRAM, BUCKETS = 6, 1 << 20

#: At most so many confirmed toxic texts and unlabelled texts are used for training.
MAX_POSITIVE, MAX_UNLABELLED = 4000, 12000

#: A feature is used if more toxic texts have it than expected, by at least so many standard errors of that count.
LEAST_Z = 3.0

#: ... and if toxic texts have it so many times as often as texts in general.
LEAST_RATIO = 3.0


def text_features(part: Slice, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text: text numbers (rising) and buckets, only of ``used`` buckets if given.

    Bytes are folded to lower case and white space counts as one kind of byte. A text shorter than an
    n-gram has no feature.
    """
    size = len(part.data) - GRAM + 1
    if size <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.where(SPACES[part.data], 32, FOLD[part.data]).astype(np.uint64)
    code = np.zeros(size, np.uint64)
    for k in range(GRAM):
        code = (code << np.uint64(8)) | data[k : k + size]
    bucket = (mixed(code) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
    at = np.arange(size) if used is None else np.flatnonzero(used[bucket])
    text = np.searchsorted(part.ends, at, "right")
    whole = at + GRAM <= part.ends[text]
    pairs = np.unique(text[whole] * BUCKETS + bucket[at[whole]])
    return pairs // BUCKETS, pairs % BUCKETS


class ToxicityModel:
    """Logistic weights of the hashed features; most are zero."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, part: Slice) -> np.ndarray:
        """Probability that each text of a slice is toxic."""
        texts, buckets = text_features(part, self.weights != 0)
        total = np.bincount(texts, self.weights[buckets], minlength=len(part.ends))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def fit(rows: np.ndarray, cols: np.ndarray, n_cols: int, positive: np.ndarray, prior: float,
        steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk, found with Adam.

    Text ``rows[i]`` has feature ``cols[i]``; ``positive`` says for each text whether it is confirmed, and
    ``prior`` is the share of positives among all texts. Without a positive, an unlabelled text or a
    feature, all weights are zero and the bias stands for the prior.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    w = np.zeros(n_cols + 1)
    w[-1] = np.log(prior / (1 - prior))
    if positive.all() or not positive.any() or not n_cols:
        return w[:-1], float(w[-1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    share = np.where(positive, prior / positive.sum(), 0.0)
    rest = np.where(positive, 0.0, 1 / (~positive).sum())
    for step in range(1, steps + 1):
        z = np.bincount(rows, w[cols], minlength=len(positive)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        if (rest - share) @ np.logaddexp(0, z) >= 0:
            slope = share * (p - 1) + (rest - share) * p
        else:  # the corrected risk fell below zero: climb back instead of fitting the sample further
            slope = (share - rest) * p
        grad = np.append(np.bincount(cols, slope[rows], minlength=n_cols) + decay * w[:-1], slope.sum())
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a sample's texts: how many positives and how many texts in all have each feature."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        positive = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for part in slices(batch.column(0)):
            texts, buckets = text_features(part)
            counts[1] += np.bincount(buckets, minlength=BUCKETS)
            counts[0] += np.bincount(buckets[positive[part.first + texts]], minlength=BUCKETS)
    seen = np.flatnonzero(counts[1])
    yield pa.RecordBatch.from_pydict({"bucket": seen, "n_positive": counts[0, seen], "n": counts[1, seen]})


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Train on the texts that ``labels`` (``id_col, toxic``) confirms as toxic and a sample of all ``docs``.

    The class prior is the share of toxic labels among the labelled rows. Rows are sampled by a hash of their
    id, so a repeated run picks the same ones. Null labels and labels of unknown ids are ignored; a repeated row counts
    again. Without texts or labels the model gives every text the prior. Texts are read whole, however long.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels = labels.select(F.col(id_col).alias("labelled"), "toxic")
    known = labels.where("toxic IS NOT NULL").agg(F.count("*").alias("n"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    n_docs = docs.count()

    def draw(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)

    # A tenth below the bounds, so that chance doesn't carry the sample over them.
    chosen = labels.where((F.col("toxic") == 1) & (draw("labelled") < 0.9 * MAX_POSITIVE / max(known["toxic"], 1)))
    text = F.coalesce("text", F.lit("")).alias("text")
    confirmed = docs.join(chosen, F.col("id") == F.col("labelled"))
    sample = stored(
        confirmed.select(text, F.lit(True).alias("positive")).unionAll(
            docs.where(draw("id") < 0.9 * MAX_UNLABELLED / max(n_docs, 1)).select(text, F.lit(False).alias("positive"))
        ),
        "toxicity-sample",
    )
    sizes = sample.agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("u")).first()
    n_p, n_u = max(sizes["p"], 1), max(sizes["u"], 1)
    expected = (F.col("n") - F.col("n_positive")) * (n_p / n_u)
    counted = sample.mapInArrow(_count_features, "bucket long, n_positive long, n long").groupBy("bucket").agg(
        F.sum("n_positive").alias("n_positive"), F.sum("n").alias("n"))
    more = F.col("n_positive") - expected > LEAST_Z * F.sqrt("n_positive")
    picked = counted.where(more & (F.col("n_positive") > LEAST_RATIO * expected)).select("bucket")
    telling = picked.toPandas()["bucket"].to_numpy(np.int64)
    telling.sort()
    used = np.zeros(BUCKETS, bool)
    used[telling] = True

    def chosen_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                texts, buckets = text_features(part, used)
                cuts = np.searchsorted(texts, np.arange(len(part.ends) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.searchsorted(telling, buckets)))
                own = batch.column(1).slice(part.first, len(part.ends))
                yield pa.RecordBatch.from_arrays([lists, own], ["features", "positive"])

    rows = sample.mapInArrow(chosen_features, "features array<long>, positive boolean").toPandas()
    drop(sample)
    cols = np.concatenate([*rows["features"], np.zeros(0, np.int64)]).astype(np.int64)
    texts = np.repeat(np.arange(len(rows)), rows["features"].map(len).to_numpy(np.int64))
    found, bias = fit(texts, cols, len(telling), rows["positive"].to_numpy(bool), known["toxic"] / max(known["n"], 1))
    weights = np.zeros(BUCKETS, np.float32)
    weights[telling] = found
    return ToxicityModel(weights, bias)


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row, replacing columns of those names.

    Null texts score like empty ones: by the bias alone, which stands for the class prior.
    """
    bias, shared = model.bias, docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.pandas_udf("double")
    def toxic(texts: pd.Series) -> pd.Series:
        own = ToxicityModel(shared.value, bias)
        found = [own.scores(part) for part in slices(pa.Array.from_pandas(texts, type=pa.large_string()))]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    scored = docs.withColumn("score", toxic(F.coalesce(F.col(text_col), F.lit(""))))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels of four fifths of them.

    Labels of rows whose id has the CRC-32 remainder 0 by 5 are never read; those rows are held out.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    seen = fold(5, "doc_id") != 0
    model = learn(docs.where(seen), labels.where(seen))
    return score_texts(docs.withColumn("held_out", fold(5, "doc_id") == 0), model).drop("text")

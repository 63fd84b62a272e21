"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training adds up, over all labelled documents, how often each hashed n-gram occurs in each language, and how many
documents each language has, which is the prior.
The counts are a table of fixed size (languages times buckets), so the log-probability matrix made
from them can be broadcast; scoring then is a sum of matrix rows per text, done in numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.textbytes import FOLD, Slice, fold, mixed, slices

#: N-grams are runs of this many characters, A-Z counting as a-z.
ORDERS = (2, 3, 4)

#: Buckets per n-gram length.
BUCKETS = 1 << 15

#: Added to every count.
SMOOTHING = 0.5

#: Label for texts that are null or hold no letter.
UNDETERMINED = "und"

#: Stands in for a bucket where documents are counted.
_DOCUMENTS = -1


def _characters(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each character as one number, and at which character each text starts."""
    at = np.flatnonzero((part.data & 0xC0) != 0x80)
    padded = np.append(FOLD[part.data], np.zeros(3, np.uint8))
    code, more = padded[at].astype(np.uint64), np.ones(len(at), bool)
    for k in (1, 2, 3):
        following = padded[at + k]
        more &= (following & 0xC0) == 0x80
        code = np.where(more, (code << np.uint64(8)) | following, code)
    return code, np.searchsorted(at, np.append(part.starts, len(part.data)))


def _grams(code: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each length in ORDERS, the bucket of the n-gram at every character; texts end in zeros, so none spans two."""
    padded = np.append(code, np.zeros(max(ORDERS), np.uint64))
    last = np.zeros(len(padded), bool)
    last[starts[1:]] = True  # the first character of the next text
    gram, ended = padded, np.zeros(len(padded), bool)
    for length in range(2, max(ORDERS) + 1):
        following = padded[length - 1 :]
        ended = ended[: len(following)] | last[length - 1 :]  # the text is over by this character
        gram = mixed(gram[: len(following)]) + np.where(ended, np.uint64(0), following)
        if length in ORDERS:
            yield (mixed(gram[: len(code)]) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64) + ORDERS.index(length) * BUCKETS


def gram_counts(docs: DataFrame, lang: Column, text_col: str) -> DataFrame:
    """Occurrences of each hashed n-gram per language, and of documents in bucket -1: ``lang, bucket, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        documents: Counter[str] = Counter()
        width = BUCKETS * len(ORDERS)
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            documents.update(langs)
            for part in slices(batch.column(0)):
                names, codes = np.unique(langs[part.first : part.first + len(part.ends)].astype(str), return_inverse=True)
                characters, starts = _characters(part)
                own = np.repeat(codes, np.diff(starts)) * width
                for buckets in _grams(characters, starts):
                    counts = np.bincount(own + buckets, minlength=width * len(names))
                    for name, row in zip(names, counts.reshape(-1, width), strict=True):
                        totals[name] = totals.get(name, 0) + row
        for name, n in documents.items():
            row = totals[name]
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(seen) + 1), pa.string()), pa.array(np.append(seen, _DOCUMENTS)), pa.array(np.append(row[seen], n))],
                ["lang", "bucket", "n"])

    known = docs.select(F.col(text_col).alias("text"), lang.alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    counted = known.mapInArrow(count, "lang string, bucket long, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-probability of every language, and of every bucket in it."""

    def __init__(self, languages: list[str], prior: np.ndarray, log_prob: np.ndarray):
        self.languages, self.prior, self.log_prob = languages, prior, log_prob

    @classmethod
    def learn(cls, docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
        """Fit on every row of ``docs`` with a language and a text; the result has a fixed size per language.

        Repeated rows count again. A language whose texts are all empty has its prior and no n-grams. Without any
        row, the model knows no language.
        """
        counts = gram_counts(docs, F.col(lang_col).cast("string"), text_col).toPandas()
        documents = counts[counts["bucket"] == _DOCUMENTS].sort_values("lang")
        counts, languages = counts[counts["bucket"] != _DOCUMENTS], documents["lang"].tolist()
        table = np.full((len(ORDERS) * BUCKETS, len(languages)), SMOOTHING)
        if languages:
            table[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
        by_order = table.reshape(len(ORDERS), BUCKETS, -1)
        log_prob = np.log(by_order / by_order.sum(axis=1, keepdims=True)).reshape(table.shape)
        n = documents["n"].to_numpy(float)
        return cls(languages, np.log(n / n.sum()), log_prob.astype(np.float32))

    def posteriors(self, part: Slice) -> np.ndarray:
        """Probability of every language for each text of a slice."""
        characters, starts = _characters(part)
        filled = np.diff(starts) > 0
        scores = np.tile(self.prior, (len(part.ends), 1))
        for buckets in _grams(characters, starts) if filled.any() else ():
            for k in range(len(self.languages)):
                scores[filled, k] += np.add.reduceat(self.log_prob[buckets, k], starts[:-1][filled], dtype=np.float64)
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def has_language(text: Column) -> Column:
    """Whether a text holds a letter; all others are in no language."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, replacing columns of those names.

    The score is the probability of the predicted language. A text that is null or has no letter gets
    ``und`` with score 0; so does every text when the model knows no language. Ties go to the language
    that sorts first. Texts are read whole; repeated rows get equal answers and an empty table an empty result.
    """
    languages, shared = model.languages, docs.sparkSession.sparkContext.broadcast((model.prior, model.log_prob))

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        known, found, sure = LanguageModel(languages, *shared.value), [], []
        for part in slices(pa.Array.from_pandas(texts, type=pa.large_string())):
            chances = known.posteriors(part)
            found.append(chances.argmax(axis=1))
            sure.append(chances.max(axis=1))
        names = np.array(languages, object)
        if not found:
            return pd.DataFrame({"lang_pred": pd.Series(dtype=str), "score": pd.Series(dtype=float)})
        return pd.DataFrame({"lang_pred": names[np.concatenate(found)], "score": np.concatenate(sure)})

    # Called so, Spark doesn't run it a second time for filters on its result.
    guess = guess.asNondeterministic()
    text = F.col(text_col)
    readable = has_language(text) if model.languages else F.lit(False)
    columns = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    answered = docs.withColumn("__guess", guess(F.coalesce(text, F.lit(""))) if model.languages else F.lit(None))
    return answered.select(
        *columns,
        F.when(readable, F.col("__guess")["lang_pred"] if model.languages else None).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(readable, F.col("__guess")["score"] if model.languages else None).otherwise(0.0).alias("score"),
    )


def identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are in some language, with ``lang_pred`` and ``score``; see :func:`predict`.

    Others are left out before the model reads them, so every text is scored once.
    """
    readable = has_language(F.col(text_col)) if model.languages else F.lit(False)
    return predict(docs.where(readable), model, text_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model that learns from three quarters of them.

    Rows whose id has the CRC-32 remainder 2 by 4 are held out; they show how well the model generalises.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", fold(4, "doc_id") == 2)
    model = LanguageModel.learn(docs.where(~F.col("held_out")))
    return predict(docs.select("doc_id", "text", "held_out"), model).drop("text")

"""Token counts of whole texts by a byte-level BPE tokenizer file, however long the texts are.

Short texts are encoded in batches. A huge text is encoded in overlapping chunks with offsets, so memory
stays bounded, and the chunks are spliced where both agree on a token boundary that is proven stable: the
end of a word before white space. Byte-level pre-tokenizers never join a visible character with white space
after it, so what follows such a place is tokenized alike wherever the chunk began. If an overlap holds no
such place it is widened, in the end to the whole chunk, which then grows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of a chunk and of the first overlap tried; only texts longer than a chunk are cut.
CHUNK, OVERLAP = 1 << 16, 1 << 9

#: Characters of texts encoded in one call.
BATCH = 1 << 20

#: More tokens than this set ``over_limit``.
LIMIT = 1024


def _splice(text: str, left: tuple[int, np.ndarray], right: tuple[int, np.ndarray]) -> tuple[int, int] | None:
    """Tokens of two chunks, given as (start, offsets), up to the last stable boundary they share."""
    ends = [at + offsets[:, 1] for at, offsets in (left, right)]
    solid = [offsets[:, 1] > offsets[:, 0] for _, offsets in (left, right)]  # not a token of trimmed white space
    for place in np.intersect1d(ends[0][solid[0]], ends[1][solid[1]])[::-1]:
        if place < len(text) and text[place] in " \t\n\r" and not text[place - 1].isspace():
            return tuple(int(np.flatnonzero(s & (e == place))[-1]) + 1 for e, s in zip(ends, solid, strict=True))
    return None


def count_spliced(offsets_of: Callable[[str], np.ndarray], text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, where ``offsets_of`` gives the (start, end) offsets of a piece's tokens."""
    total, counted, start, stop = 0, 0, 0, min(chunk, len(text))
    offsets = offsets_of(text[start:stop])
    back = overlap
    while stop < len(text):
        if back >= stop - start:  # the chunk has no stable boundary: go on with one twice as long
            stop = min(len(text), stop + max(chunk, stop - start))
            offsets, back = offsets_of(text[start:stop]), overlap
            continue
        after = stop - back
        until = min(len(text), after + max(chunk, 2 * back))
        following = offsets_of(text[after:until])
        shared = _splice(text, (start, offsets), (after, following))
        if shared is None or shared[0] <= counted:
            back *= 2
            continue
        total += shared[0] - counted
        counted, start, stop, offsets, back = shared[1], after, until, following, overlap
    return total + len(offsets) - counted


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` to every row of ``docs``, replacing a column of that name.

    ``tokenizer_file`` is read once, here, and sent to the executors. Begin, end and other added tokens are
    left out; strings of special tokens inside a text are treated as the tokenizer does by default. Null and
    empty texts have no token. Texts are never truncated.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def offsets_of(piece: str) -> np.ndarray:
            return np.array(tokenizer.encode(piece, add_special_tokens=False).offsets, np.int64).reshape(-1, 2)

        for texts in batches:
            found = np.zeros(len(texts), np.int64)
            waiting, size = [], 0
            for row, text in enumerate(texts):
                if len(text) > CHUNK:
                    found[row] = count_spliced(offsets_of, text)
                    continue
                waiting.append(row)
                size += len(text)
                if size > BATCH:
                    found[waiting] = _lengths(tokenizer, texts, waiting)
                    waiting, size = [], 0
            found[waiting] = _lengths(tokenizer, texts, waiting)
            yield pd.Series(found)

    return docs.withColumn("n_tokens", counts(F.coalesce(F.col(text_col), F.lit(""))))


def _lengths(tokenizer, texts: pd.Series, rows: list[int]) -> list[int]:
    encoded = tokenizer.encode_batch_fast([texts.iloc[row] for row in rows], add_special_tokens=False)
    return [len(x) for x in encoded]


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count bytes and tokens of every document, and say which are longer than a training context of 1,024 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the environment variable TOKENIZER_DIR.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, file).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > LIMIT).alias("over_limit"),
    )

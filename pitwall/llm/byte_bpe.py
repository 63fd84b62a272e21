"""Byte-level BPE encoding and decoding of a whole corpus, encoding each distinct word once.

Texts are cut into pre-tokens ("words") with their positions. A block of texts keeps its positions as numbers
into its own list of distinct words; only these lists are shuffled, by a hash of the word, so all blocks that
use a word send it to the same task, which encodes it once. The token ids travel back to the blocks, where
every text is put together again by position. Decoding joins token ids with the table of token bytes.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.stored import stored
from pitwall.llm.textbytes import slices

#: How texts are split before encoding: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text per block. Larger blocks repeat fewer words.
BLOCK_BYTES = 3 << 23

#: Separates words in a list; UTF-8 has no such byte.
BETWEEN = b"\xff"

#: Distinct words whose ids a task remembers at once.
REMEMBERED = 500_000

#: Words of a block that are put in place at once; each such piece of the result travels for itself.
PLACED = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file with a base64 token and its id per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, compressed byte by byte of equal weight."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.Codec("zstd", compression_level=9).compress(planes.tobytes(), asbytes=True) if len(numbers) else b""


def _unpack(packed: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint32)
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=4 * n, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4")[:, 0]


def _places(order: np.ndarray) -> np.ndarray:
    """Where each number stands in ``order``."""
    places = np.zeros(len(order), np.uint32)
    places[order] = np.arange(len(order))
    return places


def _split_blocks(docs: DataFrame, n_parts: int) -> DataFrame:
    """Blocks of texts: their ids, words per text, packed positions, and distinct words by the part they hash to.

    Positions number the words from the most common one in the block, so most numbers are small and pack well. A part's
    list keeps that order, so ``homes``, the part of each number, says where it stands in the lists.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        from pyspark import TaskContext

        find = regex.compile(SPLIT_PATTERN).findall
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch.column(1), BLOCK_BYTES):
                index: dict[str, int] = {}
                lengths, numbers = [], []
                for start, end in zip(part.starts, part.ends, strict=True):
                    words = find(part.data[start:end].tobytes().decode())
                    lengths.append(len(words))
                    numbers.append(np.fromiter((index.setdefault(w, len(index)) for w in words), np.uint32, len(words)))
                appeared = np.concatenate([*numbers, np.zeros(0, np.uint32)])
                common = np.argsort(-np.bincount(appeared, minlength=len(index)), kind="stable")
                words = [w.encode() for w in index]
                words = [words[k] for k in common.tolist()]
                home = np.fromiter((zlib.crc32(w) % n_parts for w in words), np.int64, len(words))
                order = np.argsort(home, kind="stable")
                cuts = np.searchsorted(home[order], np.arange(n_parts + 1)).tolist()
                words = [words[k] for k in order.tolist()]
                lists = [zlib.compress(BETWEEN.join(words[a:b])) if b > a else b"" for a, b in zip(cuts, cuts[1:])]
                own = batch.column(0).slice(part.first, len(part.ends))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block]),
                        pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                        pa.array([lengths], pa.list_(pa.int32())),
                        pa.array([_pack(_places(common)[appeared])], pa.binary()),
                        pa.array([_pack(home)], pa.binary()),
                        pa.array([lists], pa.list_(pa.binary())),
                    ],
                    ["block", "ids", "lengths", "positions", "homes", "words"],
                )
                block += 1

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        split, f"block long, ids array<{id_type}>, lengths array<int>, positions binary, homes binary, words array<binary>"
    )


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col, tokens``, one row per input row.

    Every match of the split pattern is encoded for itself; special tokens are not recognised. A null text
    counts as empty and has no token. Repeated ids and rows stay apart; other columns are ignored.
    """
    spark = docs.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = spark.sparkContext.broadcast(ranks)
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = named.schema["id"].dataType.simpleString()
    blocks = stored(_split_blocks(named, n_parts), "bpe-blocks")

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            tokens, sizes, counts = [], [], []
            for words in batch.column(2):
                own = []
                for word in zlib.decompress(words.as_py()).split(BETWEEN):
                    ids = known.get(word)
                    if ids is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        ids = known[word] = encoding.encode_ordinary(word.decode())
                    own.append(ids)
                counts.append(len(own))
                sizes.append(_pack(np.fromiter(map(len, own), np.uint32, len(own))))
                tokens.append(_pack(np.fromiter((i for ids in own for i in ids), np.uint32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int32()), pa.array(sizes, pa.binary()),
                 pa.array(tokens, pa.binary())],
                ["block", "part", "n_words", "sizes", "packed"],
            )

    def assemble(group: pa.Table) -> pa.Table:
        group = group.sort_by("part").to_pylist()
        texts, encoded = group[0], group[1:]
        counts = np.array(texts["lengths"], np.int64)
        sizes = [_unpack(x["sizes"], x["n_words"]) for x in encoded]
        places = _places(np.argsort(_unpack(texts["homes"], sum(map(len, sizes))), kind="stable"))
        positions = _unpack(texts["packed"], int(counts.sum()))
        tokens = [_unpack(x["packed"], int(n.sum())) for x, n in zip(encoded, sizes, strict=True)]
        offsets = np.zeros(sum(map(len, sizes)) + 1, np.int64)
        np.cumsum(np.concatenate([*sizes, np.zeros(0, np.uint32)]), out=offsets[1:])
        table = pa.LargeListArray.from_arrays(
            pa.array(offsets), pa.array(np.concatenate([*tokens, np.zeros(0, np.uint32)]).astype(np.int32))
        )
        ends = np.concatenate([[0], np.cumsum(counts)])
        own, pieces, first = pa.array(texts["ids"], output.field("id").type), [], 0
        while first < len(own):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + PLACED, "right")) - 1)
            last = min(last, len(own))
            placed = table.take(pa.array(places[positions[ends[first] : ends[last]]]))
            cuts = placed.offsets.to_numpy()[ends[first : last + 1] - ends[first]].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), placed.values)
            pieces.append(pa.RecordBatch.from_arrays([own.slice(first, last - first), lists], schema=output))
            first = last
        return pa.Table.from_batches(pieces, schema=output)

    from pyspark.sql.pandas.types import to_arrow_schema

    output = to_arrow_schema(spark.createDataFrame([], f"id {id_type}, tokens array<int>").schema)
    words = blocks.select("block", F.posexplode("words").alias("part", "words")).where(F.length("words") > 0)
    returned = words.repartition(n_parts, "part").mapInArrow(
        encode_words, "block long, part int, n_words int, sizes binary, packed binary"
    )
    texts = blocks.select("block", F.lit(-1).alias("part"), F.col("positions").alias("packed"), "homes", "ids", "lengths")
    together = texts.unionByName(returned, allowMissingColumns=True)
    encoded = together.groupBy("block").applyInArrow(assemble, f"id {id_type}, tokens array<int>")
    return encoded.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], tokens_col: str = "tokens") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for, joined from the table of token bytes.

    The bytes need not be valid UTF-8 when the ids don't come from a text. Null ids decode to null.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(tokens_col))
            for first in range(0, len(lists), 256):
                some = lists.slice(first, 256)
                ids = some.flatten()
                joined = pieces.take(ids)
                cuts = np.concatenate([[0], np.cumsum(some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
                places = joined.offsets.to_numpy() if hasattr(joined, "offsets") else np.frombuffer(
                    joined.buffers()[1], np.int64, len(joined) + 1, joined.offset * 8)
                data = joined.buffers()[2]
                texts = pa.Array.from_buffers(
                    pa.binary(), len(some), [None, pa.py_buffer(places[cuts].astype(np.int32)), data or pa.py_buffer(b"")]
                )
                texts = pa.compute.if_else(some.is_valid(), texts, None)
                rows = batch.slice(first, 256)
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(join, f"{fields}, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of the ids and of the decoded bytes.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids, joined by spaces, and of its decoded bytes."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

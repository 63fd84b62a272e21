"""Remove every passage of 200 bytes that occurs more than once in a corpus.

Candidates come first. Of the 100-byte strings in every stretch of 200 bytes, the one with the smallest hash is an
anchor, so equal stretches have equal anchors at equal places. Only anchors that occur twice can lie in a repeat, and
only the text around them (a window) is looked at further. Windows that are equal as a whole are repeats and are
represented once.

What is left are different windows around equal anchors. A string of 200 bytes that holds an anchor goes on for at
least 50 bytes on one side of it. So a repeat shares the anchor and the next 50 bytes on its left or on its right, and
only windows that share one of these are compared, each side for itself; one symbol stands for the shared bytes. Small shards of windows are sorted into Burrows-Wheeler transforms, and the
transforms are merged by refining their interleaving: each pass over the transforms sorts the merged suffixes by two
more bytes without comparing them. The pass in which two neighbours part tells the length of their common prefix, and
suffixes of one group that are still together at the end form a repeated interval.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import whole_groups
from pitwall.llm.stored import stored
from pitwall.llm.textbytes import _BASE, _INVERSE, Slice, _powers, mixed, slices

#: Bytes of a repeat, of an anchor, and beside an anchor that a repeat holds on one side at least.
SPAN, ANCHOR, SIDE = 200, 100, 50

#: Bytes of windows that are merged at a time (so few that they stay in a processor's cache), and in each shard.
MERGED_BYTES, SHARD_BYTES = 1 << 16, 1 << 11

#: Bytes of windows that are cut before they are handed on.
CUT_BYTES = 1 << 22

#: Stand for the shared bytes of a window and for its end; UTF-8 has no such bytes.
MARK, END = 254, 255


def anchors(part: Slice, span: int = SPAN, anchor: int = ANCHOR) -> dict[str, np.ndarray]:
    """Anchors of each text: text number, place, hashes of the anchor and its window, and the window's reach to both sides.

    ``beside`` holds short hashes of the SIDE bytes before the anchor and after it, which only mean something where the
    window reaches so far.
    """
    n, reach = len(part.data), span - anchor
    none = np.zeros(0, np.int64)
    if n < span:
        return dict.fromkeys(("text", "at", "anchor", "window", "beside", "before", "after"), none)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((part.data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
    inverse = _powers(_INVERSE, n)
    grams = mixed((sums[anchor:] - sums[:-anchor]) * inverse[: n - anchor + 1])
    text_end = np.repeat(part.ends, part.ends - part.starts)
    grams[np.arange(len(grams)) + anchor > text_end[: len(grams)]] = np.iinfo(np.uint64).max  # runs into the next text
    least = _slide(grams, reach + 1, np.minimum)
    # An anchor is the least of some stretch that holds it.
    padded = np.concatenate([np.zeros(reach, np.uint64), least, np.zeros(reach, np.uint64)])
    at = np.flatnonzero((_slide(padded, reach + 1, np.maximum) == grams) & (grams != np.iinfo(np.uint64).max))
    text = np.searchsorted(part.ends, at, "right")
    low, high = np.maximum(at - reach, part.starts[text]), np.minimum(at + span, part.ends[text])
    at, text, low, high = (x[high - low >= span] for x in (at, text, low, high))
    window = mixed((sums[high] - sums[low]) * inverse[low]) ^ mixed((at - low).astype(np.uint64))
    left, right = np.maximum(at - SIDE, 0), np.minimum(at + anchor, n - SIDE)
    beside = [mixed((sums[x + SIDE] - sums[x]) * inverse[x]) >> np.uint64(48) for x in (left, right)]
    return {"text": text, "beside": (beside[0] << np.uint64(16) | beside[1]).astype(np.uint32).view(np.int32), "at": at - part.starts[text], "anchor": grams[at].view(np.int64), "window": window.view(np.int64),
            "before": at - low, "after": high - at}


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def transform(windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of a shard of windows and the place of each suffix in the joined shard."""
    whole = [w + bytes([END]) for w in windows]
    # Equal suffixes of several windows keep the windows' order.
    text, keys = b"".join(whole), [w[k:] for w in whole for k in range(len(w))]
    places = sorted(range(len(text)), key=keys.__getitem__)
    starts = np.cumsum([0, *map(len, whole)])
    data, place = np.frombuffer(text, np.uint8), np.array(places)
    own = np.searchsorted(starts, place, "right") - 1
    before = np.where(place == starts[own], starts[own + 1] - 1, place - 1)
    return data[before], place


def merge(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave transforms: for each merged suffix its row in the joined transforms, and its interval.

    Suffixes are in one interval when their first ``depth`` bytes are equal.
    """
    joined = np.concatenate(transforms)
    n = len(joined)
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint32), [len(t) for t in transforms])
    # The row of the suffix that begins one byte earlier, for every row.
    earlier = np.empty(n, np.int32)
    earlier[np.argsort(shard << np.uint32(8) | joined, kind="stable")] = np.arange(n, dtype=np.int32)
    single = (joined, joined == END, earlier)
    double = (joined[earlier].astype(np.uint16) << 8 | joined, single[1] | single[1][earlier], earlier[earlier])
    row, interval, parted = np.arange(n, dtype=np.int32), np.zeros(n, np.int32), np.ones(n, bool)
    intervals = 0
    for symbols, ended, onward in [single] * (depth % 2) + [double] * (depth // 2):
        order = np.argsort(symbols[row], kind="stable")
        row, before = row[order], interval[order]
        symbol = symbols[row]
        parted[1:] = (symbol[1:] != symbol[:-1]) | (before[1:] != before[:-1]) | ended[row[1:]]
        interval = np.cumsum(parted, dtype=np.int32)
        row = onward[row]
        if interval[-1] in (n, intervals):
            break  # a pass that parts nothing is followed by none that does
        intervals = interval[-1]
    return row, interval


def repeated_starts(windows: list[bytes], kind: np.ndarray, origin: np.ndarray, several: np.ndarray,
                    length: int = SPAN - ANCHOR - SIDE + 1) -> tuple[np.ndarray, np.ndarray]:
    """In which windows, and where there, strings of ``length`` symbols start that also start elsewhere in a window of its ``kind``.

    ``origin`` is a number for the place of each window's first byte in the corpus, so that a string seen through two
    overlapping windows isn't taken for two; ``several`` marks windows that the corpus holds more than once.
    """
    shards, size = [[]], 0
    for number, window in enumerate(windows):
        if size > SHARD_BYTES:
            shards.append([])
            size = 0
        shards[-1].append(number)
        size += len(window) + 1
    made = [transform([windows[k] for k in shard]) for shard in shards]
    row, interval = merge([t for t, _ in made], length)
    lengths = np.array([len(w) + 1 for w in windows])
    starts = np.cumsum(lengths) - lengths
    shard_starts = np.cumsum([0, *(len(t) for t, _ in made)])[:-1]
    place = np.concatenate([p + s for (_, p), s in zip(made, shard_starts, strict=True)])[row]
    window = np.searchsorted(starts, place, "right") - 1
    offset = place - starts[window]
    full = np.flatnonzero(offset + length < lengths[window])
    if not len(full):
        return full, full
    full = full[np.lexsort((kind[window[full]], interval[full]))]
    window, offset, interval = (x[full] for x in (window, offset, interval))
    heads = np.flatnonzero((np.diff(interval, prepend=-1) != 0) | (np.diff(kind[window], prepend=-1) != 0))
    source = origin[window] + offset
    repeated = (np.minimum.reduceat(source, heads) != np.maximum.reduceat(source, heads)) | np.logical_or.reduceat(several[window], heads)
    hit = np.repeat(repeated, np.diff(np.append(heads, len(full))))
    order = np.lexsort((offset[hit], window[hit]))
    return window[hit][order], offset[hit][order]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes that a repeated string of 200 bytes covers.

    Returns ``id_col, n_bytes, n_removed, n_spans, kept``, one row per input row; ``kept`` holds the remaining bytes,
    which need not be valid UTF-8. Strings never cross texts and are judged on the whole input; all their occurrences
    are removed, in the same text too, also where they overlap. Null texts count as empty. Texts below 200 bytes stay.
    Rows that share an id are judged as texts of their own, other columns are ignored, and an empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = stored(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text")), "texts")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for part in slices(batch.column(1)):
                own = anchors(part)
                yield pa.RecordBatch.from_pydict({
                    "anchor": own["anchor"], "window": own["window"], "beside": own["beside"].astype(np.int32),
                    "row": rows[part.first + own["text"]], "at": own["at"].astype(np.int32),
                    "before": own["before"].astype(np.int16), "after": own["after"].astype(np.int16)})

    found = texts.select("row", "text").mapInArrow(find, "anchor long, window long, beside int, row long, at int, before short, after short")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            window = table.column("window").to_numpy()
            head = np.zeros(len(window), bool)
            head[bounds[:-1]] = True
            head[1:] |= window[1:] != window[:-1]
            heads = np.flatnonzero(head)
            size = np.diff(np.append(heads, len(window)))
            many = np.repeat(size > 1, size)  # the whole window occurs again
            # Different windows of an anchor that share the bytes on its left (1) or right (2) with another.
            group, own = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[heads], table.take(pa.array(heads))
            beside, sides = own.column("beside").to_numpy().view(np.uint32), np.zeros(len(window), np.int8)
            for side, short, reaches in ((1, beside >> 16, own.column("before").to_numpy() >= SIDE),
                                         (2, beside & 0xFFFF, own.column("after").to_numpy() >= ANCHOR + SIDE)):
                able = np.flatnonzero(reaches)
                _, place, n = np.unique(group[able] << 16 | short[able], return_inverse=True, return_counts=True)
                sides[heads[able]] += (side * (n[place] > 1)).astype(np.int8)
            take = pa.array(np.flatnonzero(many | (sides > 0)))
            kept = table.select(["row", "at", "before", "after"]).append_column("many", pa.array(many)).append_column("sides", pa.array(sides))
            yield from kept.take(take).to_batches()

    repeated = stored(found.repartition(n_parts, "anchor").sortWithinPartitions("anchor", "window").mapInArrow(
        sift, "row long, at int, before short, after short, many boolean, sides byte"), "repeated-anchors")
    around = F.collect_list(F.struct("at", "before", "after", "many", "sides")).alias("around")
    chosen = repeated.where("sides > 0").groupBy("row").agg(around)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        waiting, size = [], 0
        for batch in batches:
            for row, text, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                data = text.as_py()
                for at, before, after, many, sides in zip(*(own.values.field(k).to_pylist() for k in range(5)), strict=True):
                    for side in (1, 2):
                        if sides & side:
                            first, last = (at - SIDE, at + ANCHOR) if side == 1 else (at, at + ANCHOR + SIDE)
                            low, high = max(at - before, first - SIDE), min(at + after, last + SIDE)
                            window = b"%b%c%b" % (data[low:first], MARK, data[last:high])
                            shared = xxhash.xxh3_128_intdigest(data[first:last], side)
                            waiting.append((shared >> 65, shared & (1 << 63) - 1, row, low, many, window))
                            size += len(window)
                    if size > CUT_BYTES:
                        yield _batch(waiting)
                        waiting, size = [], 0
        if waiting:
            yield _batch(waiting)

    windows = chosen.join(texts.select("row", F.col("text").cast("binary").alias("text")), "row").select("row", "text", "around").mapInArrow(
        cut, "shared long, second long, row long, low int, many boolean, window binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            size = np.diff(bounds)
            table, bounds = table.filter(pa.array(np.repeat(size > 1, size))), np.append(0, np.cumsum(size[size > 1]))
            if not len(table):
                continue
            ends = np.cumsum(pa.compute.binary_length(table.column("window")).to_numpy(), dtype=np.int64)[bounds[1:] - 1]
            low = done = 0
            for high, end in zip(bounds[1:], ends, strict=True):
                if end - done > MERGED_BYTES or high == len(table):
                    yield from _compared(table.slice(low, high - low))
                    low, done = high, end

    partly = windows.repartition(n_parts, "shared").sortWithinPartitions("shared").mapInArrow(compare, "row long, low int, high int")
    whole = repeated.where("many").select("row", (F.col("at") - F.col("before")).alias("low"), (F.col("at") + F.col("after")).alias("high"))
    covered = whole.unionAll(partly).groupBy("row").agg(F.collect_set(F.struct("low", "high")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, runs, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer(text.as_py(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                if spans.is_valid:
                    own = spans.values
                    np.add.at(change, own.field("low").to_numpy(), 1)
                    np.add.at(change, own.field("high").to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(gone.sum()))
                runs.append(int(gone[:1].sum() + np.count_nonzero(gone[1:] & ~gone[:-1])))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x.as_py()) for x in batch.column(1)], pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = texts.schema["id"].dataType.simpleString()
    joined = texts.join(covered, "row", "left").select("id", F.col("text").cast("binary").alias("text"), "spans")
    return joined.mapInArrow(remove, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def _batch(windows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*windows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["shared", "second", "row", "low", "many", "window"])


def _compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Repeated spans of the windows that occur once, as rows of text, start and end."""
    row, low = table.column("row").to_numpy(), table.column("low").to_numpy().astype(np.int64)
    several = table.column("many").to_numpy().astype(bool)
    shared = np.stack([table.column("shared").to_numpy(), table.column("second").to_numpy()], 1)
    kind = np.unique(shared, axis=0, return_inverse=True)[1].reshape(-1)
    # Row numbers are sparse and use all bits; counted anew, they leave room for the place in the text.
    text = np.unique(row, return_inverse=True)[1].astype(np.int64)
    window, at = repeated_starts(table.column("window").to_pylist(), kind, (text << np.int64(32)) + low, several)
    window, at = window[~several[window]], at[~several[window]]
    if len(at):
        heads = np.flatnonzero((np.diff(window, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 1))
        last, place = np.append(heads[1:], len(at)) - 1, low[window]
        yield pa.RecordBatch.from_pydict({
            "row": row[window[heads]], "low": (place + at)[heads].astype(np.int32), "high": (place + at)[last].astype(np.int32) + np.int32(SPAN)})


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 200 bytes from all documents and return what was removed and a digest of the rest."""
    cleaned = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

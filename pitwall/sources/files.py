"""Writing many small Parquet files at paths that the data names."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame

from pitwall import runtime

# Characters that Hive-style folder names hold as their codes.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def partition_path(columns: Sequence[str], values: Sequence) -> str:
    """Hive-style path of the partition with the given values."""
    return "/".join(f"{c}=" + ("__HIVE_DEFAULT_PARTITION__" if v is None or v == "" else
                               _ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", str(v))) for c, v in zip(columns, values, strict=True))


def _runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Pieces of sorted batches with equal values in the first ``n_keys`` columns: the values, and the other columns."""
    for batch in batches:
        changes = np.zeros(max(batch.num_rows - 1, 0), bool)
        for key in batch.columns[:n_keys]:
            codes = key.dictionary_encode().indices.fill_null(-1).to_numpy()
            changes |= codes[1:] != codes[:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        content = batch.select(batch.schema.names[n_keys:])
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            if last > first:
                yield tuple(key[first].as_py() for key in batch.columns[:n_keys]), content.slice(first, last - first)


def write_files(rows: DataFrame, folder: str, keys: Sequence[str], path_of: Callable[..., str],
                convert: Callable[[pa.Table], pa.Table] | None = None) -> None:
    """Write the rows of each combination of ``keys`` as one Parquet file at ``path_of(*values)`` below ``folder``.

    Tasks write whole files themselves, under a hidden name first, so each file is replaced at once and a repeated task
    changes nothing. Thus a file costs a few milliseconds of one core, whereas Spark's own writer for partitioned tables
    also has its driver move every folder. The files don't hold the ``keys``. ``convert`` changes a file's rows, given whole,
    before they are written.
    """
    root = runtime.uri(rows.sparkSession, folder)
    n_keys = len(keys)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(root)
        written = 0
        for values, pieces in groupby(_runs(batches, n_keys), itemgetter(0)):
            parent, name = f"{base}/{path_of(*values)}".rsplit("/", 1)
            store.create_dir(parent, recursive=True)
            hidden, writer = f"{parent}/.{name}.{uuid.uuid4().hex}", None
            content = (piece for _, piece in pieces)
            if convert:
                content = convert(pa.Table.from_batches(content)).combine_chunks().to_batches()
            for piece in content:
                writer = writer or pq.ParquetWriter(hidden, piece.schema, filesystem=store)
                writer.write_batch(piece)
            writer.close()
            store.move(hidden, f"{parent}/{name}")
            sums = f"{parent}/.{name}.crc"  # Hadoop's checksums of a former file; it ignores an empty list
            if store.get_file_info(sums).type == FileType.File:
                store.open_output_stream(sums).close()
            written += 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([written], pa.int64())})

    content = [c for c in rows.columns if c not in keys]
    (rows.select(*keys, *content).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(write, "files long")
     .write.format("noop").mode("overwrite").save())

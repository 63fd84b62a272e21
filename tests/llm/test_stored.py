"""Intermediate tables whose rows hold whole blocks of texts."""

from __future__ import annotations

import glob

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pitwall.llm import stored


def test_rows_of_many_bytes_are_not_gathered_in_memory(spark):
    """Twelve rows of 8 MB in one task, made up of random bytes, which don't shrink when they are compressed."""

    def fill(batches):
        for batch in batches:
            for k in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"id": [k], "block": [np.random.default_rng(k).bytes(1 << 23)]})

    table = stored.stored(spark.range(0, 12, 1, 1).mapInArrow(fill, "id long, block binary"), "wide-rows")
    (file,) = glob.glob(f"{table._stored_path.removeprefix('file:')}/*.parquet")
    groups = pq.read_metadata(file)
    assert max(groups.row_group(k).num_rows for k in range(groups.num_row_groups)) <= 4
    assert table.agg(F.count("id"), F.sum(F.length("block"))).first()[:] == (12, 12 << 23)
    stored.drop(table)

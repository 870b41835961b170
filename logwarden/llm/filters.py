"""A bitmap of hashes with a fixed size, to drop most rows of a large table
before an exact join. It never drops a row that the join would keep."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.textbytes import mix

# 2**26 bits are 8 MB, whatever the number of hashes. A fuller bitmap passes
# more rows on to the join that follows and changes no result.
BITS = 26


def bitmap(hashes: DataFrame, column: str, bits: int = BITS) -> Broadcast:
    """Broadcast the bitmap of a column of 64-bit hashes (nulls don't count)."""
    cells = (hashes.where(F.col(column).isNotNull())
             .groupBy(F.shiftrightunsigned(column, 70 - bits).alias("cell"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")).alias("set")).toArrow())
    table = np.zeros(1 << (bits - 6), np.int64)
    table[cells["cell"].to_numpy()] = cells["set"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def possible(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the bitmap."""
    shift = np.uint64(64 - int(len(table)).bit_length() + 1)
    return (table[hashes >> shift] >> (hashes & np.uint64(63))) & np.uint64(1) != 0


def id_hash(ids: np.ndarray) -> np.ndarray:
    return mix(ids.astype(np.int64).view(np.uint64))


def ids_bitmap(ids: DataFrame, column: str, bits: int = BITS) -> Broadcast:
    """Broadcast the bitmap of a column of integer ids (nulls don't count)."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = id_hash(batch.column(0).to_numpy(zero_copy_only=False))
            yield pa.record_batch([pa.array(h.view(np.int64))], ["hash"])

    return bitmap(ids.select(F.col(column).cast("long")).where(F.col(column).isNotNull())
                  .mapInArrow(hashed, "hash long"), "hash", bits)


def where_possible(rows: DataFrame, column: str, known: Broadcast, wanted: bool = True) -> DataFrame:
    """The rows whose integer id may be in the bitmap, or all others."""
    at = rows.columns.index(column)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = id_hash(batch.column(at).fill_null(0).to_numpy(zero_copy_only=False))
            yield batch.filter(pa.array(possible(known.value, h) == wanted))

    return rows.mapInArrow(kept, rows.schema)


def with_ids(rows: DataFrame, column: str, ids: DataFrame, bits: int = BITS) -> DataFrame:
    """The rows whose integer id is in ``ids`` (one column of the same name,
    distinct). A bitmap first drops most others, so that only about the rows
    returned are shuffled."""
    return where_possible(rows, column, ids_bitmap(ids, column, bits)).join(ids, column, "left_semi")

"""Duplicate fingerprint detection over a very large number of small records.

Most fingerprints in a corpus are unique, and Spark's per-row overhead would be several times the
payload. Records are therefore packed by bucket for a single shuffle, and only those with a
duplicate fingerprint are unpacked into rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.arrays import Ragged, mix, lengths_to_offsets, run_starts
from tillwise.llm.frames import Columns, BatchTransform, map_partitions
from tillwise.operators.shuffles import repartition_for_fanout

BUCKET_RECORDS = 400_000

_NUMPY_TYPES = {"long": np.int64, "int": np.int32, "short": np.int16}


def recurring(
    df: DataFrame, records: BatchTransform, schema: str, expected_count: int
) -> DataFrame:
    """Return all records whose ``key`` occurs more than once.

    ``records`` converts a batch of ``df`` to the NumPy columns in ``schema``, all integers.
    ``expected_count`` estimates the number of records and determines the number of buckets.

    A key that repeats within one buffer is already a known duplicate. One of its records goes to
    the key's bucket and the rest are salted, so hot keys do not cause skew. A retried task must
    assign the same buckets, so ``df`` must be a scan or sorted within its partitions.
    """
    types = {
        name: _NUMPY_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(3 * num_partitions, expected_count // BUCKET_RECORDS)
    packed_schema = ", ".join(f"{name} binary" for name in (*types, "recurs"))
    packed = map_partitions(
        df,
        partial(_pack_buckets, num_buckets),
        f"bucket long, {packed_schema}",
        partial(_buffer_records, records, types),
    )

    def keep_duplicates(bucket: pa.Table) -> pa.Table:
        columns = {
            name: Ragged.from_binary(bucket[name], dtype).values
            for name, dtype in types.items()
        }
        is_duplicate = (
            _flag_duplicate_keys(columns["key"])[0]
            | Ragged.from_binary(bucket["recurs"], bool).values
        )
        return pa.table(
            {name: values[is_duplicate] for name, values in columns.items()}
        )

    return (
        repartition_for_fanout(packed, "bucket")
        .groupBy("bucket")
        .applyInArrow(keep_duplicates, schema)
    )


def _buffer_records(
    records: BatchTransform, types: dict, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    def concat_chunks(chunks: list[Columns]) -> Columns:
        return {
            name: np.concatenate(
                [chunk[name].astype(dtype, copy=False) for chunk in chunks]
            )
            for name, dtype in types.items()
        }

    chunks, count = [], 0
    for batch in batches:
        for chunk in records(batch):
            chunks.append(chunk)
            count += len(chunk["key"])
            if count >= BUCKET_RECORDS:
                yield concat_chunks(chunks)
                chunks, count = [], 0
    if count:
        yield concat_chunks(chunks)


def _pack_buckets(buckets: int, load: Columns) -> Iterator[Columns]:
    is_duplicate, is_representative = _flag_duplicate_keys(load["key"])
    salt = np.where(is_representative, 0, np.arange(len(is_representative)))
    bucket_ids = mix((load["key"] + salt).view(np.uint64)) % np.uint64(buckets)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    used_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    yield {"bucket": used_buckets} | {
        name: Ragged(values[order], lengths_to_offsets(sizes)).to_binary()
        for name, values in {**load, "recurs": is_duplicate}.items()
    }


def _flag_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for records with a duplicate key and for one representative record per key."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    is_duplicate, is_representative = np.empty((2, len(keys)), bool)
    is_duplicate[order], is_representative[order] = (
        ~(starts & np.roll(starts, -1)),
        starts,
    )
    return is_duplicate, is_representative

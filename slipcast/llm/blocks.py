"""Vectorized processing of document blocks, and corpus-wide aggregation by key.

A block is a few megabytes of consecutive rows, or a single oversized row. Processing one block at a time bounds task
memory regardless of partition size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slipcast.functions.draws import hash_keys
from slipcast.functions.sparse import run_starts
from slipcast.llm.words import lengths_to_offsets, concat_ranges
from slipcast.operators.joins import union_all
from slipcast.session import session_settings, ship_package
from slipcast.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
# Per-row overhead added to the text size. It keeps a block of empty texts below 2**ROW_BITS rows.
ROW_BYTES = 128
ROW_BITS = 16
BLOCKS_PER_TASK = 1 << 20
# Bytes of input text per aggregation shard.
SHARD_BYTES = 8 << 20
SHARDS_PER_TASK = 16
# Maximum number of shards that a block or shard writes to, which keeps messages at a kilobyte or more.
MAX_FAN_OUT = 4096
REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, values binary"
RESPONSE_SCHEMA = (
    "block bigint, shard bigint, changes binary, n_keys bigint, total bigint"
)
# For multi-megabyte rows: keep Parquet row groups small, and check their size after every row.
BLOB_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}

Columns = Sequence[pa.Array | np.ndarray | list]


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Map each block of ``df`` to the columns returned by ``func``, without a shuffle."""
    to_batch = make_batch_builder(schema)
    return _map_block_iterator(
        df, lambda blocks: (to_batch(func(block)) for block in blocks), schema
    )


def map_numbered_blocks(
    df: DataFrame,
    func: Callable[[int, pa.RecordBatch], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Like ``map_blocks``, but also pass a unique block number. Materialize the result before relying on the numbers."""
    to_batch = make_batch_builder(schema)

    def process_partition(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(
            blocks, TaskContext.get().partitionId() * BLOCKS_PER_TASK
        ):
            yield to_batch(func(number, block))

    return _map_block_iterator(df, process_partition, schema)


def make_batch_builder(schema: StructType | str) -> Callable[[Columns], pa.RecordBatch]:
    """Return an executor-side function that builds a record batch with the given Spark schema from columns."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def materialize_blobs(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of blobs and eagerly clean up its shuffle files."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, BLOB_WRITE_OPTIONS)


class StoredBlocks:
    """A DataFrame materialized as numbered, compressed blocks in the shared scratch directory.

    Joining every n-gram to its count would shuffle several times the size of the corpus. Instead, each block
    pre-aggregates its keys and sends them, packed, to the shards that own their hash ranges. The shards respond with
    totals in request order, so responses need no keys. On a large corpus, messages pass through intermediate shards;
    see ``_ButterflyNetwork``. Because blocks and responses are materialized, a retried task sees exactly the keys that
    were requested.

    ``prepare`` is applied to each block before it is stored, so preprocessing shared by all passes runs only once.
    """

    def __init__(
        self,
        df: DataFrame,
        prepare: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda block: block,
    ):
        self.schema = df.schema
        serialize = partial(_serialize_block, prepare)
        self.table = materialize_blobs(
            map_numbered_blocks(
                df, serialize, "block bigint, n_bytes bigint, rows binary"
            )
        )
        n_bytes = self.table.agg(F.sum("n_bytes")).first()[0] or 0
        self.n_shards = max(2, math.ceil(n_bytes / SHARD_BYTES))

    def each(
        self, func: Callable[[int, pa.RecordBatch], Columns], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func(number, block)`` to each block, without a shuffle."""
        to_batch = make_batch_builder(schema)

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, blob in zip(batch["block"].to_pylist(), batch["rows"]):
                    yield to_batch(func(number, _deserialize_block(blob)))

        return self.table.select("block", "rows").mapInArrow(process_partition, schema)

    def meet(
        self,
        messages_df: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], Columns],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages_df`` on ``block`` and apply ``func(number, block, messages)`` to each."""
        to_batch = make_batch_builder(schema)

        def process_cogroup(block_table: pa.Table, messages: pa.Table) -> pa.Table:
            return pa.table(
                to_batch(
                    func(
                        block_table["block"][0].as_py(),
                        _deserialize_block(block_table["rows"][0]),
                        messages,
                    )
                )
            )

        return (
            self._group(self.table, "block")
            .cogroup(self._group(messages_df, "block"))
            .applyInArrow(process_cogroup, schema)
        )

    def totals(
        self,
        aggregate_block: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
        combine: np.ufunc,
    ) -> DataFrame:
        """Aggregate the values of each key across all blocks, for use in ``map``.

        ``aggregate_block`` returns a block's sorted distinct 64-bit hashes and an integer value for each. Summed over
        the result, ``n_keys`` is the number of keys with a nonzero total, and ``total`` is the sum of all counts.
        """
        n_levels = next(n for n in count(1) if MAX_FAN_OUT**n >= self.n_shards)
        network = _ButterflyNetwork(
            math.ceil(self.n_shards ** (1 / n_levels) - 1e-9), n_levels, combine
        )
        return self._answers(
            self.each(
                lambda number, block: network.ask(number, 1, *aggregate_block(block)),
                REQUEST_SCHEMA,
            ),
            network,
        )

    def _answers(
        self, requests_df: DataFrame, network: _ButterflyNetwork, level: int = 1
    ) -> DataFrame:
        """Return the responses of the shards at ``level``, recursively forwarding requests to any later levels."""
        to_request_batch = make_batch_builder(REQUEST_SCHEMA)
        to_response_batch = make_batch_builder(RESPONSE_SCHEMA)
        if level == network.n_levels:
            owner_groups = self._group(requests_df, "shard")
            return materialize_blobs(
                owner_groups.applyInArrow(
                    lambda requests: pa.table(
                        to_response_batch(network.answer(requests))
                    ),
                    RESPONSE_SCHEMA,
                )
            )
        relay_groups = self._group(materialize_blobs(requests_df), "shard")
        forwarded_df = relay_groups.applyInArrow(
            lambda requests: pa.table(to_request_batch(network.relay(requests, level))),
            REQUEST_SCHEMA,
        )
        cogrouped = relay_groups.cogroup(
            self._group(self._answers(forwarded_df, network, level + 1), "block")
        )
        return materialize_blobs(
            cogrouped.applyInArrow(
                lambda requests, responses: pa.table(
                    to_response_batch(network.answer(requests, responses))
                ),
                RESPONSE_SCHEMA,
            )
        )

    def _group(self, df: DataFrame, key: str) -> GroupedData:
        """Group by ``key``, repartitioning first if the corpus needs more than ``spark.sql.shuffle.partitions``."""
        n_partitions = math.ceil(self.n_shards / SHARDS_PER_TASK)
        needs_repartition = n_partitions > int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (df.repartition(n_partitions, key) if needs_repartition else df).groupBy(
            key
        )

    def map(
        self,
        func: Callable[..., Columns],
        schema: StructType | str,
        totals_dfs: Sequence[DataFrame],
    ) -> DataFrame:
        """Apply ``func(block, row_keys, *decoders)`` to each block.

        ``row_keys`` uniquely identify rows, including duplicates. There is one decoder per DataFrame in ``totals_dfs``.
        It converts the values that ``aggregate_block`` returned for this block into totals across all blocks.
        """
        n_totals = len(totals_dfs)

        def process_block(
            number: int, block: pa.RecordBatch, responses: pa.Table
        ) -> Columns:
            responses = responses.sort_by("shard")
            decoders = [
                _make_totals_decoder(
                    responses.filter(pc.field("kind") == kind)["changes"]
                )
                for kind in range(n_totals)
            ]
            return func(block, (number << ROW_BITS) + np.arange(len(block)), *decoders)

        responses_df = union_all(
            df.drop("n_keys").withColumn("kind", lit(kind))
            for kind, df in enumerate(totals_dfs)
        )
        return self.meet(responses_df, process_block, schema)

    def without(self, row_keys_df: DataFrame) -> DataFrame:
        """Return all rows except those listed in the ``row_key`` column. The blocks must have been stored unmodified."""

        def drop_rows(_: int, block: pa.RecordBatch, rows_to_drop: pa.Table) -> Columns:
            return block.take(
                np.delete(np.arange(len(block)), rows_to_drop["row"].to_numpy())
            ).columns

        key = col("row_key")
        positions_df = row_keys_df.select(
            shiftright(key, ROW_BITS).alias("block"),
            (key % (1 << ROW_BITS)).alias("row"),
        )
        return self.meet(positions_df, drop_rows, self.schema)


class _ButterflyNetwork(NamedTuple):
    """A butterfly network of shards, whose IDs have ``n_levels`` digits in base ``fan_out``.

    With an all-to-all exchange, the message count would grow quadratically with corpus size, and a hot key would reach
    its owner shard once per block. Instead, each level sets one more digit of the address to match the owner's.
    Intermediate shards partially aggregate their input, and each has a fan-in and fan-out of about ``fan_out``.
    """

    fan_out: int
    n_levels: int
    combine: np.ufunc

    def ask(
        self, sender: int, level: int, keys: np.ndarray, values: np.ndarray
    ) -> Columns:
        """Build the requests that route sorted, distinct keys from a block or shard to the shards at ``level``."""
        owner_shards = (
            keys // np.uint64(2**64 // self.fan_out**self.n_levels + 1)
        ).astype(np.int64)
        address = hash_keys(np.array([sender]), 0)[0] >> 16 if level == 1 else sender
        stride = self.fan_out ** (self.n_levels - level)
        shard_prefixes, sizes = np.unique(owner_shards // stride, return_counts=True)
        payloads = _split_into_blobs(
            keys, lengths_to_offsets(sizes) * keys.itemsize
        ), _encode_varints(values, sizes)
        return [
            np.full(len(shard_prefixes), sender),
            shard_prefixes * stride + address % stride,
            *payloads,
        ]

    def relay(self, requests: pa.Table, level: int) -> Columns:
        keys, totals, *_ = self._combined(requests)
        return self.ask(requests["shard"][0].as_py(), level + 1, keys, totals)

    def answer(
        self, requests: pa.Table, owner_responses: pa.Table | None = None
    ) -> Columns:
        """Build one response per request. The first also carries the summary statistics of the aggregated keys."""
        keys, totals, values, order, sizes = self._combined(requests)
        summary = np.zeros((2, len(requests)), np.int64)
        if owner_responses is None:
            summary[:, 0] = np.count_nonzero(totals), totals.sum()
        else:
            summary[:, 0] = [
                owner_responses[name].to_numpy().sum() for name in ("n_keys", "total")
            ]
            totals ^= _decode_varints(owner_responses.sort_by("shard")["changes"])
        # Most keys occur in only one block, so the XOR delta between the total and the block's value is usually zero.
        values[order] ^= np.repeat(totals, sizes)
        deltas = _encode_varints(
            values, pc.binary_length(requests["keys"]).to_numpy() // keys.itemsize
        )
        return [
            requests["block"].to_numpy(),
            requests["shard"].to_numpy(),
            deltas,
            *summary,
        ]

    def _combined(self, requests: pa.Table) -> tuple[np.ndarray, ...]:
        """Aggregate requests by key. Return the distinct keys, totals, input values, key sort order and group sizes."""
        keys = _concat_blobs(requests["keys"]).view(np.uint64)
        values = _decode_varints(requests["values"])
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        totals = self.combine.reduceat(values[order], starts)
        return (
            keys[order[starts]],
            totals,
            values,
            order,
            np.diff(starts, append=len(keys)),
        )


def _map_block_iterator(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    ship_package(df.sparkSession)
    # mapInArrow treats a dot in a column name as nested field access, so temporarily use positional column names.
    column_names = df.columns
    renamed_df = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return renamed_df.mapInArrow(
        lambda batches: func(
            _split_batches(batch.rename_columns(column_names) for batch in batches)
        ),
        schema,
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    variable_width_types = (
        pa.string(),
        pa.binary(),
        pa.large_string(),
        pa.large_binary(),
    )
    for batch in batches:
        row_bytes = np.full(len(batch), ROW_BYTES)
        for column in batch.columns:
            if column.type in variable_width_types:
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        _, sizes = np.unique(np.cumsum(row_bytes) // BLOCK_BYTES, return_counts=True)
        for start, end in pairwise(lengths_to_offsets(sizes)):
            yield batch.slice(start, end - start)


def _serialize_block(prepare: Callable, number: int, block: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    prepared = prepare(block)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, prepared.schema, options=options) as writer:
        writer.write_batch(prepared)
    return [[number], [block.nbytes], [sink.getvalue().to_pybytes()]]


def _deserialize_block(blob: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        blob.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _split_into_blobs(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array into blobs at byte offsets. Per-blob work is avoided because large corpora produce tiny blobs."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_blobs(blobs: pa.ChunkedArray) -> np.ndarray:
    blob_list = pa.ListArray.from_arrays([0, len(blobs)], blobs.combine_chunks())
    return np.frombuffer(pc.binary_join(blob_list, b"")[0].as_buffer(), np.uint8)


def _encode_varints(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode integers as varints, ``sizes[i]`` of them in blob i. Each byte has seven data bits and a continuation bit."""
    values = values.astype(np.uint64)
    widths = (
        np.searchsorted(128 ** np.arange(1, 10, dtype=np.uint64), values, side="right")
        + 1
    )
    shifts = 7 * concat_ranges(np.zeros_like(widths), widths)
    offsets = lengths_to_offsets(widths)
    data = (np.repeat(values, widths) >> shifts.view(np.uint64)).astype(np.uint8) | 128
    data[offsets[1:] - 1] &= 127
    return _split_into_blobs(data, offsets[lengths_to_offsets(sizes)])


def _decode_varints(blobs: pa.ChunkedArray) -> np.ndarray:
    """Decode the varints in all blobs into a single flat array."""
    data = _concat_blobs(blobs)
    widths = np.diff(np.flatnonzero(data < 128), prepend=-1)
    parts = (data & 127).astype(np.int64) << 7 * concat_ranges(
        np.zeros_like(widths), widths
    )
    return np.add.reduceat(parts, lengths_to_offsets(widths)[:-1])


def _make_totals_decoder(deltas: pa.ChunkedArray) -> Callable[[np.ndarray], np.ndarray]:
    return lambda values: values ^ _decode_varints(deltas)

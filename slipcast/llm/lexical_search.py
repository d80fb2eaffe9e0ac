"""Rank documents for many queries by BM25, using a pipelined, term-partitioned index.

Every term belongs to one *term partition* (the ``owner`` column), and the partitions are processed in order from the
rarest terms to the most common (Moffat et al., "A pipelined architecture for distributed text query evaluation",
2007). At each stage, the sparse score accumulators of a *query batch* (the ``bundle`` column) are cogrouped with that
partition's postings and updated with their contributions. The top documents are selected after the last stage.

The postings of a common term would not fit in one task, so the documents are also split into *shards* of a few
megabytes, and each batch runs through the pipeline once per shard. An accumulator is pruned as soon as the remaining
terms cannot raise it into the shard's top k, which never changes the result. Scores are integers, so the result does
not depend on summation order either.

Several batches are processed together as a *batch group* and share one copy of the postings. Groups run sequentially
and persist only their top documents, so disk usage scales with the corpus rather than with the number of queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    pmod,
    sequence,
    struct,
)

from slipcast.functions.sparse import get_entry_positions, run_starts
from slipcast.llm.blocks import (
    Columns,
    make_batch_builder,
    map_blocks,
    map_numbered_blocks,
    materialize_blobs,
)
from slipcast.llm.words import (
    TokenizedTexts,
    count_pairs,
    lengths_to_offsets,
    utf8_bytes,
)
from slipcast.operators.joins import lookup
from slipcast.operators.ranking import with_row_number, top_k_per_group
from slipcast.sources.scratch import materialize, scratch_folder, scratch_scope

QUERIES_PER_BATCH = 256
# Query batches per group. A task holds all their sparse accumulators for one shard and processes one batch at a time.
CONVOY_BUNDLES = 8
# Document frequency boundaries between term partitions, as fractions of the document count.
TERM_PARTITION_SHARES = (1 / 512, 1 / 64, 1 / 8)
# Target number of a term's posting lists per salt bucket, which one task joins to the queries containing the term.
LISTS_PER_LANE = 1024
# Size of the bitmap filter that lets shards skip most terms that appear in no query.
FILTER_BITS = 1 << 24
# Sentinel term whose posting list holds all documents in a shard, with the document lengths as counts.
DOC_LIST_TERM = ""
# Normalizes bytes for indexing: lowercases ASCII letters, keeps digits and non-ASCII bytes, maps the rest to spaces.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

POSTINGS_SCHEMA = "shard bigint, term string, n_docs bigint, n_uses bigint, rows array<int>, counts array<int>, doc_ids array<bigint>"
QUERY_BATCH_SCHEMA = (
    "shard bigint, bundle bigint, cells array<int>, scores array<bigint>"
)
HIT_SCHEMA = "item_no bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic, with k1 in tenths and b in percent.

    Given N documents with at least one term and L terms in total, a term with document frequency df has IDF weight
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A document of n terms has length norm
    ``m = 100 - b + b * n * N // L``, and tf occurrences score ``10**9 * tf // (1000 * tf + k1 * m)`` times the weight.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    FULL_CREDIT = 10**6

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 cannot be negative, and b is from 0 to 100 percent.")

    def norms(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        # Use Python integers because the product can overflow 64 bits on a large corpus.
        scaled_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        )
        return 100 - self.b_percent + scaled_lengths.astype(np.int64)

    def credits(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        term_freqs = 1000 * term_freqs.astype(np.int64)
        return self.FULL_CREDIT * term_freqs // (term_freqs + self.k1_tenths * norms)


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return each query's top ``k`` documents with a positive score: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Both inputs have a ``text`` column, which is never truncated. Terms are runs of ASCII letters, digits and non-ASCII
    characters, with ASCII letters lowercased. A query term counts once per occurrence. Ties are broken by ascending
    ``doc_id``, nulls last.

    A null or empty text has no terms: as a query it matches nothing, and as a document it is not counted. Each row of
    ``docs`` is a separate document, so a duplicated row is listed twice. Rows of ``queries`` are deduplicated, and
    different texts with the same ``item_id``, which may be null, are combined into one query. Other columns are
    ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    queries = queries.select(struct("item_id").alias("item"), "text").distinct()
    items = with_row_number(
        queries.select("item").distinct(), ["item"], "item_no", start=0
    )
    numbered_queries = queries.join(items, "item").select("item_no", "text")
    query_terms = materialize(
        map_blocks(
            numbered_queries,
            _extract_query_terms,
            "item_no bigint, term string, n_uses bigint, bit int",
        )
    )

    index_shard = partial(_build_posting_lists, _broadcast_term_filter(query_terms))
    postings = materialize_blobs(
        map_numbered_blocks(docs.select("doc_id", "text"), index_shard, POSTINGS_SCHEMA)
    )
    agg_exprs = [
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_uses").alias("n_terms"),
        count("*").alias("n_shards"),
    ]
    term_stats = materialize(postings.groupBy("term").agg(*agg_exprs))
    n_docs, n_terms, n_shards = term_stats.filter(col("term") == DOC_LIST_TERM).drop(
        "term"
    ).first() or (0, 0, 1)

    spark = docs.sparkSession
    stage = _ScoringStage(scoring, k, n_docs, n_terms)
    ranks_path = scratch_folder(spark, "ranks")
    queries_per_group = CONVOY_BUNDLES * QUERIES_PER_BATCH
    for start in range(0, items.count(), queries_per_group):
        with scratch_scope(spark):
            group_terms = query_terms.filter(
                col("item_no").between(start, start + queries_per_group - 1)
            )
            hits = _run_pipeline(
                _serve(
                    _build_term_requests(group_terms, term_stats, n_docs),
                    postings,
                    n_shards,
                ),
                stage,
            )
            top_hits = materialize_blobs(
                top_k_per_group(
                    hits,
                    ["item_no"],
                    [desc("score"), asc_nulls_last("doc_id")],
                    k,
                    "rank",
                )
            )
            top_hits.write.mode("append").parquet(ranks_path)
    ranked = spark.read.schema(f"{HIT_SCHEMA}, rank int").parquet(ranks_path)
    return ranked.join(items, "item_no").select(
        "item.item_id", "rank", "doc_id", "score"
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize a block of texts into normalized terms."""
    data, offsets = utf8_bytes(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(TERM_TRANSLATION_TABLE)),
    ]
    return TokenizedTexts.split(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(pa.string())
    )


def _filter_bit_positions(terms: TokenizedTexts) -> np.ndarray:
    return (terms.vocabulary_hashes % np.uint64(FILTER_BITS)).astype(np.int32)


def _extract_query_terms(block: pa.RecordBatch) -> Columns:
    terms = split_terms(block["text"])
    rows, term_ids, counts = count_pairs(terms.rows, terms.ids)
    return [
        block["item_no"].take(rows),
        terms.vocabulary.take(term_ids),
        counts,
        _filter_bit_positions(terms)[term_ids],
    ]


def _broadcast_term_filter(query_terms: DataFrame) -> Broadcast:
    """Broadcast a fixed-size bitmap with the bit of every query term set."""
    bitmap_words = (
        query_terms.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return query_terms.sparkSession.sparkContext.broadcast(bitmap)


def _build_posting_lists(
    bitmap: Broadcast, shard: int, block: pa.RecordBatch
) -> Columns:
    """Build a shard's document list, followed by a posting list for each term that passes the filter.

    Rows are numbered in ``doc_id`` order.
    """
    block = block.sort_by("doc_id")
    terms = split_terms(block["text"])
    bits = _filter_bit_positions(terms)
    matched_positions = np.flatnonzero(
        (bitmap.value[bits // 64] >> bits % 64 & 1).astype(bool)[terms.ids]
    )
    term_ids, rows, counts = count_pairs(
        terms.ids[matched_positions], terms.rows[matched_positions]
    )
    starts = run_starts(term_ids)
    doc_freqs = np.diff(starts, append=len(term_ids))
    offsets = lengths_to_offsets(np.append(len(block), doc_freqs))
    rows, counts = np.append(np.arange(len(block)), rows), np.append(
        terms.lengths, counts
    )
    return [
        np.full(len(starts) + 1, shard),
        pa.concat_arrays(
            [pa.array([DOC_LIST_TERM]), terms.vocabulary.take(term_ids[starts])]
        ),
        np.append(np.count_nonzero(terms.lengths), doc_freqs),
        np.add.reduceat(counts, offsets[:-1]),
        *[
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (rows, counts)
        ],
        pa.ListArray.from_arrays(
            np.minimum(offsets, len(block)), block["doc_id"].cast(pa.int64())
        ),
    ]


def _build_term_requests(
    query_terms: DataFrame, term_stats: DataFrame, n_docs: int
) -> DataFrame:
    """Aggregate a batch group's queries by term partition and ``term`` into ``askers``: (query number, weight) pairs.

    Every query also requests the document list from each partition, with the total weight of its terms in later
    partitions.
    """
    doc_freq = col("n_docs")
    term_partition = col("owner")
    weighted_terms = lookup(
        query_terms, term_stats.select("term", doc_freq), "term", spread_by="item_no"
    ).select(
        "item_no",
        "term",
        sum(
            (doc_freq > fraction * n_docs).cast("int")
            for fraction in TERM_PARTITION_SHARES
        ).alias("owner"),
        (col("n_uses") * floor(1000 * ln((2 * n_docs + 2) / (2 * doc_freq + 1)))).alias(
            "weight"
        ),
    )
    remaining_weights = weighted_terms.withColumn(
        "stage", explode(lit(list(range(len(TERM_PARTITION_SHARES) + 1))))
    ).select(
        "item_no",
        lit(DOC_LIST_TERM),
        "stage",
        col("weight") * (term_partition > col("stage")).cast("int"),
    )
    return (
        weighted_terms.union(remaining_weights)
        .groupBy(term_partition, "term", "item_no")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(term_partition, "term")
        .agg(collect_list(struct("item_no", "weight")).alias("askers"))
    )


def _serve(requests: DataFrame, postings: DataFrame, n_shards: int) -> DataFrame:
    """Join posting lists to the queries that request them.

    A common term has a posting list in every shard, so the join is salted on ``lane`` to limit skew.
    """
    n_salt_buckets = math.ceil(n_shards / LISTS_PER_LANE)
    replicated_requests = requests.withColumn(
        "lane", explode(sequence(lit(0), lit(n_salt_buckets - 1)))
    )
    salted_postings = postings.withColumn(
        "lane", pmod(F.hash("shard"), lit(n_salt_buckets))
    ).drop("n_docs", "n_uses")
    return materialize_blobs(
        salted_postings.join(
            replicated_requests.hint("merge"), ["term", "lane"]
        ).sortWithinPartitions("owner")
    )


def _run_pipeline(matched_postings: DataFrame, stage: _ScoringStage) -> DataFrame:
    """Run the initially empty accumulators through every term partition. The last stage selects each shard's top k."""
    accumulators = matched_postings.sparkSession.createDataFrame(
        [], QUERY_BATCH_SCHEMA
    ).limit(0)
    steps = [(stage.pass_on, QUERY_BATCH_SCHEMA)] * len(TERM_PARTITION_SHARES) + [
        (stage.select, HIT_SCHEMA)
    ]
    for term_partition, (step, schema) in enumerate(steps):
        postings_by_shard = matched_postings.filter(
            col("owner") == term_partition
        ).groupBy("shard")
        accumulators = (
            accumulators.groupBy("shard")
            .cogroup(postings_by_shard)
            .applyInArrow(_make_cogroup_function(step, schema), schema)
        )
    return accumulators


def _make_cogroup_function(
    step: Callable[[pa.Table, pa.Table], Columns], schema: str
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    build_batch = make_batch_builder(schema)
    return lambda accumulators, postings: pa.table(
        build_batch(step(accumulators, postings.sort_by("term")))
    )


class _ScoringStage(NamedTuple):
    """Scores a batch group against one term partition of one shard.

    ``postings`` holds that partition's posting lists, with the document list first.
    """

    scoring: Bm25
    k: int
    n_docs: int
    n_terms: int

    def pass_on(self, accumulators: pa.Table, postings: pa.Table) -> Columns:
        """Return one row per query batch, with its updated accumulators for the next stage."""
        batch_ids, cells, scores = map(
            list, zip(*self._accumulate(accumulators, postings))
        )
        return [
            [postings["shard"][0].as_py()] * len(batch_ids),
            batch_ids,
            cells,
            scores,
        ]

    def select(self, accumulators: pa.Table, postings: pa.Table) -> Columns:
        """Return each query's top ``k`` documents in the shard. Rows are in ID order, so a stable sort breaks ties."""
        doc_ids = postings["doc_ids"][0].values
        batch_ids, cells, scores = zip(*self._accumulate(accumulators, postings))
        slots, rows = np.divmod(np.concatenate(cells), len(doc_ids))
        item_nos = (
            np.repeat(batch_ids, list(map(len, cells))) * QUERIES_PER_BATCH + slots
        )
        scores = np.concatenate(scores)
        top_k_idx = np.lexsort((-scores, item_nos))[
            np.arange(len(scores)) - item_nos.searchsorted(item_nos) < self.k
        ]
        return [item_nos[top_k_idx], doc_ids.take(rows[top_k_idx]), scores[top_k_idx]]

    def _accumulate(
        self, accumulators: pa.Table, postings: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Add this partition's term scores and yield each batch's ID, unpruned cells and their scores.

        Cells are flat indices into the batch's query-by-document score matrix, ordered by query and then by row.
        """
        offsets = lengths_to_offsets(pc.list_value_length(postings["rows"]).to_numpy())
        rows, counts = (
            pc.list_flatten(postings[name]).to_numpy() for name in ("rows", "counts")
        )
        norms = self.scoring.norms(counts[: offsets[1]], self.n_docs, self.n_terms)
        tf_scores = self.scoring.credits(counts, norms[rows])

        requests = postings["askers"].combine_chunks()
        list_ids = np.repeat(
            np.arange(len(postings)), requests.value_lengths().to_numpy()
        )
        item_nos, weights = (field.to_numpy() for field in requests.flatten().flatten())
        batch_ids, slots = np.divmod(item_nos, QUERIES_PER_BATCH)
        for batch_id in np.unique(batch_ids).tolist():
            batch_accumulators = accumulators.filter(
                pc.equal(accumulators["bundle"], batch_id)
            )
            scores = np.zeros((QUERIES_PER_BATCH, len(norms)), np.int64)
            max_remaining = np.zeros(QUERIES_PER_BATCH, np.int64)
            scores.put(
                *(
                    pc.list_flatten(batch_accumulators[name]).to_numpy()
                    for name in ("cells", "scores")
                )
            )
            doc_list_idx, term_idx = (
                np.flatnonzero((batch_ids == batch_id) & mask)
                for mask in (list_ids == 0, list_ids > 0)
            )
            max_remaining[slots[doc_list_idx]] = (
                weights[doc_list_idx] * self.scoring.FULL_CREDIT
            )
            for slot in np.unique(slots[term_idx]):
                query_term_idx = term_idx[slots[term_idx] == slot]
                entries, sizes = get_entry_positions(offsets, list_ids[query_term_idx])
                np.add.at(
                    scores[slot],
                    rows[entries],
                    tf_scores[entries] * weights[query_term_idx].repeat(sizes),
                )
            cells = self._hopeful(scores, max_remaining)
            yield batch_id, cells, scores.ravel()[cells]

    def _hopeful(self, scores: np.ndarray, max_remaining: np.ndarray) -> np.ndarray:
        """Return the cells that can still reach their query's k-th highest score.

        Pruning is safe because a pruned cell that a later stage recreates still ends below that score.
        """
        kth_idx = scores.shape[1] - min(self.k, scores.shape[1])
        thresholds = np.maximum(
            np.partition(scores, kth_idx)[:, kth_idx] - max_remaining, 1
        )
        return np.flatnonzero(scores >= thresholds[:, None]).astype(np.int32)

"""Exact top-k inner products by a uniform threshold in three phases.

The score of a query and a candidate is a sum over ``lists`` groups of
dimensions.  Each group gives every query a list of partial scores.

1. The best entries of every local list are gathered and scored in full.  The
   k-th best of a query's gathered scores is a safe cutoff: the final k-th score
   cannot be lower.
2. A candidate that reaches the cutoff has at least one partial score of
   ``cutoff / lists``.  With the cutoffs sent back, the local lists yield all
   such entries.
3. Their remaining partial scores are added, and the best k are kept.

Scores are integers, so the result is exact.  Work is dealt in cells of a block
of queries and a block of candidates, each of bounded size; a cell returns at
most k entries a query however many scores tie.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.vectors import finite_vectors, matrix
from encore.session import stable

BLOCK_ROWS = 2048
_FOUND = "query_id bigint, id bigint, score bigint"


def _partial_scores(queries: pa.Table, rows: pa.Table, width: int, lists: int) -> np.ndarray:
    """Partial scores, as ``lists`` integer matrices of queries by candidates."""
    q, c = matrix(queries.column("vec"), width), matrix(rows.column("vec"), width)
    largest = (np.abs(q).max() if q.size else 0.0) * (np.abs(c).max() if c.size else 0.0) * width
    if largest >= 2.0 ** 53:  # beyond what doubles hold exactly
        q, c = q.astype(np.int64), c.astype(np.int64)
    groups = np.array_split(np.arange(width), lists)
    return np.stack([(q[:, g] @ c[:, g].T).astype(np.int64) for g in groups])


def _best(ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best allowed entries: highest score first, then smallest id."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        least = np.partition(scores[at], len(at) - k)[len(at) - k]
        at = at[scores[at] >= least]
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _table(query_ids: np.ndarray, ids: np.ndarray, totals: np.ndarray, picks: list[np.ndarray]) -> pa.Table:
    row = np.repeat(np.arange(len(picks)), [len(p) for p in picks])
    at = np.concatenate([*picks, np.zeros(0, np.int64)]).astype(np.int64)
    return pa.table({"query_id": pa.array(query_ids[row], pa.int64()), "id": pa.array(ids[at], pa.int64()),
                     "score": pa.array(totals[row, at], pa.int64())})


def _gather(width: int, lists: int, k: int):
    """Phase 1 for one cell: score the heads of each query's local lists in full."""
    def phase(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids, query_ids = (t.column("id").to_numpy() for t in (rows, queries))
        partial = _partial_scores(queries, rows, width, lists)
        totals, picks = partial.sum(axis=0), []
        for i, own in enumerate(query_ids):
            heads = np.zeros(len(ids), dtype=bool)
            for part in partial[:, i]:
                heads[_best(ids, part, ids != own, k)] = True
            picks.append(_best(ids, totals[i], heads, k))
        return _table(query_ids, ids, totals, picks)

    return phase


def _collect(width: int, lists: int, k: int):
    """Phases 2 and 3 for one cell: entries that can reach the cutoff, then their full scores."""
    def phase(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids, query_ids = (t.column("id").to_numpy() for t in (rows, queries))
        cutoffs = queries.column("cutoff").to_numpy()
        partial = _partial_scores(queries, rows, width, lists)
        enough = (partial >= -(-cutoffs // lists)[None, :, None]).any(axis=0)
        totals, picks = np.zeros(enough.shape, dtype=np.int64), []
        for i, own in enumerate(query_ids):
            at = np.flatnonzero(enough[i])
            totals[i, at] = partial[:, i, at].sum(axis=0)
            picks.append(_best(ids, totals[i], enough[i] & (totals[i] >= cutoffs[i]) & (ids != own), k))
        return _table(query_ids, ids, totals, picks)

    return phase


def _in_cells(queries: DataFrame, rows: DataFrame, query_blocks: int, row_blocks: int, phase) -> DataFrame:
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    fresh = queries.select([F.col(c).alias(c) for c in queries.columns])  # both sides stem from one table
    left = fresh.withColumn("q", own(query_blocks)).withColumn("c", every(row_blocks))
    right = rows.withColumn("c", own(row_blocks)).withColumn("q", every(query_blocks))
    return left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(phase, _FOUND)


def exact_top_k(table: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                vector_col: str = "embedding", scale: int = 1024, lists: int = 2) -> DataFrame:
    """``query_id, rank, id_col, score``: the k highest scores of every query row.

    Components are turned into integers, ``floor(scale * x)``.  Queries are the
    rows where ``is_query`` holds, each once; candidates are all rows with
    another id.  Ties go to the smaller id.  Rows whose vector is null or holds
    a null or non-finite component take no part; shorter vectors count as ending
    in zeros.  With fewer than k candidates all are returned, and an empty table
    gives an empty result.  Other columns play no part.
    """
    whole = F.transform("vec", lambda x: F.floor(x.cast("double") * scale))
    rows = stable(finite_vectors(table, id_col, vector_col, is_query).withColumn("vec", whole))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("keep").alias("q"), F.max(F.size("vec")).alias("w")).first()
    width = max(size["w"] or 0, 1)
    spread = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_blocks = max(1, math.ceil(size["q"] / BLOCK_ROWS))
    row_blocks = max(spread, math.ceil(size["n"] / BLOCK_ROWS))
    queries, rows = rows.where("keep").select("id", "vec").dropDuplicates(["id"]), rows.select("id", "vec")

    ordered = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    gathered = _in_cells(queries, rows, query_blocks, row_blocks, _gather(width, lists, k))
    cutoffs = (gathered.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= k)
               .groupBy(F.col("query_id").alias("id"))
               .agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("cutoff")))
    lowest = F.lit(-(1 << 62))  # fewer than k candidates: everything qualifies
    sent = queries.join(stable(cutoffs), "id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest))
    found = _in_cells(sent, rows, query_blocks, row_blocks, _collect(width, lists, k))
    return (found.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))

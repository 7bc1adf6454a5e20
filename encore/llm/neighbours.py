"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves the space again and again by a hyperplane between two random
vectors.  The trees are fitted on a bounded sample, but every vector is placed
in one leaf of each.  A query walks all trees at once: a single priority queue
holds the open branches of the whole forest, nearest first by the summed squared
distances to the hyperplanes that a branch lies behind, and gives up leaves
until ``visits`` are found.  The members of those leaves are then scored exactly.

Nearness is the largest inner product.  Vectors get one more component that
makes them equally long, so that their angle to a query orders them by it.

Equal vectors are indexed once with the smallest ids that can matter, and equal
queries are searched once, so a vector that fills a third of the table is no
hot spot.  Leaves of more than ``LEAF_CHUNK`` vectors are scored in chunks.

How many leaves a query needs depends on the data.  Vectors without clusters
need about half of all leaves for a recall of 0.9; clustered ones need few.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.vectors import finite_vectors, matrix
from encore.session import stable

SAMPLE_ROWS = 20_000
LEAF_CHUNK = 4096
LEAF_LEAST = 16
SALT_ROWS = 4096


class ProjectionForest:
    """Random-projection trees; a tree with ``depth`` levels has ``2 ** depth`` leaves."""

    def __init__(self, sample: np.ndarray, longest: float, trees: int = 8, depth: int = 6, seed: int = 11):
        self.longest, self.trees, self.depth = longest, trees, depth
        rng = np.random.default_rng(seed)
        points = self.level(sample)
        inner = (1 << depth) - 1
        self.normals = np.zeros((trees, inner, points.shape[1]))
        self.cuts = np.zeros((trees, inner))
        for tree in range(trees):
            members = {0: np.arange(len(points))}
            for node in range(inner):
                here = members.pop(node)
                pair = points[rng.choice(here, 2)] if len(here) else np.zeros((2, points.shape[1]))
                normal = pair[0] - pair[1]
                if not normal.any():
                    normal = rng.standard_normal(points.shape[1])
                normal /= np.linalg.norm(normal)
                side = points[here] @ normal
                self.normals[tree, node] = normal
                self.cuts[tree, node] = cut = np.median(side) if len(here) else 0.0
                members[2 * node + 1], members[2 * node + 2] = here[side < cut], here[side >= cut]

    def level(self, vectors: np.ndarray) -> np.ndarray:
        """Add the component that makes all vectors equally long."""
        short = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0.0)
        return np.hstack([vectors, np.sqrt(short)[:, None]])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through the forest."""
        points, out = self.level(vectors), []
        for tree in range(self.trees):
            node = np.zeros(len(points), dtype=np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", points, self.normals[tree][node])
                node = 2 * node + 1 + (side >= self.cuts[tree][node])
            out.append(node - len(self.cuts[tree]) + (tree << self.depth))
        return np.stack(out, axis=1)

    def search(self, queries: np.ndarray, visits: int) -> list[list[int]]:
        """The first ``visits`` leaves of each query, over all trees."""
        length = np.linalg.norm(queries, axis=1, keepdims=True)
        points = np.hstack([queries / length * self.longest, np.zeros((len(queries), 1))])
        inner, found = self.cuts.shape[1], []
        margins = np.einsum("tnd,qd->qtn", self.normals, points, optimize=True) - self.cuts
        for margin in margins.tolist():
            queue, leaves = [(0.0, tree, 0) for tree in range(self.trees)], []
            while queue and len(leaves) < visits:
                behind, tree, node = heapq.heappop(queue)
                if node >= inner:
                    leaves.append(node - inner + (tree << self.depth))
                    continue
                far = behind + margin[tree][node] ** 2
                right = margin[tree][node] >= 0
                heapq.heappush(queue, (far if right else behind, tree, 2 * node + 1))
                heapq.heappush(queue, (behind if right else far, tree, 2 * node + 2))
            found.append(leaves)
        return found


def _distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """``vec, ids, rep, asked``: each distinct vector with its ``most`` smallest ids.

    Ids are gathered in two steps, first by salted groups of about
    ``SALT_ROWS`` rows, so no task gathers all ids of a frequent vector.
    """
    salts = max(1, math.ceil(rows.count() / SALT_ROWS))
    smallest = lambda ids: F.slice(F.array_sort(ids), 1, most)
    salted = (rows.groupBy("vec", F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"))
              .agg(smallest(F.collect_list("id")).alias("ids"), F.max("keep").alias("asked")))
    return (salted.groupBy("vec").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids"),
                                      F.max("asked").alias("asked"))
            .withColumn("rep", F.col("ids")[0]))


def _placed(forest, width: int, visits: int):
    """Rows ``leaf, rep, vec``: of members with ``visits`` 0, else of queries."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = batch.slice(start, 1024)
                points = matrix(rows.column("vec"), width)
                leaves = forest.value.search(points, visits) if visits else forest.value.leaves(points).tolist()
                at = pa.array(np.repeat(np.arange(len(leaves)), [len(x) for x in leaves]))
                yield pa.record_batch([pa.array([x for own in leaves for x in own], pa.int64()),
                                       rows.column("rep").take(at), rows.column("vec").take(at)], ["leaf", "rep", "vec"])

    return place


def highest(scores: np.ndarray, most: int) -> np.ndarray:
    """The columns of each row's ``most`` highest scores; of equal ones, the first columns."""
    if scores.shape[1] <= most:
        return np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    at = np.argpartition(-scores, most - 1, axis=1)[:, :most]
    least = np.take_along_axis(scores, at, axis=1).min(axis=1)
    for row in np.flatnonzero((scores >= least[:, None]).sum(axis=1) > most):
        above = np.flatnonzero(scores[row] > least[row])
        at[row] = np.concatenate([above, np.flatnonzero(scores[row] == least[row])[:most - len(above)]])
    return at


def _rerank(width: int, most: int, longest: float):
    """Scores of one leaf chunk's members for the queries that came to it.

    They are cut to 44 binary places of the largest possible one, so that sums
    which differ only in their rounding are equal, and ties go to the smaller id.
    """
    unit = max(longest ** 2, np.finfo(float).tiny * 2.0 ** 44) * 2.0 ** -44

    def score(queries: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("rep")
        reps = members.column("rep").to_numpy()
        found = matrix(queries.column("vec"), width) @ matrix(members.column("vec"), width).T
        found = np.rint(found / unit) * unit
        at = highest(found, most)
        return pa.table({"query": np.repeat(queries.column("rep").to_numpy(), at.shape[1]), "rep": reps[at.ravel()],
                         "score": np.take_along_axis(found, at, axis=1).ravel()})

    return score


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", trees: int = 8, depth: int = 6, visits: int = 80) -> DataFrame:
    """``query_id, rank, id_col, score``: the k nearest found of every query row.

    Queries are the rows where ``is_query`` holds; candidates are all rows with
    another id.  ``score`` is the inner product in double precision, ties go to
    the smaller id.  Rows whose vector is null, zero, empty or holds a null or
    non-finite component take no part; shorter vectors count as ending in
    zeros.  ``visits`` is the number of leaves a query searches, of
    ``trees * 2 ** depth``; a query's own leaves come first.  Trees are lower where leaves
    would hold fewer than ``LEAF_LEAST`` vectors.  An empty table gives an
    empty result, and other columns play no part.
    """
    spark, most = table.sparkSession, k + 1  # one more, as a query's own row is taken out at the end
    zero = F.forall("vec", lambda x: x == 0)
    rows = finite_vectors(table, id_col, vector_col, is_query).where(~zero)
    classes = stable(_distinct_vectors(rows, most))
    length = F.aggregate("vec", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    size = classes.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vec")).alias("w"), F.max(length).alias("l")).first()
    width, every = max(size["w"] or 0, 1), max(1, math.ceil(size["n"] / SAMPLE_ROWS))
    sample = classes.where(F.pmod(F.xxhash64("rep"), F.lit(every)) == 0).select("vec").limit(SAMPLE_ROWS).toArrow()
    longest = math.sqrt(size["l"] or 0.0)
    depth = min(depth, max(0, int(math.log2(max(size["n"], 1) / LEAF_LEAST))))
    forest = spark.sparkContext.broadcast(ProjectionForest(matrix(sample.column("vec"), width), longest, trees, depth))

    kinds = {f.name: f.dataType.simpleString() for f in classes.schema.fields}
    schema = f"leaf bigint, rep {kinds['rep']}, vec {kinds['vec']}"
    chunks = max(1, math.ceil(size["n"] / (1 << depth) / LEAF_CHUNK))
    members = (classes.select("rep", "vec").mapInArrow(_placed(forest, width, 0), schema)
               .withColumn("chunk", F.pmod(F.xxhash64("rep"), F.lit(chunks)).cast("int")))
    asking = (classes.where("asked").select("rep", "vec").mapInArrow(_placed(forest, width, visits), schema)
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
    scored = (asking.groupBy("leaf", "chunk").cogroup(members.groupBy("leaf", "chunk"))
              .applyInArrow(_rerank(width, most, longest), "query bigint, rep bigint, score double"))

    near = Window.partitionBy("query").orderBy(F.desc("score"), "rep")
    best = (scored.groupBy("query", "rep").agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(near)).where(F.col("place") <= most).select("query", "rep"))
    product = F.aggregate(F.zip_with("asked_vec", "vec", lambda a, b: F.coalesce(a, F.lit(0)).cast("double")
                                     * F.coalesce(b, F.lit(0)).cast("double")), F.lit(0.0), lambda a, x: a + x)
    answers = (best.join(classes.select("rep", "vec", "ids"), "rep")
               .join(classes.select(F.col("rep").alias("query"), F.col("vec").alias("asked_vec")), "query")
               .select("query", "asked_vec", F.explode("ids").alias("id"), (-product).alias("far"))
               .groupBy("query", "asked_vec")
               .agg(F.slice(F.array_sort(F.collect_list(F.struct("far", "id"))), 1, most).alias("found")))
    asked = rows.where("keep").select(F.col("id").alias("query_id"), F.col("vec").alias("asked_vec")).distinct()
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (asked.join(stable(answers), "asked_vec").select("query_id", F.posexplode(others).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias(id_col),
                    (-F.col("hit.far")).alias("score")))

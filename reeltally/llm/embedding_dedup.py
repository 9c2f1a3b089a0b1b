"""Find near-duplicate embeddings by counting collisions on random one-dimensional projections.

Vectors are sorted along many random projections. On each one, a query collides with the vectors
in a window centred on it. Similar pairs collide on nearly every projection and others on few, so
cosine similarity is only checked for pairs that reach a calibrated collision count.

A window covers a fixed fraction of all vectors, which would make counting quadratic. Collisions
are therefore counted within bounded-size cells (random-hyperplane LSH buckets), using enough
independent hash tables that a similar pair shares a cell in one of them. A cell skewed by a dense
cluster is split into chunks, with one unit of work (a tile) per pair of chunks. A tile emits one
row per node, never one per pair.

Identical vectors are deduplicated into one node. Near duplicates in a large cluster form a ball
whose radius is half the threshold angle. By the triangle inequality they are all linked, so their
link counts follow from the ball's size, and they are only compared with vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from reeltally.llm.components import (
    LINKED_NODES,
    connected_components,
    aggregate_for_skew_join,
    summarize_links,
    with_link_count,
    with_root,
)
from reeltally.sources.scratch import Workspace, materialize

N_LINES = 32
# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
WINDOW_DEVIATIONS = 1.75

# Caps the centroids collected and sent to tasks. Any remaining clusters are searched in tiles.
MAX_BALLS = 256
NO_BALL = -1
# Tolerance that prevents floating-point rounding from widening a ball.
SLACK = 1e-9


@dataclass(frozen=True)
class SearchPlan:
    """LSH parameters that achieve the target recall for pairs at the similarity threshold."""

    min_cosine: float
    half_width: float
    min_collisions: int
    n_hyperplanes: int
    n_tables: int
    seed: int

    @classmethod
    def calibrate(
        cls, n_cells: float, min_cosine: float, recall: float, seed: int
    ) -> "SearchPlan":
        """Split the recall loss equally between the independent counting and bucketing stages."""
        stage_recall = math.sqrt(recall)
        p_collision = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        count_probs = [
            math.comb(N_LINES, count)
            * p_collision**count
            * (1 - p_collision) ** (N_LINES - count)
            for count in range(N_LINES + 1)
        ]
        min_collisions = max(
            count
            for count in range(N_LINES)
            if sum(count_probs[:count]) <= 1 - stage_recall
        )
        n_hyperplanes = math.ceil(math.log2(max(n_cells, 2)))
        p_same_cell = (1 - math.acos(min_cosine) / math.pi) ** n_hyperplanes
        n_tables = math.ceil(math.log(1 - stage_recall) / math.log(1 - p_same_cell))
        half_width = WINDOW_DEVIATIONS * math.sqrt(2 - 2 * min_cosine)
        return cls(
            min_cosine, half_width, min_collisions, n_hyperplanes, n_tables, seed
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Hash each vector to one cell per table. Different dimensions never share a cell."""
        signs = (
            vectors @ self._directions(1, vectors, self.n_tables * self.n_hyperplanes)
            > 0
        )
        bit_weights = 1 << np.arange(self.n_hyperplanes)
        codes = signs.reshape(len(vectors), self.n_tables, -1) @ bit_weights
        return codes + (vectors.shape[1] << self.n_hyperplanes)

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """For each pair, count the projections on which the target is in the query's window."""
        directions = self._directions(2, targets, N_LINES)
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        rank = np.empty(len(targets), np.min_scalar_type(len(targets)))
        for query_proj, target_proj in zip(
            (queries @ directions).T, (targets @ directions).T
        ):
            order = np.argsort(target_proj)
            rank[order] = np.arange(len(order))
            bounds = query_proj - self.half_width, query_proj + self.half_width
            start, end = np.searchsorted(target_proj[order], bounds).astype(rank.dtype)
            counts += (start[:, None] <= rank) & (rank < end[:, None])
        return counts

    def _directions(
        self, stream_id: int, vectors: np.ndarray, count: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, stream_id])
        return rng.standard_normal((vectors.shape[1], count))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.995,
    cell_vectors: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per (vec_id, embedding) row.

    Pairs below ``min_cosine``, in double precision, are never linked. A pair at the threshold is
    linked with probability ``recall``, and more similar pairs with higher probability.
    ``component_id`` is the smallest id in the component, and rows with that id are ``kept``.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Each row counts as a separate vector, even if its id
    is null or duplicated; a component with only null ids has a null id. Other columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie strictly between 0 and 1")
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
    plan = SearchPlan.calibrate(
        vectors.count() / cell_vectors, min_cosine, recall, seed
    )
    is_valid = _is_valid_vector(col("embedding"))
    digest = array(xxhash64("embedding"), xxhash64(lit(1), "embedding")).alias("digest")

    with Workspace(embeddings.sparkSession) as workspace:
        nodes = workspace.store(
            vectors.filter(is_valid)
            .groupBy("embedding")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .select("*", digest, _assign_cells(plan).alias("cells"))
            .withColumn("node", monotonically_increasing_id())
        ).withColumn("ball", lit(NO_BALL))
        chunk_size = 2 * cell_vectors
        if centroids := _find_skewed_cell_centroids(nodes, chunk_size):
            nodes = workspace.store(
                nodes.withColumn("ball", _assign_ball(centroids, min_cosine))
            )
        tiles = _assign_tiles(nodes, chunk_size, workspace).groupBy(
            "table", "cell", "low", "high"
        )
        tile_links = tiles.applyInArrow(
            lambda tile: _search_tile(tile, plan), LINKED_NODES
        )
        links = workspace.store(tile_links.union(_links_within_balls(nodes)))
        nodes = with_root(
            with_link_count(nodes, links), connected_components(links, workspace)
        )
        component_ids = aggregate_for_skew_join(
            nodes, "root", F.min("first_id").alias("component_id")
        )
        valid_df = (
            vectors.filter(is_valid)
            .select("vec_id", digest)
            .join(nodes.join(component_ids, "root"), "digest")
            .select("vec_id", "n_links", "component_id")
        )
        invalid_df = vectors.filter(~is_valid).select("vec_id", lit(0), "vec_id")
        is_canonical = col("vec_id").eqNullSafe(col("component_id"))
        return materialize(valid_df.union(invalid_df).withColumn("kept", is_canonical))


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Rescale first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the matching unit vectors for each distinct dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        mask = dimensions == dimension
        yield mask, _normalize_vectors(vectors.filter(mask))


def _assign_cells(plan: SearchPlan) -> Column:
    @arrow_udf("array<long>")
    def compute_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            cell_ids = np.empty((len(vectors), plan.n_tables), np.int64)
            for mask, unit_vectors in _group_by_dimension(vectors):
                cell_ids[mask] = plan.cells(unit_vectors)
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * plan.n_tables
            yield pa.ListArray.from_arrays(offsets, cell_ids.ravel())

    return compute_cells("embedding")


def _find_skewed_cell_centroids(nodes: DataFrame, chunk_size: int) -> list[np.ndarray]:
    """Return unit centroids of the first hash table's most skewed cells, largest cell first."""
    assignments = nodes.select(col("cells")[0].alias("cell"), "embedding")
    skewed_cells = assignments.groupBy("cell").count().filter(col("count") > chunk_size)
    largest_cells = [
        row.cell for row in skewed_cells.orderBy(desc("count"), "cell").take(MAX_BALLS)
    ]
    if not largest_cells:
        return []
    scale = greatest(array_max("embedding"), -array_min("embedding"))
    means = (
        assignments.filter(col("cell").isin(largest_cells))
        .withColumn("scale", scale)
        .select("cell", "scale", posexplode("embedding").alias("axis", "value"))
        .groupBy("cell", "axis")
        .agg(avg(col("value") / col("scale")).alias("mean"))
        .toArrow()
        .sort_by("axis")
    )
    cells = means["cell"].to_numpy()
    values = means["mean"].to_numpy()
    centroids = (values[cells == cell] for cell in largest_cells)
    return [
        centroid / norm
        for centroid in centroids
        if (norm := np.linalg.norm(centroid)) > SLACK
    ]


def _assign_ball(centroids: list[np.ndarray], min_cosine: float) -> Column:
    """Return the index of the first centroid within half the threshold angle, or `NO_BALL`."""
    min_ball_cosine = math.cos(math.acos(min_cosine) / 2) + SLACK

    @arrow_udf("int")
    def find_ball(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            in_ball = np.zeros((len(vectors), len(centroids)), bool)
            for mask, unit_vectors in _group_by_dimension(vectors):
                for ball_id, centroid in enumerate(centroids):
                    if len(centroid) == unit_vectors.shape[1]:
                        in_ball[mask, ball_id] = (
                            unit_vectors @ centroid >= min_ball_cosine
                        )
            yield pa.array(
                np.where(in_ball.any(axis=1), in_ball.argmax(axis=1), NO_BALL),
                pa.int32(),
            )

    return find_ball("embedding")


def _links_within_balls(nodes: DataFrame) -> DataFrame:
    members = nodes.filter(col("ball") != NO_BALL)
    balls = members.groupBy("ball").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    n_links = (col("size") - col("copies")).alias("n_links")
    return members.join(broadcast(balls), "ball").select("node", "root", n_links)


def _assign_tiles(nodes: DataFrame, chunk_size: int, workspace: Workspace) -> DataFrame:
    """Replicate each node to its tiles, keyed by hash table, cell and pair of chunks.

    In a skewed cell each ball gets its own chunks, and no tile pairs chunks of the same ball.
    """
    assignments = nodes.select(
        "node",
        "copies",
        "ball",
        "embedding",
        "cells",
        posexplode("cells").alias("table", "cell"),
    )
    by_cell = Window.partitionBy("table", "cell")
    n_ball_chunks = ceil(col("count") / chunk_size)
    chunk_layout = {
        "n_own": n_ball_chunks,
        "first_own": F.sum(n_ball_chunks).over(by_cell.orderBy("ball")) - n_ball_chunks,
        "n_chunks": F.sum(n_ball_chunks).over(by_cell),
        "is_overfull": F.sum("count").over(by_cell) > chunk_size,
    }
    counts = (
        assignments.groupBy("table", "cell", "ball").count().withColumns(chunk_layout)
    )
    skewed_cells = workspace.store(
        counts.filter("is_overfull").drop("count", "is_overfull")
    )

    n_skipped = coalesce(when(col("ball") != NO_BALL, col("n_own")), lit(0))
    n_tiles = coalesce("n_chunks", lit(1)) - n_skipped
    chunk = coalesce(col("first_own") + pmod(xxhash64("node"), "n_own"), lit(0))
    other_chunk = col("turn") + when(
        col("turn") >= col("first_own"), n_skipped
    ).otherwise(0)
    return (
        assignments.join(skewed_cells, ["table", "cell", "ball"], "left")
        .withColumn("turn", explode(when(n_tiles > 0, sequence(lit(0), n_tiles - 1))))
        .withColumn("chunk", chunk)
        .withColumns(
            {"low": least("chunk", other_chunk), "high": greatest("chunk", other_chunk)}
        )
        .drop("n_own", "first_own", "n_chunks", "turn")
    )


def _search_tile(tile: pa.Table, plan: SearchPlan) -> pa.Table:
    node, copies, ball, chunk = (
        tile[name].to_numpy() for name in ("node", "copies", "ball", "chunk")
    )
    table_index, low, high = (
        tile[name][0].as_py() for name in ("table", "low", "high")
    )
    vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)

    queries = np.flatnonzero(chunk == low)
    targets = np.flatnonzero(chunk == high)
    candidates = (
        plan.collisions(vectors[queries], vectors[targets]) >= plan.min_collisions
    )
    candidates &= (ball[queries, None] != ball[targets]) | (ball[targets] == NO_BALL)
    if low == high:
        candidates &= node[queries, None] < node[targets]
    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    queries = queries[rows]
    targets = targets[columns]
    candidates = candidates[rows][:, columns]
    # A pair's collision count is the same in every table; keep it only in its first shared cell.
    for earlier_cells in cells.T[:table_index]:
        candidates &= earlier_cells[queries, None] != earlier_cells[targets]
    adjacency = candidates & (vectors[queries] @ vectors[targets].T >= plan.min_cosine)
    return pa.table(
        summarize_links(
            adjacency,
            (node[queries], node[targets]),
            (copies[queries], copies[targets]),
        )
    )

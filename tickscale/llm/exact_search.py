"""Exact top-k inner-product search by tiled matrix products.

Vectors are packed into tiles. Each tile of queries meets each tile of vectors
in one matrix product; only the best ``k`` of every query leave the tile, and
these partial lists are merged in a tree until one list per query is left.
Memory is bounded by the tile sizes, network traffic by tiles and short lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.llm.common import read_table, stored

TOP_K = 5
LEVELS = 256
QUERY_TILE = 1024
VECTOR_TILE = 8192
MERGE_WIDTH = 16
# Queries of the registered search: ids divisible by this number.
QUERY_STEP = 50
_EXACT_IN_DOUBLE = 1 << 53


def quantized(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", levels: int = LEVELS) -> DataFrame:
    """``(id, vector)`` with every component x turned into the whole number floor(levels * x).

    Vectors that are null or empty, or hold a null, NaN or infinite component,
    are left out, and so are rows without an id.
    """
    vector = F.transform(vector_column, lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite).select("id", F.transform("vector", lambda x: F.floor(x * levels)).alias("vector"))


def _tiles(vectors: DataFrame, rows: int) -> DataFrame:
    """``(tile, width, ids, data)``: vectors of equal width, up to ``rows`` of them to a tile, by ascending id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def tile(width: int) -> pa.RecordBatch:
            ids, data = (np.concatenate(x) for x in zip(*waiting.pop(width)))
            order = np.argsort(ids, kind="stable")
            names = ["width", "ids", "data"]
            return pa.record_batch([pa.array([width], pa.int32()), pa.array([ids[order].tobytes()]), pa.array([data[order].tobytes()])], names)

        for batch in batches:
            ids, lists = batch.column("id").to_numpy(), batch.column("vector")
            widths, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            ends = np.cumsum(widths)
            for width in np.unique(widths).tolist():
                chosen = np.flatnonzero(widths == width)
                for at in range(0, len(chosen), rows):
                    part = chosen[at : at + rows]
                    if width in waiting and sum(len(x) for x, _ in waiting[width]) + len(part) > rows:
                        yield tile(width)
                    waiting.setdefault(width, []).append((ids[part], values[ends[part][:, None] - width + np.arange(width)]))
        for width in list(waiting):
            yield tile(width)

    return vectors.mapInArrow(run, "width int, ids binary, data binary")


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's ``k`` best in a tile whose ids ascend; ties go to the smaller id."""
    largest = [int(np.abs(x).max()) if x.size else 0 for x in (queries, vectors)]
    exact = largest[0] * largest[1] * queries.shape[1] < _EXACT_IN_DOUBLE
    scores = (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64) if exact else queries @ vectors.T
    picked = []
    for row, own in zip(scores, query_ids):
        rivals = np.flatnonzero(ids != own)
        if len(rivals) > k:
            values = row[rivals]
            bar = np.partition(values, len(values) - k)[len(values) - k]
            above, level = rivals[values > bar], rivals[values == bar]
            rivals = np.concatenate([above, level[: k - len(above)]])
        picked.append(rivals)
    counts = [len(x) for x in picked]
    owner, column = np.repeat(np.arange(len(queries)), counts), np.concatenate(picked)
    return query_ids[owner], ids[column], scores[owner, column]


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` vectors of highest inner product for every query.

    Both tables hold ``(id, vector)`` with whole-number components. A query is
    not compared with rows of its own id, nor with vectors of another width.
    Equal scores go to the smaller id. A repeated vector row is a rival each
    time; a repeated query id is searched once, with its smallest vector. A
    query with fewer than ``k`` rivals gets them all, and without any no row.
    """
    once = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    left = stored(_tiles(once, QUERY_TILE).select("width", F.col("ids").alias("query_ids"), F.col("data").alias("query_data")), "search-queries")
    right = stored(_tiles(vectors, VECTOR_TILE).withColumn("tile", F.monotonically_increasing_id()), "search-vectors")
    places = stored(right.select("width", "tile"), "search-tiles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                query_ids, ids = (np.frombuffer(x[c], np.int64) for c in ("query_ids", "ids"))
                data = [np.frombuffer(x[c], np.int64).reshape(-1, x["width"]) for c in ("query_data", "data")]
                found = best_in_tile(data[0], query_ids, data[1], ids, k)
                yield pa.record_batch([pa.array(c) for c in (*found, np.full(len(found[0]), x["tile"]))], ["query_id", "id", "score", "tile"])

    # Every block of queries goes to every tile of vectors, which stays in one place.
    pairs = left.join(places, "width").join(right.drop("width"), "tile")
    best = pairs.select("tile", "width", "query_ids", "query_data", "ids", "data").mapInArrow(run, "query_id long, id long, score long, tile long")
    nodes = max(1, -(-places.count() // MERGE_WIDTH))
    lists = best.groupBy("query_id", F.pmod(F.xxhash64("tile"), F.lit(nodes)).alias("node")).agg(_best(F.collect_list(F.struct((-F.col("score")).alias("low"), "id")), k))
    while nodes > 1:
        nodes = -(-nodes // MERGE_WIDTH)
        lists = lists.groupBy("query_id", (F.col("node") % nodes).alias("node")).agg(_best(F.flatten(F.collect_list("best")), k))
    return lists.select("query_id", F.posexplode("best").alias("at", "found")).select("query_id", (F.col("at") + 1).alias("rank"), "found.id", (-F.col("found.low")).alias("score"))


def _best(found: Column, k: int) -> Column:
    return F.slice(F.array_sort(found), 1, k).alias("best")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings of highest integer inner product for every fiftieth embedding."""
    vectors = quantized(read_table(spark, tables_dir, "embeddings"))
    found = exact_top_k(vectors.where(F.col("id") % QUERY_STEP == 0), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")

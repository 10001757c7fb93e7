"""Approximate nearest neighbours by inner product over a neighbour graph.

``build`` makes the graph by NN-descent: starting from neighbours found in the
leaves of a few random-projection trees, each round joins every vector's
neighbours, and the vectors it is a neighbour of, with each other, and keeps
the closest ``DEGREE`` for each.  ``search`` walks the graph greedily for many
queries at once: each round expands the best vectors not yet expanded, until
none of a query's ``BEAM`` best is left to expand.

Both are rounds of Spark joins.  Python sees one group of neighbours at a time
and returns only pairs that improve a list.  Equal vectors are one node, so
copies cost nothing; they are told apart again in the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.session import read_table, reliable_checkpoint

DEGREE = 24
ROUNDS = 2
BEAM = 256
TREES = 8
LEAF = 1000
#: The trees' cuts come from at most so many vectors; every vector is then sorted into a leaf.
SAMPLE = 20_000
#: Vectors that point to one node are joined in blocks of about this size.
BLOCK = 256
#: Pairs that leave a worker together.
PAIRS = 100_000
_NEAR = "array<struct<score:double,v:bigint,done:boolean>>"


def _best_first(near: Column) -> Column:
    """Structs of ``score, v, done`` by falling score; equal scores by rising ``v``."""
    keyed = F.transform(near, lambda e: F.struct((-e["score"]).alias("order"), e["v"].alias("v"), e["done"].alias("done")))
    return F.transform(F.sort_array(keyed), lambda e: F.struct((-e["order"]).alias("score"), e["v"].alias("v"), e["done"].alias("done")))


#: Marks packed vectors of 64-bit floats, whose length is odd for it.
_WIDE = b"d"


def _packed(vectors: pa.Array) -> pa.Array:
    """Each list of floats packed in its own precision; null unless all are finite and one is not zero."""
    wide = pa.types.is_float64(vectors.type.value_type)
    out = []
    for v in vectors:
        x = np.array([np.nan if i is None else i for i in v.as_py() or []], "<f8" if wide else "<f4")
        out.append(x.tobytes() + _WIDE * wide if len(x) and np.isfinite(x).all() and x.any() else None)
    return pa.array(out, pa.binary())


def _vector(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed[:-1], "<f8") if len(packed) % 2 else np.frombuffer(packed, "<f4").astype(float)


def _squares(vectors: pa.Array) -> pa.Array:
    """Inner product of each vector with itself."""
    return pa.array([float(np.dot(x, x)) for x in (_vector(v.as_py()) for v in vectors)], pa.float64())


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.stack([_vector(v) for v in vectors.to_pylist()]) if len(vectors) else np.zeros((0, 1))


def _closest(members: pa.StructArray) -> tuple[np.ndarray, ...]:
    """For each member of a group the ``DEGREE`` closest others that beat its ``least`` score."""
    ids, least = members.field("node").to_numpy(), members.field("least").to_numpy()
    x = _matrix(members.field("vec"))
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    if len(ids) > DEGREE:
        cut = np.partition(scores, len(ids) - DEGREE, axis=1)[:, len(ids) - DEGREE]
        scores[scores < cut[:, None]] = -np.inf
    u, v = np.nonzero(scores > least[:, None])
    return ids[u], ids[v], scores[u, v]


def _better(asking: pa.StructArray, members: pa.StructArray) -> tuple[np.ndarray, ...]:
    """Queries and neighbours of the node they expand whose inner product reaches the query's ``least``."""
    scores = _matrix(asking.field("vec")) @ _matrix(members.field("vec")).T
    u, v = np.nonzero(scores >= asking.field("least").to_numpy()[:, None])
    return asking.field("node").to_numpy()[u], members.field("node").to_numpy()[v], scores[u, v]


def _compared(groups: DataFrame, compare) -> DataFrame:
    """Rows ``u, v, score`` that ``compare`` makes of the arrays of each row, passed on as soon as there are many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for row in range(batch.num_rows):
                found.append(compare(*[column[row].values for column in batch.columns]))
                size += len(found[-1][0])
                if size >= PAIRS or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["u", "v", "score"])
                    found, size = [], 0

    return groups.mapInArrow(run, "u long, v long, score double")


def _leaves(nodes: DataFrame, n: int) -> Column:
    """Leaf of a vector in each random-projection tree, as text; about ``LEAF`` vectors share one."""
    rows = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vec").collect()
    sample = np.stack([_vector(r[0]) for r in rows])
    rng = np.random.default_rng(7)
    depth = max(0, min(int(np.ceil(np.log2(max(n, 1) / LEAF))), int(np.log2(len(sample) / 8))))
    parts = max(1, round(n / 2**depth / LEAF))  # leaves the sample can't cut further are dealt out

    def grow(at: np.ndarray, level: int):
        if level == 0 or len(at) < 4:
            return None
        a, b = sample[rng.choice(at, 2, replace=False)]
        heights = sample[at] @ (a - b)
        middle = float(np.median(heights))
        return a - b, middle, grow(at[heights <= middle], level - 1), grow(at[heights > middle], level - 1)

    trees = [grow(np.arange(len(sample)), depth) for _ in range(TREES)]

    @F.arrow_udf("array<string>")
    def route(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        names = np.full((len(x), TREES), "", object)

        def sink(tree, at: np.ndarray, column: int, path: str) -> None:
            if tree is None or not len(at):
                names[at, column] = path
                return
            above = x[at] @ tree[0] > tree[1]
            sink(tree[2], at[~above], column, path + "0")
            sink(tree[3], at[above], column, path + "1")

        for i, tree in enumerate(trees):
            sink(tree, np.arange(len(x)), i, f"{i}:")
        return pa.array(names.tolist(), pa.list_(pa.string()))

    part = F.pmod(F.xxhash64("node"), F.lit(parts)).cast("string")
    return F.transform(route("vec"), lambda leaf: F.concat(leaf, F.lit("/"), part))


def _best(pairs: DataFrame) -> DataFrame:
    """The ``DEGREE`` closest neighbours of each node."""
    each = pairs.groupBy("u", "v").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("u").orderBy(F.desc("score"), "v"))
    return reliable_checkpoint(each.withColumn("rank", rank).where(F.col("rank") <= DEGREE).drop("rank"))


def build(nodes: DataFrame) -> DataFrame:
    """Graph ``u, v, score`` over ``nodes`` (``node``, packed ``vec``)."""
    n = nodes.count()
    if n < 2:
        return nodes.sparkSession.createDataFrame([], "u long, v long, score double")
    member = F.struct("node", F.lit(float("-inf")).alias("least"), "vec")
    leaves = nodes.select("node", "vec", F.explode(_leaves(nodes, n)).alias("leaf"))
    graph = _best(_compared(leaves.groupBy("leaf").agg(F.collect_list(member).alias("members")).select("members"), _closest))
    for _ in range(ROUNDS):
        lists = graph.groupBy("u").agg(F.when(F.count("*") >= DEGREE, F.min("score")).alias("least"))
        known = nodes.join(lists, nodes["node"] == lists["u"], "left").select(
            "node", F.coalesce("least", F.lit(float("-inf"))).alias("least"), "vec"
        )
        blocks = graph.groupBy(F.col("v").alias("centre")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        into = graph.select(F.col("v").alias("centre"), F.col("u").alias("node")).join(blocks, "centre")
        into = into.select("centre", "node", F.pmod(F.hash("node"), "blocks").alias("block"))
        out = graph.select(F.col("u").alias("centre"), F.col("v").alias("node")).join(blocks, "centre", "left")
        out = out.select("centre", "node", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("block"))
        met = into.unionByName(out).distinct().join(known, "node")
        groups = met.groupBy("centre", "block").agg(F.collect_list(F.struct("node", "least", "vec")).alias("members"))
        graph = _best(graph.unionByName(_compared(groups.select("members"), _closest)))
    return graph


def search(queries: DataFrame, nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """``node, near``: the best nodes found for each query node, itself included, best first.

    ``near`` holds up to ``BEAM`` structs of ``score, v``.
    """
    lists = graph.join(nodes.withColumnRenamed("node", "v"), "v").groupBy(F.col("u").alias("at"))
    # Kept by node, so that a round moves queries to lists and not lists to queries.
    lists = lists.agg(F.collect_list(F.struct(F.col("v").alias("node"), "vec")).alias("members")).persist(StorageLevel.MEMORY_AND_DISK)
    entry = lambda score, v, done: F.struct(score.alias("score"), v.alias("v"), done.alias("done"))
    first = graph.groupBy("u").agg(F.collect_list(entry(F.col("score"), F.col("v"), F.lit(False))).alias("near"))
    own = F.array(entry(F.arrow_udf(_squares, "double")("vec"), F.col("node"), F.lit(True)))
    beam = queries.join(first, queries["node"] == first["u"], "left").select(
        "node", "vec", _best_first(F.concat(own, F.coalesce("near", F.array().cast(_NEAR)))).alias("near")
    )
    beam = reliable_checkpoint(beam)
    while True:
        least = F.coalesce(F.get("near", F.lit(BEAM - 1))["score"], F.lit(float("-inf")))
        open_ = F.filter("near", lambda e: ~e["done"])
        front = beam.select("node", "vec", least.alias("least"), F.explode(open_["v"]).alias("at"))
        if front.isEmpty():
            lists.unpersist()
            return beam.select("node", F.transform("near", lambda e: F.struct(e["score"], e["v"])).alias("near"))
        # Queries that expand the same node share its list, in blocks of bounded size.
        blocks = front.groupBy("at").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        block = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")
        asking = front.join(blocks, "at").groupBy("at", block).agg(F.collect_list(F.struct("node", "least", "vec")).alias("asking"))
        met = _compared(asking.join(lists, "at").select("asking", "members"), _better)
        each = met.groupBy(F.col("u").alias("node"), "v").agg(F.max("score").alias("score"))
        new = each.groupBy("node").agg(F.collect_list(entry(F.col("score"), F.col("v"), F.lit(False))).alias("new"))
        done = F.transform("near", lambda e: entry(e["score"], e["v"], F.lit(True)))
        fresh = F.filter(F.coalesce("new", F.array().cast(_NEAR)), lambda e: ~F.array_contains(F.col("near")["v"], e["v"]))
        merged = F.slice(_best_first(F.concat(done, fresh)), 1, BEAM)
        beam = reliable_checkpoint(beam.join(new, "node", "left").select("node", "vec", merged.alias("near")))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest vectors found for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``.  Rows without vec_id and
    vectors that are null, zero or not all finite take no part.  Equal scores
    rank by vec_id; a query never finds its own row.
    """
    valid = vectors.where("vec_id is not null").select("vec_id", is_query.alias("asks"), F.arrow_udf(_packed, "binary")("embedding").alias("vec"))
    rows = reliable_checkpoint(valid.where("vec is not null").distinct())
    nodes = reliable_checkpoint(rows.groupBy("vec").agg(F.min("vec_id").alias("node")))
    graph = build(nodes)
    named = reliable_checkpoint(rows.join(nodes, "vec").select("vec_id", "asks", "node"))
    asked = nodes.join(named.where("asks").select("node").distinct(), "node")
    found = search(asked, nodes, graph)
    # Of equal vectors only the k + 1 least ids can be among a query's nearest.
    rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    copies = named.select("node", "vec_id").withColumn("r", rank).where(F.col("r") <= k + 1)
    copies = copies.groupBy(F.col("node").alias("v")).agg(F.collect_list("vec_id").alias("ids"))
    top = found.select("node", F.explode(F.slice("near", 1, k + 1)).alias("e")).select("node", "e.*")
    each = top.join(copies, "v").select("node", F.explode("ids").alias("vec_id"), "score")
    lists = each.groupBy("node").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))), 1, 2 * k + 2).alias("near")
    )
    per_query = named.where("asks").select("node", F.col("vec_id").alias("query_id")).join(lists, "node")
    others = F.slice(F.filter("near", lambda e: e["vec_id"] != F.col("query_id")), 1, k)
    ranked = per_query.select("query_id", F.posexplode(others).alias("i", "e"))
    return ranked.select("query_id", (F.col("i") + 1).alias("rank"), "e.vec_id", (-F.col("e.order")).alias("score"))


def run_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)

"""Near-duplicate embeddings by small-world graphs.

Vectors are dealt to shards of bounded size, and each shard gets a hierarchical
navigable small-world graph: every layer links vectors to near ones in different
directions, and holds one in sixteen vectors of the layer below.  The vectors of
every shard then search the graphs of all shards for their neighbours, from the
top layer down, keeping a beam of the best ones.  Beams are widened until audits
with known answers find enough of them, and further for vectors whose whole beam
is near.  What is found is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.graph import connected_components
from adlytics.llm.tokens import prepare, stored
from adlytics.tables import read_table

# A search takes little longer in a larger graph, so graphs are as large as fits well
# into a task.  A small table has several all the same, which are built side by side.
SHARD_BYTES = 1 << 24  # of the vectors of a graph
SHARDS = 12  # at least, if each gets FEWEST vectors
FEWEST = 256
COPIES = 4  # tasks that the searches in one graph are dealt to
FAN = 16  # vectors of a layer for one of the layer above
LINKS = 32  # of a vector in each layer; half of them chosen by itself
CANDIDATES = 48  # near vectors that links are chosen from
BEAM = 32  # to begin with
BLOCK = 512  # vectors that search together
AUDITS = 512  # searches with a known answer in each graph
RECALL = 0.99  # of the audits


def layer_sizes(n: int) -> list[int]:
    """Vectors in each layer, the lowest first.  A layer holds the first vectors of a shard."""
    sizes = [n]
    while sizes[-1] > FAN * FAN // 2:
        sizes.append(sizes[-1] // FAN)
    return sizes


def _chosen(vectors: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors numbered ``own``: up to half of ``LINKS`` near ones in different directions, and whether each place is taken.

    A near vector is passed over if one that was chosen before is nearer to it.
    """
    near = vectors[own] @ vectors.T
    near[np.arange(len(own)), own] = -np.inf
    count = min(CANDIDATES, len(vectors) - 1)
    found = np.argpartition(-near, count - 1, axis=1)[:, :count]
    found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1), 1)
    to_own = np.take_along_axis(near, found, 1)
    among = vectors[found] @ vectors[found].transpose(0, 2, 1)
    taken = np.zeros(found.shape, bool)
    for c in range(count):
        hidden = (taken[:, :c] & (among[:, c, :c] > to_own[:, c, None])).any(axis=1)
        taken[:, c] = ~hidden & (taken.sum(axis=1) < LINKS // 2)
    # Places that are left go to the nearest of those passed over.
    order = np.argsort(~taken, axis=1, kind="stable")[:, : LINKS // 2]
    return np.take_along_axis(found, order, 1), np.take_along_axis(to_own, order, 1)


def link_layer(vectors: np.ndarray) -> np.ndarray:
    """The links of each vector of a layer, -1 where there are fewer than ``LINKS``."""
    n = len(vectors)
    links = np.full((n, LINKS), -1, np.int32)
    if n < 2:
        return links
    block = max(16, min(BLOCK, (1 << 22) // n))
    chosen = [_chosen(vectors, np.arange(at, min(at + block, n))) for at in range(0, n, block)]
    to, near = np.concatenate([c for c, _ in chosen]), np.concatenate([s for _, s in chosen])
    links[:, : to.shape[1]] = to
    # The other half: links back from those that chose a vector, the nearest first.
    source, target = np.repeat(np.arange(n), to.shape[1]), to.ravel()
    order = np.lexsort((-near.ravel(), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < LINKS - to.shape[1]
    links[target[fits], to.shape[1] + place[fits]] = source[fits]
    return links


def _walk(links: np.ndarray, vectors: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors that each query reaches over ``links`` from its ``start``, and how near they are (-inf: none)."""
    rows = np.arange(len(queries))
    width = max(beam, start.shape[1])
    ids = np.full((len(queries), width), -1, np.int32)
    near = np.full((len(queries), width), -np.inf, np.float32)
    ids[:, : start.shape[1]] = start
    near[:, : start.shape[1]] = np.einsum("qsd,qd->qs", vectors[start], queries)
    open_ = np.isfinite(near)
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for missing links
    seen[:, -1] = True
    seen[rows[:, None], start] = True
    first = np.zeros(seen.shape, np.int16)
    steps = min(4, width)  # vectors of the beam that are followed at a time
    slots = np.arange(steps * LINKS, dtype=np.int16)
    while len(rows):
        best = np.argpartition(np.where(open_[rows], -near[rows], np.inf), steps - 1, axis=1)[:, :steps]
        follow = open_[rows[:, None], best]
        alive = follow.any(axis=1)
        rows, best, follow = rows[alive], best[alive], follow[alive]
        if not len(rows):
            break
        open_[rows[:, None], best] = False
        found = np.where(follow[:, :, None], links[ids[rows[:, None], best]], -1).reshape(len(rows), -1)
        new = ~seen[rows[:, None], found]
        first[rows[:, None], found] = slots
        new &= first[rows[:, None], found] == slots  # several may lead to the same vector
        seen[rows[:, None], found] = True
        at, slot = np.nonzero(new)
        reached = np.full(found.shape, -np.inf, np.float32)
        reached[at, slot] = np.einsum("nd,nd->n", vectors[found[at, slot]], queries[rows[at]])
        all_near = np.concatenate([near[rows], reached], axis=1)
        keep = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], found], axis=1), keep, 1)
        near[rows] = np.take_along_axis(all_near, keep, 1)
        open_[rows] = np.take_along_axis(np.concatenate([open_[rows], np.isfinite(reached)], axis=1), keep, 1)
    return ids, near


def search(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors that each query finds with this beam, from the top layer down."""
    top = len(layers[-1])
    start = np.broadcast_to(np.arange(min(top, BEAM)), (len(queries), min(top, BEAM)))
    for layer in layers[:0:-1]:
        ids, near = _walk(layer, vectors, queries, start, 8)
        best = np.argpartition(-near, min(8, near.shape[1]) - 1, axis=1)[:, :8]
        start = np.take_along_axis(ids, best, 1)
        start = np.where(start < 0, start.max(axis=1, keepdims=True), start)
    return _walk(layers[0], vectors, queries, start, beam)


def near_pairs(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, beam: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of queries and vectors whose cosine is about ``threshold`` or more.

    A query whose whole beam is that near searches again with a beam twice as wide.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    todo = np.arange(len(queries))
    while len(todo):
        again = []
        block = max(16, BLOCK * BEAM // beam)
        for at in range(0, len(todo), block):
            rows = todo[at: at + block]
            ids, near = search(layers, vectors, queries[rows], beam)
            hit = near >= threshold - 1e-5
            full = hit.all(axis=1) & (beam < len(vectors))
            again.append(rows[full])
            q, slot = np.nonzero(hit & ~full[:, None])
            found.append((rows[q], ids[q, slot]))
        todo, beam = np.concatenate(again), 2 * beam
    return np.concatenate([q for q, _ in found]), np.concatenate([v for _, v in found])


def audited_beam(layers: list[np.ndarray], vectors: np.ndarray, threshold: float) -> int:
    """The narrowest beam with which searches find vectors that lie just at the threshold.

    Each audit moves a vector of the graph away from itself, in a random direction.
    """
    rng = np.random.default_rng(5)
    sought = rng.integers(0, len(vectors), AUDITS)
    away = rng.standard_normal((AUDITS, vectors.shape[1]), np.float32)
    away -= (away * vectors[sought]).sum(axis=1, keepdims=True) * vectors[sought]
    length = np.linalg.norm(away, axis=1, keepdims=True)
    queries = threshold * vectors[sought] + np.sqrt(1 - threshold**2) * away / np.where(length > 0, length, 1)
    beam = BEAM
    while beam < len(vectors):
        ids, near = search(layers, vectors, queries.astype(np.float32), beam)
        # Among many near vectors, others may fill the beam; those searches widen it later on.
        passed = (ids == sought[:, None]).any(axis=1) | (near >= threshold - 0.05).all(axis=1)
        if passed.mean() >= RECALL:
            break
        beam *= 2
    return beam


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build(threshold: float):
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sample(frac=1, random_state=3)  # any order will do, but not that of the ids
        exact = _unit(np.stack(shard["embedding"]).astype(np.float64))
        vectors = exact.astype(np.float32)
        layers = [link_layer(vectors[:size]) for size in layer_sizes(len(vectors))]
        return pd.DataFrame({
            "size": [shard["size"].iloc[0]], "shard": [shard["shard"].iloc[0]], "shards": [shard["shards"].iloc[0]],
            "ids": [shard["vec_id"].to_numpy(np.int64).tobytes()], "copies": [shard["copies"].to_numpy(np.int64).tobytes()],
            "vectors": [exact.tobytes()], "links": [np.concatenate(layers).tobytes()], "beam": [audited_beam(layers, vectors, threshold)],
        })
    return build


GRAPH = "size int, shard int, shards int, ids binary, copies binary, vectors binary, links binary, beam int"


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to ``n`` - 1: the smallest node reachable over the links between ``a`` and ``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _link(threshold: float):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links between two shards: per vector with any, their number and one vector that it is connected to."""
        for batch in batches:
            for row in batch.itertuples():
                ids, copies, vectors = np.frombuffer(row.ids, np.int64), np.frombuffer(row.copies, np.int64), np.frombuffer(row.vectors).reshape(-1, row.size)
                same = row.shard == row.by
                by_ids, by_copies, by = (np.frombuffer(row.by_ids, np.int64), np.frombuffer(row.by_copies, np.int64), np.frombuffer(row.by_vectors).reshape(-1, row.size))
                sizes = layer_sizes(len(ids))
                layers = np.split(np.frombuffer(row.links, np.int32).reshape(-1, LINKS), np.cumsum(sizes)[:-1])
                q, v = near_pairs(layers, vectors.astype(np.float32), by.astype(np.float32), row.beam, threshold)
                if same:  # a link may be found from either end
                    low, high = np.minimum(q, v), np.maximum(q, v)
                    q, v = np.divmod(np.unique((low * len(ids) + high)[low < high]), len(ids))
                near = np.concatenate([np.einsum("nd,nd->n", by[q[at: at + 65536]], vectors[v[at: at + 65536]]) for at in range(0, len(q), 65536)] or [np.zeros(0)])
                q, v = q[near >= threshold], v[near >= threshold]
                # Both shards' vectors in one row of numbers; in a shard's search in itself, they are the same.
                shift = 0 if same else len(ids)
                all_ids = ids if same else np.concatenate([ids, by_ids])
                links = np.bincount(q + shift, copies[v], len(all_ids)) + np.bincount(v, by_copies[q], len(all_ids))
                some = np.flatnonzero(links)
                yield pd.DataFrame({"vec_id": all_ids[some], "links": links[some].astype(np.int64), "other": all_ids[roots(q + shift, v, len(all_ids))[some]]})
    return link


def near_embeddings(rows: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Groups of vectors in ``rows (vec_id, embedding)`` linked by a cosine of ``threshold`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable over links) and ``kept``
    (whether that is the vector itself).

    Vectors that are NULL, empty or zero, or hold NULL or non-finite
    components, are linked with nothing, and neither are rows with a NULL
    ``vec_id`` or vectors of different lengths.  Different vectors that share a
    ``vec_id`` have their links added up.  Other columns are ignored.
    """
    spark = rows.sparkSession
    prepare(spark)
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.when(F.col("vec_id").isNotNull() & usable, vector).alias("embedding"))

    # Equal vectors are searched once.
    classes = stored(rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    sizes = classes.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n")).select(
        "size", F.greatest(F.ceil(F.col("n") * F.col("size") * 8 / SHARD_BYTES), F.least(F.ceil(F.col("n") / FEWEST), F.lit(SHARDS))).cast("int").alias("shards"))
    dealt = classes.withColumn("size", F.size("embedding")).join(sizes, "size") \
        .withColumn("shard", F.pmod(F.xxhash64("vec_id", "embedding"), F.col("shards")).cast("int"))
    graphs = stored(dealt.groupBy("size", "shard").applyInPandas(_build(threshold), GRAPH), "vector-graphs")

    # Each pair of shards meets once: a shard searches its own graph and those of
    # the next half of all shards, in a circle.
    step = F.explode(F.sequence(F.lit(0), F.floor(F.col("shards") / 2).cast("int"))).alias("step")
    queries = graphs.select("size", "shards", F.col("shard").alias("by"), F.col("ids").alias("by_ids"), F.col("copies").alias("by_copies"), F.col("vectors").alias("by_vectors"), step) \
        .where((2 * F.col("step") != F.col("shards")) | (F.col("by") < F.col("step"))) \
        .withColumn("shard", F.pmod(F.col("by") + F.col("step"), F.col("shards"))).withColumn("copy", F.pmod("step", F.lit(COPIES))).drop("shards", "step")
    searched = graphs.drop("shards").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    found = stored(searched.join(queries, ["size", "shard", "copy"]).mapInPandas(_link(threshold), "vec_id bigint, links bigint, other bigint"), "vector-links")

    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    known = classes.join(links, "vec_id", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors among the embeddings."""
    return near_embeddings(read_table(spark, folder, "embeddings"))

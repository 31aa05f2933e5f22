import numpy as np
import pytest

from adlytics.llm import embeddings


def brute(rows, threshold=0.9):
    """Links and component of each vector, by comparing all pairs."""
    ids, vectors = [i for i, v in rows], np.array([v for _, v in rows], float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= threshold
    component = {i: i for i in ids}
    for a, b in zip(*np.nonzero(np.triu(linked, 1))):
        low, high = sorted((component[ids[a]], component[ids[b]]))
        if low != high:
            component = {i: low if c == high else c for i, c in component.items()}
    return {i: (int(n) - 1, component[i]) for i, n in zip(ids, linked.sum(axis=1))}


def _vectors(seed=1, size=24, groups=(1, 1, 2, 3, 150)):
    rng = np.random.default_rng(seed)
    centres = [rng.standard_normal(size) for _ in range(60)]
    found = [c + rng.standard_normal(size) * rng.choice([0, 0.1, 0.3]) for c in centres for _ in range(rng.choice(groups, p=[0.4, 0.2, 0.2, 0.17, 0.03]))]
    rng.shuffle(found)
    return [(10 + i, [float(np.float32(x)) for x in v]) for i, v in enumerate(found)]


@pytest.mark.parametrize("fewest, size", [(1 << 12, 1 << 24), (60, 1 << 24), (1 << 12, 1 << 13)])
def test_same_links_as_comparing_all_vectors(spark, monkeypatch, fewest, size):
    monkeypatch.setattr(embeddings, "FEWEST", fewest)
    monkeypatch.setattr(embeddings, "SHARD_BYTES", size)
    rows = _vectors()
    assert len(rows) > 200
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, n_links string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_embeddings(frame).collect()}
    assert found == brute(rows)


def test_graph_search_finds_vectors_at_the_threshold():
    rng = np.random.default_rng(2)
    vectors = embeddings._unit(rng.standard_normal((3000, 64))).astype(np.float32)
    layers = [embeddings.link_layer(vectors[:n]) for n in embeddings.layer_sizes(3000)]
    beam = embeddings.audited_beam(layers, vectors, 0.9)
    queries = embeddings._unit(vectors + rng.standard_normal(vectors.shape) * 0.055).astype(np.float32)
    truth = queries @ vectors.T >= 0.9
    q, v = embeddings.near_pairs(layers, vectors, queries, beam, 0.9)
    assert truth[q, v].all() and len(q) >= 0.98 * truth.sum() > 1000


def test_odd_vectors_and_no_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, -0.0]), (4, [0.0, 0.0]), (5, None), (6, []), (7, [None, 1.0]), (8, [nan, 1.0]), (9, [inf, 1.0]),
            (10, [1.0]), (11, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (12, [1e300, 1e299]), (13, [0.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_embeddings(frame).collect()}
    near = {1: (3, 1, True), 2: (3, 1, False), 3: (3, 1, False), 12: (3, 1, False)}
    assert found == {i: near.get(i, (0, i, True)) for i, _ in rows}
    assert embeddings.near_embeddings(frame.limit(0)).count() == 0

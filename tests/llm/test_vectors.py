"""Vector search and clustering against plain computations, and on odd rows. All vectors are made up."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from larder.llm import clustering, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, rank int, base_block long, length int"
NAN, INF = float("nan"), float("inf")


def frame(spark, rows):
    return spark.createDataFrame([(key, vector, 1, 1, 1, 1, 1) for key, vector in rows], SCHEMA)


def random_rows(count, groups=5, seed=3):
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((groups, 64)) * 2
    return [(i, (centres[i % groups] + draw.standard_normal(64)).astype(np.float32).tolist()) for i in range(count)]


def odd_rows():
    plain = [0.5] * 64
    return [(None, plain), (1_000, None), (1_001, [0.0] * 64), (1_002, [None, *plain[1:]]), (1_003, [NAN, *plain[1:]]),
            (1_004, [INF, *plain[1:]]), (1_005, []), (1_006, [1.0, 2.0]), (1_007, [3e38, *plain[1:]]), (1_008, plain), (1_009, plain)]


def test_neighbours_match_brute_force(spark):
    rows = random_rows(1_500)
    table = frame(spark, rows + [(5_000 + i, rows[0][1]) for i in range(700)])  # one vector makes up a third of the table
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 50 = 0")).collect()
    ids, vectors = (np.array(c) for c in zip(*[(r["vec_id"], r["embedding"]) for r in table.collect()]))
    right = total = 0
    for query in sorted({r["query_id"] for r in found}):
        distance = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
        distance[ids == query] = np.inf
        best = np.lexsort((ids, distance))[:10]
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert all(abs(distance[ids == r["vec_id"]][0] - r["score"]) < 1e-9 for r in mine)
        assert [(r["score"], r["vec_id"]) for r in mine] == sorted((r["score"], r["vec_id"]) for r in mine)
        right += len({*ids[best].tolist()} & {r["vec_id"] for r in mine})
        total += 10
    assert total == 440 and right / total >= 0.9


def test_neighbours_of_odd_vectors(spark):
    table = frame(spark, odd_rows())
    found = neighbours.nearest_neighbours(table, table).collect()
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(a, b) for a in (1_007, 1_008, 1_009) for b in (1_007, 1_008, 1_009) if a != b}
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
    assert neighbours.nearest_neighbours(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("count", [5, 600])
def test_clusters_match_plain_means(spark, count):
    rows = random_rows(count)
    assigned, centroids = clustering.cluster_vectors(frame(spark, rows))
    vectors = np.floor(np.array([v for _, v in rows], np.float64) * 64).astype(int)
    first = sorted(range(count), key=lambda i: sha256(f"1:{i}".encode()).hexdigest())[:16]
    plain = vectors[first].copy()
    for round_ in range(4):
        distance = ((vectors[:, None] - plain[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        for cluster in range(len(plain) if round_ < 3 else 0):
            if (members := vectors[nearest == cluster]).size:
                plain[cluster] = members.sum(axis=0) // len(members)
    assert (centroids == plain).all()
    assert sorted(map(tuple, assigned.collect())) == [(i, nearest[i], distance[i].min()) for i in range(count)]


def test_ties_go_to_the_smaller_centroid():
    centroids = np.array([[4, 0], [0, 0], [0, 4], [0, 0]])
    found, distance = clustering.nearest(np.array([[0, 0], [2, 0], [2, 2], [9, 9]]), centroids)
    assert found.tolist() == [1, 0, 0, 0] and distance.tolist() == [0, 4, 8, 106]


def test_clusters_of_odd_vectors(spark):
    assigned, centroids = clustering.cluster_vectors(frame(spark, odd_rows()))
    assert sorted(str(r["vec_id"]) for r in assigned.collect()) == ["1001", "1007", "1008", "1009", "None"]
    assert clustering.cluster_vectors(frame(spark, []))[0].count() == 0

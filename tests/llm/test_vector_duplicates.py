"""Near-duplicate vectors against all pairs in double precision."""

import numpy as np
import pytest

from pricewise.llm.vector_duplicates import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, key int"


def all_pairs(rows, min_cosine=0.98):
    """Links and smallest reachable id of each row that has an id."""
    groups, links, least = {}, [0] * len(rows), list(range(len(rows)))
    for i, (_, vector, label, *_) in enumerate(rows):
        if label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector):
            groups.setdefault((label, len(vector)), []).append(i)
    for members in groups.values():
        units = np.array([rows[i][1] for i in members], np.float32).astype(float)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        near = units @ units.T >= min_cosine
        for a, i in enumerate(members):
            links[i] = int(near[a].sum()) - 1
            for b in np.flatnonzero(near[a, :a]):
                old, new = sorted((least[i], least[members[b]]), reverse=True)
                least = [new if x == old else x for x in least]
    ids = {}
    for i, (own, *_) in enumerate(rows):
        ids.setdefault(least[i], []).append(own)
    return {row[0]: (links[i], min(ids[least[i]]), row[0] == min(ids[least[i]])) for i, row in enumerate(rows)}


@pytest.mark.parametrize("tile_rows", [7, 2000])
def test_links_match_all_pairs(spark, tile_rows):
    rng, rows = np.random.default_rng(1), []
    for label in (0, 1, 2):
        for size in (1, 2, 30, 90):
            base = rng.normal(size=24)
            for _ in range(size):
                noisy = base + rng.normal(size=24) * rng.choice([0, 0.05, 0.14, 0.2]) * np.linalg.norm(base) / 5
                rows.append((len(rows) * 7 % 1009, (noisy * rng.choice([1, 3e-20, 5e10])).astype(np.float32).tolist(), label, "x", 1))
    odd = [None, [], [None, 1.0], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0], [2.0], [-1.0], [1.0, 2.0]]
    rows += [(2000 + i, v, 1, None, None) for i, v in enumerate(odd)]
    rows += [(3000 + i, rows[3][1], None, "x", 1) for i in range(2)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), tile_rows=tile_rows).collect()
    assert len(got) == len(rows) and {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == all_pairs(rows)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(5, [1.0, 0.0], 1, "", 0), (5, [1.0, 0.0], 1, "", 0), (None, [1.0, 0.01], 1, "", 0), (None, [0.0, 1.0], 1, "", 0)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, False)], key=str)
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0

"""Links between embedding vectors against all pairs compared, on small tables with odd rows."""

import numpy as np

from feedlake.llm import similar_vectors

SCHEMA = "vec_id long, embedding array<double>, label string, class int, key string"


def all_pairs(rows, threshold):
    """(n_links, component) of each row by comparing every two of them."""
    def unit(row):
        vector = row[1]
        if row[2] is None or not vector or any(v is None or not np.isfinite(v) for v in vector) or not any(vector):
            return None
        scaled = np.array(vector, float) / max(map(abs, vector))
        return scaled / np.linalg.norm(scaled)

    units = [unit(r) for r in rows]
    linked = {i: [] for i in range(len(rows))}
    for i, a in enumerate(units):
        for j, b in enumerate(units):
            same = i != j and a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b)
            if same and a @ b >= threshold:
                linked[i].append(j)
    found = []
    for i in linked:
        reached, todo = {i}, [i]
        while todo:
            fresh = set(linked[todo.pop()]) - reached
            reached |= fresh
            todo += fresh
        found.append((rows[i][0], len(linked[i]), min(rows[j][0] for j in reached)))
    return sorted(found)


def vectors_near(centre, n, noise, draw):
    return [(centre + noise * draw.normal(size=len(centre))).tolist() for _ in range(n)]


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK", 16)  # so that the larger groups take several blocks
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 24))
    vectors = [v for i, n in enumerate((60, 9, 2, 2, 1, 1)) for v in vectors_near(centres[i], n, 0.12, draw)]
    vectors += [centres[0].tolist()] * 25 + [(1e200 * centres[1]).tolist(), (1e-200 * centres[1]).tolist(), (-centres[1]).tolist()]
    rows = [(i, v, f"label {i % 2}") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [2.0], [3.0], [1.0, 1.0], [1.0, 1.01]]
    rows += [(500 + i, v, "label 0") for i, v in enumerate(odd)] + [(600 + i, centres[0].tolist(), None) for i in range(3)]
    rows += rows[:3]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = similar_vectors.similar_vectors(table).collect()
    want = all_pairs(rows, 0.93)
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == want
    assert max(n for _, n, _ in want) > 2 * 16
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert similar_vectors.similar_vectors(table.limit(0)).count() == 0


def test_pairs_at_the_threshold_meet():
    draw = np.random.default_rng(8)
    a, side = (draw.normal(size=(4000, 64)) for _ in range(2))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    shape = (len(a), similar_vectors.TABLES, similar_vectors.PROBES)
    first, second = (similar_vectors.bucket_keys(v).reshape(shape) for v in (a, b))
    met = (first[:, :, :1] == second) | (first == second[:, :, :1])
    assert met.any(axis=(1, 2)).mean() > 0.999

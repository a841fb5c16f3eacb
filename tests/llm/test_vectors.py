"""Links, counts and components against the cosines of all pairs."""

import numpy as np
import pytest

from basketry.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, n_links int"


def plain(rows, cosine=0.93):
    """{vec_id: (n_links, component_id)} by comparing every pair."""
    ids, links = [r[0] for r in rows], {r[0]: set() for r in rows}
    for i, a, x, *_ in rows:
        for j, b, y, *_ in rows:
            if i != j and x == y and x is not None:
                a64, b64 = np.array(a, "f4").astype("f8"), np.array(b, "f4").astype("f8")
                if a64 @ b64 / np.linalg.norm(a64) / np.linalg.norm(b64) >= cosine:
                    links[i].add(j)
    root = {i: i for i in ids}
    for _ in ids:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in ids}
    return {i: (len(links[i]), root[i]) for i in ids}


@pytest.mark.parametrize("block", [7, 2048])
def test_links_equal_those_of_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    rows = []
    for k in range(120):
        centre = rng.standard_normal(48) if k % 6 == 0 else centre
        noise = rng.uniform(0.05, 0.4)
        rows.append((k * 3, [float(v) for v in (centre + noise * rng.standard_normal(48)) * 10.0 ** rng.integers(-3, 4)], k % 30 // 6 % 2, "", 1))
    rows.append((1000, rows[0][1], None, "", 1))
    want = plain(rows)
    bad = [(2000, None, 0, "", 1), (2001, [0.0] * 48, 0, "", 1), (2002, [None] + [1.0] * 47, 0, "", 1), (2003, [], 0, "", 1),
           (2004, [float("nan")] * 48, 0, "", 1), (2005, [float("inf")] * 48, 0, "", 1), (2006, [1.0, 2.0], 0, "", 1)]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows + bad + rows[:3] + [(r[0], r[1], None, "", 1) for r in rows[:9]], SCHEMA), block=block).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want | {r[0]: (0, r[0]) for r in bad}
    assert len(got) == len(want) + len(bad) and all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert max(n for n, _ in want.values()) > 3


def test_bounds_hold_for_near_pairs():
    rng = np.random.default_rng(8)
    a = rng.standard_normal((500, 64))
    b = a + 0.33 * rng.standard_normal((500, 64))
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    assert (vectors.close_pairs(a, b, *vectors.encode(a), 0.93) == (a @ b.T >= 0.93)).all()


def test_empty_table_and_rows_without_id(spark):
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = vectors.near_duplicate_vectors(spark.createDataFrame([(None, [1.0], 1, "", 0)] * 2, SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [(None, 0, None, True)] * 2

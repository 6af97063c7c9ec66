"""Vector operators compared with brute force over small made-up rows."""

import math
from fractions import Fraction

import numpy as np
import pytest

from starmart.llm import queries, rotation_codes, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, place int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: single ones, exact and near copies, one large group, pairs near the threshold, and invalid rows."""
    rng = np.random.default_rng(3)
    unit = lambda n: (x := rng.standard_normal((n, 64))) / np.linalg.norm(x, axis=1, keepdims=True)
    base, centre = unit(120), unit(1)
    copies = np.repeat(base[:12], 5, axis=0) + rng.normal(0, 0.01, (60, 64))
    large = centre + rng.normal(0, 0.0115, (400, 64))
    around = centre * 0.9 + unit(60) * 0.35
    steps = [base[20] * math.cos(a) + base[21] * math.sin(a) for a in np.arange(0, 3, 0.15)]
    every = np.concatenate([base, copies, large, around, steps, base[30:35], base[:3] * 7]).astype(np.float32)
    order = rng.permutation(len(every))
    rows = [(int(i) * 3 + 5, every[i].tolist(), None if i % 41 == 7 else int(i % 997 < 500), "x", 1) for i in order]
    inf = float("inf")
    bad = [None, [], [0.0] * 64, [1.0] * 63 + [None], [1.0] * 63 + [float("nan")], [inf] + [1.0] * 63]
    rows += [(-i, v, 1, None, None) for i, v in enumerate(bad, start=1)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def _valid(vector):
    return vector and all(x is not None and math.isfinite(x) for x in vector)


def test_links_and_groups_equal_brute_force(vectors):
    rows, frame = vectors
    ids = [r[0] for r in rows]
    good = [k for k, r in enumerate(rows) if _valid(r[1]) and any(r[1]) and r[2] is not None]
    units = np.array([rows[k][1] for k in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([rows[k][2] for k in good])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    own = np.array([ids[k] for k in good])
    low, before = own.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        low = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(1))
    want = {i: (0, i) for i in ids} | {int(i): (int(n), int(c)) for i, n, c in zip(own, linked.sum(1), low)}
    got = rotation_codes.near_duplicates(frame, centres=8).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert len(got) == len(rows) and max(n for n, _ in want.values()) > 100
    few = rotation_codes.near_duplicates(frame, centres=1).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in few} == want


def test_blocks_bring_every_pair_together_once(spark, monkeypatch, vectors):
    monkeypatch.setattr(rotation_codes, "BLOCK_ROWS", 8)
    rows = spark.range(60).selectExpr("id AS uid", "id % 3 AS group", "if(id % 3 = 0, 0, 1 + id % 2) AS side")
    blocks = {}
    for r in rotation_codes._blocks(rows.selectExpr("CAST(group AS LONG) AS group", "CAST(side AS INT) AS side", "uid")).collect():
        blocks.setdefault(r.block, []).append((r.uid, r.side))
    met = sorted((a, b) for block in blocks.values() for a, s in block for b, t in block if a < b and (s == t == 0 or {s, t} == {1, 2}))
    want = sorted((a, b) for a in range(60) for b in range(a + 1, 60) if a % 3 == b % 3 and (a % 3 == 0 or a % 2 != b % 2))
    assert met == want and max(map(len, blocks.values())) < 40


def _codes(rows, parts, entries, rounds):
    """The codebooks and codes as the definition gives them, in plain Python."""
    kept = sorted((r[0], [math.floor(256 * Fraction(x)) for x in r[1]], r[2]) for r in rows if _valid(r[1]))
    size = len(kept[0][1]) // parts
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for _, v, _ in kept]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
    for turn in range(rounds + 1):
        codes = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
        for p in range(parts if turn < rounds else 0):
            for i in range(len(books[p])):
                mine = [v[p] for v, c in zip(cut, codes) if c[p][1] == i]
                if mine:
                    books[p][i] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: (bytes(c[1] for c in code), sum(c[0] for c in code), label) for (i, _, label), code in zip(kept, codes)}, books


@pytest.mark.parametrize(("parts", "entries", "rounds", "closest"), [(16, 64, 2, 8), (32, 9, 4, 3), (4, 2, 1, 8)])
def test_codes_equal_the_definition(vectors, parts, entries, rounds, closest):
    rows, frame = vectors
    want, books = _codes(rows[::2] if parts == 16 else rows[:150], parts, entries, rounds)
    ids = list(want)
    whole = vector_codes.whole_vectors(frame).where(frame.vec_id.isin(ids))
    codes, got_books = vector_codes.compress(whole, parts, entries, rounds, closest)
    got = vector_codes.with_label_error(codes).collect()
    assert got_books.tolist() == books
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == {i: w[:2] for i, w in want.items()}
    for label in (None, 0, 1):
        total = sum(e for _, e, x in want.values() if x == label)
        assert {r.label_error for r in got if r.label == (None if label is None else str(label))} <= {total}


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert rotation_codes.near_duplicates(nothing).count() == 0
    codes, books = vector_codes.compress(vector_codes.whole_vectors(nothing))
    assert vector_codes.with_label_error(codes).count() == 0 and books.size == 0


def test_queries_over_a_folder(spark, tmp_path, vectors):
    vectors[1].write.parquet(f"{tmp_path}/embeddings.parquet")
    linked = queries.linked_embeddings(spark, str(tmp_path))
    assert linked.columns == ["vec_id", "n_links", "component_id", "kept"] and linked.count() == len(vectors[0])
    codes = queries.compressed_vectors(spark, str(tmp_path))
    assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert codes.where("length(code) != 32").isEmpty()

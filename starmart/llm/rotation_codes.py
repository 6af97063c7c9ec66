"""Links between vectors of equal label whose cosine reaches a threshold, and the groups they form.

A vector is turned by random rotations. The signs of its turned components are its code, and the code's
likeness to the vector itself is stored as a correction factor. With it, the product of two codes from
different rotations estimates the cosine of their vectors without bias, and its spread is known. Only
pairs whose estimate lies within the confidence bound of the threshold are computed exactly.

* **Candidates.** The largest turned components name a bucket. So many buckets are drawn for every vector
  that a pair at the threshold itself misses all common ones with the given probability; closer pairs
  are missed far less often. Buckets first hold codes only. Vectors follow for those few rows that had a
  possible partner.
* **Dense groups.** A fixed number of vectors serve as centres. Vectors within half the threshold's angle of
  one are all linked to each other, so their links are counted, not computed. Links from outside follow
  from the distance to the centre, except in a thin shell that is compared exactly.
* **Large buckets** are cut into blocks that are compared two by two, so no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.session import new_work_dir

ROTATIONS = 4
#: Bounds in standard deviations of the estimate.
CONFIDENCE = 6.0
BLOCK_ROWS = 1024
SLICE_ROWS = 1024
PAIRS_AT_ONCE = 1 << 16
#: Shells around a centre, up to half the threshold's angle.
SHELLS = 16
#: Larger than the rounding error of an angle.
ANGLE_ERROR = 1e-6

STATE = (
    "uid long, vec_id long, label string, size int, unit binary, code binary, error float, place int, sure array<int>, open array<int>, keys array<int>"
)


@lru_cache(maxsize=4)
def _rotations(size: int, count: int) -> np.ndarray:
    """Random rotations (count, size, size), the same in every task."""
    rng = np.random.default_rng(size)
    return np.stack([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(count)])


def _largest(turned: np.ndarray) -> np.ndarray:
    """The place and sign of each row's largest component, as one number."""
    place = np.abs(turned).argmax(1)
    return place * 2 + (turned[np.arange(len(turned)), place] > 0)


@lru_cache(maxsize=4)
def _tables(size: int, similarity: float, missed: float) -> int:
    """How many buckets of two rotations each vector needs so that a pair at the threshold shares none with probability ``missed``."""
    rng = np.random.default_rng(size)
    one, other = rng.standard_normal((2, 20_000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    same = (_largest(one) == _largest(similarity * one + np.sqrt(1 - similarity**2) * other)).mean()
    return int(np.ceil(np.log(missed) / np.log1p(-min(same**2, 1 - 1e-9))))


def _encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign codes with their correction factors, and the error variance that the factors leave."""
    size = units.shape[1]
    turned = np.einsum("nd,rde->nre", units, _rotations(size, ROTATIONS))
    factor = np.abs(turned).sum(2) / np.sqrt(size)
    bits = np.packbits(turned > 0, axis=2).reshape(len(units), -1)
    code = np.concatenate([bits, factor.astype(np.float32).view(np.uint8).reshape(len(units), -1)], 1)
    return code, ((1 - factor**2) / factor**2).mean(1) * 2 / ROTATIONS


def _decode(code: np.ndarray, size: int) -> np.ndarray:
    """Two independent unbiased estimates of every vector, each from half of the rotations."""
    factor = np.ascontiguousarray(code[:, -4 * ROTATIONS :]).view(np.float32)
    bits = np.unpackbits(code[:, : -4 * ROTATIONS].reshape(len(code), ROTATIONS, -1), axis=2, count=size)
    signs = (bits * np.float32(2) - 1) / (np.float32(np.sqrt(size)) * factor[:, :, None])
    back = _rotations(size, ROTATIONS).astype(np.float32)
    parts = np.stack([signs[:, r] @ back[r].T for r in range(ROTATIONS)])
    return np.stack([parts[: ROTATIONS // 2].mean(0), parts[ROTATIONS // 2 :].mean(0)])


def _possible(one: np.ndarray, other: np.ndarray, spread: float, size: int, similarity: float) -> np.ndarray:
    """Which pairs of two sets of decoded vectors may reach the threshold by the bound on their estimate."""
    estimate = (one[0] @ other[1].T + one[1] @ other[0].T) / 2
    variance = ((1 - similarity**2) * 2 * spread + spread**2) / max(size - 1, 1)
    return estimate >= similarity - CONFIDENCE * np.sqrt(variance)


def _shells(units: np.ndarray, same: np.ndarray, centres: np.ndarray, limit: float) -> tuple[np.ndarray, list, list]:
    """The shell that each row lies in (-1: none), and shells of other centres that it is surely linked to, or may be."""
    angle = np.where(same, np.arccos(np.clip(units @ centres.T, -1, 1)), 9.0)
    inside = angle <= limit / 2 - ANGLE_ERROR
    core = np.where(inside.any(1), inside.argmax(1), len(centres))
    width = limit / 2 / SHELLS
    own = angle[np.arange(len(units)), np.minimum(core, len(centres) - 1)]
    place = np.where(core < len(centres), core * SHELLS + np.minimum(own // width, SHELLS - 1), -1).astype(np.int32)
    # A pair of two centres' members is settled at the earlier centre.
    row, near = np.nonzero((angle <= 1.5 * limit + ANGLE_ERROR) & (np.arange(len(centres)) < core[:, None]))
    gap, outer = angle[row, near][:, None], (np.arange(SHELLS) + 1) * width
    sure = gap + outer <= limit - ANGLE_ERROR
    maybe = ~sure & (gap - outer <= limit + ANGLE_ERROR)
    lists = []
    for which in (sure, maybe):
        pair, shell = np.nonzero(which)
        ends = np.searchsorted(row[pair], np.arange(1, len(units)))
        lists.append(np.split((near[pair] * SHELLS + shell).astype(np.int32), ends))
    return place, *lists


def _prepare(batches: Iterator[pa.RecordBatch], centres: dict, similarity: float, missed: float) -> Iterator[pa.RecordBatch]:
    limit = float(np.arccos(similarity))
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            sizes = part.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = part.take(pa.array(np.flatnonzero(sizes == size)))
                n, labels = rows.num_rows, rows.column("label")
                if size <= 0:  # nothing to compare
                    none = [pa.nulls(n, kind) for kind in (pa.binary(), pa.binary(), pa.float32())] + [pa.array(np.full(n, -1, np.int32))]
                    none += [pa.nulls(n, pa.list_(pa.int32()))] * 3
                    yield _state(rows, none)
                    continue
                units = rows.column("vector").flatten().to_numpy().reshape(n, size)
                units = units / np.abs(units).max(1, keepdims=True)  # so that squares neither vanish nor overflow
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                place, sure, maybe = np.full(n, -1, np.int32), [[]] * n, [[]] * n
                if size in centres:
                    numbers, names, theirs = centres[size]
                    same = np.array(labels.to_pylist(), object)[:, None] == names
                    local, *near = _shells(units, same, theirs, limit)
                    place = np.where(local >= 0, numbers[local // SHELLS] * SHELLS + local % SHELLS, -1).astype(np.int32)
                    sure, maybe = ([numbers[x // SHELLS] * SHELLS + x % SHELLS for x in lists] for lists in near)
                code, error = _encode(units)
                tables = _tables(int(size), similarity, missed)
                turns = _rotations(int(size), ROTATIONS + 2 * tables)[ROTATIONS:]
                named = [_largest(units @ turns[2 * t]) * 2 * size + _largest(units @ turns[2 * t + 1]) for t in range(tables)]
                keys = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * tables, pa.array(np.stack(named, 1).ravel().astype(np.int32)))
                yield _state(rows, [
                    pa.array([x.tobytes() for x in units], pa.binary()),
                    pa.array([x.tobytes() for x in code], pa.binary()),
                    pa.array(error.astype(np.float32)),
                    pa.array(place),
                    pa.array(sure, pa.list_(pa.int32())),
                    pa.array(maybe, pa.list_(pa.int32())),
                    keys,
                ])


def _state(rows: pa.RecordBatch, found: list[pa.Array]) -> pa.RecordBatch:
    names = ["uid", "vec_id", "label", "size", "unit", "code", "error", "place", "sure", "open", "keys"]
    return pa.RecordBatch.from_arrays([rows.column(c) for c in names[:4]] + found, names=names)


def _blocks(rows: DataFrame) -> DataFrame:
    """Deal the rows of each ``group`` to blocks of bounded size so that any two rows meant to be compared share one.

    ``side`` 0 compares with all rows of the group, 1 with those of side 2 only. Columns ``block`` and a
    new ``side`` are added; within a block they mean the same.
    """
    count = lambda which: F.greatest(F.ceil(F.count_if(which) / BLOCK_ROWS), F.lit(1)).cast("int")
    sizes = rows.groupBy("group").agg(count(F.col("side") < 2).alias("first"), count(F.col("side") == 2).alias("second"))
    dealt = rows.join(sizes.where("first > 1 OR second > 1"), "group", "left").na.fill(1, ["first", "second"])
    own = "CAST(pmod(xxhash64(uid), if(side = 2, second, first)) AS INT)"
    met = "sequence(0, if(side = 1, second, first) - 1)"
    place = f"""transform({met}, other -> CASE side
        WHEN 0 THEN struct(least(own, other) AS i, greatest(own, other) AS j, if(own = other, 0, if(own < other, 1, 2)) AS side)
        WHEN 1 THEN struct(own AS i, other AS j, 1 AS side)
        ELSE struct(other AS i, own AS j, 2 AS side) END)"""
    dealt = dealt.withColumn("own", F.expr(own)).withColumn("at", F.explode(F.expr(place)))
    dealt = dealt.withColumn("block", F.xxhash64("group", "at.i", "at.j")).withColumn("side", F.col("at.side"))
    return dealt.drop("group", "first", "second", "own", "at").repartition("block").sortWithinPartitions("block")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block that has several, put together where they span batches."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        block = rows.column("block").to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1])
        yield from (rows.slice(a, b - a) for a, b in zip(edges[:-1], edges[1:]) if b - a > 1)
        rest = rows.slice(edges[-1])
    if rest is not None and rest.num_rows > 1:
        yield rest


def _bytes(column: pa.Array, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(rows, -1)


def _partnered(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The rows that may have a partner in their block, by their codes alone."""
    found = []
    for rows in _runs(batches):
        size, side = rows.column("size")[0].as_py(), rows.column("side").to_numpy()
        decoded = _decode(_bytes(rows.column("code"), rows.num_rows), size)
        spread = float(np.max(rows.column("error").to_numpy()))
        has = np.zeros(rows.num_rows, bool)
        for mine, theirs in ([(0, 0)] if not side.any() else [(1, 2), (2, 1)]):
            alone, others = np.flatnonzero(side == mine), np.flatnonzero(side == theirs)
            for start in range(0, len(others), 256):  # rows with a partner need no further look
                some = others[start : start + 256]
                close = _possible(decoded[:, alone], decoded[:, some], spread, size, similarity) & (alone[:, None] != some)
                hit = close.any(1)
                has[alone[hit]] = True
                alone = alone[~hit]
        found.append(rows.column("uid").to_numpy()[has])
    yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)) if found else np.empty(0, np.int64))], names=["uid"])


def _linked(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """How many rows each row is linked to in its block, and the smallest id that those links lead to within it.

    A pair counts in the first bucket that it shares, so it counts once.
    """
    for rows in _runs(batches):
        n, size, side = rows.num_rows, rows.column("size")[0].as_py(), rows.column("side").to_numpy()
        decoded = _decode(_bytes(rows.column("code"), n), size)
        close = _possible(decoded, decoded, float(np.max(rows.column("error").to_numpy())), size, similarity)
        close &= np.tri(n, k=-1, dtype=bool) if not side.any() else (side[:, None] == 1) & (side == 2)
        one, other = np.nonzero(close)
        units = _bytes(rows.column("unit"), n).view(np.float64)
        table = rows.column("table")[0].as_py()
        keys = rows.column("keys").flatten().to_numpy().reshape(n, -1)[:, :table] if table else np.empty((n, 0), np.int32)
        good = []
        for start in range(0, len(one), PAIRS_AT_ONCE):
            a, b = one[start : start + PAIRS_AT_ONCE], other[start : start + PAIRS_AT_ONCE]
            linked = np.einsum("nd,nd->n", units[a], units[b]) >= similarity
            a, b = a[linked], b[linked]
            good.append(np.stack([a, b])[:, ~(keys[a] == keys[b]).any(1)])
        a, b = np.concatenate(good, 1) if good else np.empty((2, 0), np.int64)
        if not len(a):
            continue
        number = np.bincount(a, minlength=n) + np.bincount(b, minlength=n)
        ids = rows.column("vec_id").to_numpy(zero_copy_only=False)
        low, before = ids.copy(), None
        while before is None or (low != before).any():
            before = low.copy()
            np.minimum.at(low, a, before[b])
            np.minimum.at(low, b, before[a])
        has = np.flatnonzero(number)
        columns = [rows.column("uid").take(pa.array(has)), pa.array(ids[has]), pa.array(number[has]), pa.array(low[has])]
        yield pa.RecordBatch.from_arrays(columns, names=["uid", "vec_id", "links", "near"])


LINKS = "uid long, vec_id long, links long, near long"
ROW = ["uid", "vec_id", "size", "code", "error", "unit", "keys"]


def _centres(rows: DataFrame, count: int) -> dict:
    """A fixed number of vectors, evenly drawn, by length: their numbers, labels and directions."""
    drawn = rows.where("size > 0").orderBy(F.xxhash64("vec_id", "vector"), "uid").limit(count).collect()
    centres = {}
    for size in {r.size for r in drawn}:
        mine = [(i, r.label, r.vector) for i, r in enumerate(drawn) if r.size == size]
        units = np.array([v for *_, v in mine])
        units /= np.abs(units).max(1, keepdims=True)
        centres[size] = np.array([i for i, *_ in mine]), np.array([x for _, x, _ in mine], object), units / np.linalg.norm(units, axis=1, keepdims=True)
    return centres


def near_duplicates(
    vectors: DataFrame,
    similarity: float = 0.93,
    missed: float = 1e-6,
    centres: int = 512,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with this cosine or more) and ``component_id`` (smallest id reachable by links).

    Only vectors of equal label and length are compared. A row has no links, and its own id as component,
    if its label or vector is NULL, or its vector is empty, all zeros, or holds NULL, NaN or an infinity.
    Rows that repeat an id are compared as vectors of their own, and share a component. ``missed`` is the
    probability of overlooking a pair exactly at the threshold. Without rows the result is empty.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "rotation-codes")

    given = F.col(f"`{vector}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{label}`").cast("string").alias("label"), given.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("size", F.when(F.col("label").isNotNull() & finite, F.size("vector")).otherwise(0))
    rows = rows.withColumn("uid", F.monotonically_increasing_id())
    drawn = _centres(rows, centres)
    rows.mapInArrow(lambda batches: _prepare(batches, drawn, similarity, missed), STATE).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    # Rows near a centre: at most ``centres * SHELLS`` places.
    held = rows.where("place >= 0").groupBy("place").agg(F.count(F.lit(1)).alias("members"), F.min("vec_id").alias("first"))
    core = F.floor(F.col("place") / SHELLS)
    cores = held.groupBy(core.alias("core")).agg(F.sum("members").alias("all_members"), F.min("first").alias("core_first"))
    inner = rows.where("place >= 0").withColumn("core", core).join(F.broadcast(cores), "core")
    inner = inner.select("uid", "vec_id", (F.col("all_members") - 1).alias("links"), F.col("core_first").alias("near"))
    outer = rows.select("uid", "vec_id", F.explode("sure").alias("place")).join(F.broadcast(held), "place")
    called = outer.groupBy("place").agg(F.count(F.lit(1)).alias("links"))
    back = rows.where("place >= 0").join(F.broadcast(called), "place").select("uid", "vec_id", "links", F.col("vec_id").alias("near"))
    outer = outer.select("uid", "vec_id", F.col("members").alias("links"), F.col("first").alias("near"))

    # Rows in shells that the bounds leave open, compared with the rows in question.
    asking = rows.select(F.explode("open").alias("place"), *ROW)
    asked = rows.join(F.broadcast(asking.select("place").distinct()), "place").select("place", *ROW)
    group = F.col("place").cast("long").alias("group")
    open_pairs = asked.select(group, F.lit(1).alias("side"), *ROW).union(asking.join(F.broadcast(held.select("place")), "place").select(group, F.lit(2).alias("side"), *ROW))
    shells = _blocks(open_pairs.withColumn("table", F.lit(0))).mapInArrow(lambda batches: _linked(batches, similarity), LINKS)

    # All others, by buckets: codes first, then vectors where codes leave a chance.
    free = rows.where("place < 0 AND size > 0")
    bucket = F.xxhash64("label", "size", "table", "key").alias("group")
    coded = free.select("uid", "label", "size", "code", "error", F.posexplode("keys").alias("table", "key"))
    coded = _blocks(coded.select(bucket, F.lit(0).alias("side"), "uid", "size", "code", "error"))
    coded.mapInArrow(lambda batches: _partnered(batches, similarity), "uid long").distinct().write.parquet(f"{folder}/partnered")
    full = free.join(spark.read.parquet(f"{folder}/partnered"), "uid").select("label", *ROW, F.posexplode("keys").alias("table", "key"))
    full = _blocks(full.select(bucket, F.lit(0).alias("side"), *ROW, "table"))
    buckets = full.mapInArrow(lambda batches: _linked(batches, similarity), LINKS)

    inner.union(outer).union(back).union(shells).union(buckets).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.groupBy("uid").agg(F.sum("links").alias("n_links"))
    groups = connected_components(links.select("vec_id", "near")).select(F.col("node").alias("vec_id"), "root")
    found = rows.select("uid", "vec_id").join(counts, "uid", "left").join(groups, "vec_id", "left")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))

"""Compress vectors to short codes: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are trained by rounds of assignment and averaging. All components are whole numbers,
so results do not depend on how rows are spread over tasks. Between rounds every part keeps its
nearest entries in order, a lower bound on the distance to each entry from there on, and one bound
for all entries outside the list. When entries move, the bounds shrink by the movement. A part whose
bounds still exceed the distance to its entry keeps that entry unseen; for the others, exact whole-number
distances are computed for as many listed entries as the bounds leave open, or for all entries. The
lists are shortened to the length that the last round needed.

The state between rounds is a table in the shared work folder. Only codebooks and their sums, whose
size depends on neither the number of vectors nor their values, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import new_work_dir

#: Components are whole numbers below this size, so that sums of squares are exact.
LARGEST = 1 << 24
SLICE_ROWS = 2048
#: Bounds are kept in 32 bits; this share of a distance covers their rounding.
SLACK = 1e-5

STATE = "vec_id long, label string, parts binary, near binary, low binary, deepest int"


def whole_vectors(vectors: DataFrame, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id``, ``label`` (as text) and ``vector`` with components floor(scale * x).

    Rows are left out if the vector is NULL or empty, or holds NULL, NaN or an infinity. Components
    must be below 2^24 after scaling; larger ones stop the query that meets them.
    """
    given = F.col(f"`{vector}`").cast("array<double>")
    clean = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{label}`").cast("string").alias("label"), given.alias("vector"))
    infinite = F.lit(float("inf"))
    # Spark orders NaN above infinity, so one comparison finds both.
    clean = clean.where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < infinite)))
    scaled = F.transform("vector", lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale)).otherwise(F.raise_error("a component is too large")))
    return clean.withColumn("vector", scaled.cast("array<long>"))


def _matrix(column: pa.Array, kind: str, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1)


def _binary(matrix: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(matrix)
    ends = np.arange(len(data) + 1, dtype=np.int64) * (data.nbytes // max(len(data), 1))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(data.tobytes())]).cast(pa.binary())


def _squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances: ``parts`` (n, size) to ``entries`` (k, size), or to k entries of its own for each part (n, k, size)."""
    gap = parts[:, None, :] - (entries if entries.ndim == 3 else entries[None])
    return np.einsum("nks,nks->nk", gap, gap)


def _closest(squares: np.ndarray, names: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``keep`` of the named entries by distance, ties by number, and distances from each place on (one more than listed)."""
    order = np.lexsort((names, squares), axis=1)
    far = np.sqrt(np.take_along_axis(squares, order, 1).astype(np.float64)) * (1 - SLACK)
    far = np.concatenate([far, np.full((len(far), 1), np.inf)], 1)
    return np.take_along_axis(names, order[:, :keep], 1), far[:, : keep + 1]


def _search(parts: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    squares = _squared(parts, entries)
    return _closest(squares, np.broadcast_to(np.arange(len(entries)), squares.shape), keep)


def _renew(parts: np.ndarray, entries: np.ndarray, near: np.ndarray, low: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New lists and bounds after entries moved; also how many listed entries each part needed (one more: all entries)."""
    keep = near.shape[1]
    low = low.copy()
    low[:, :keep] -= moved[near]
    low[:, keep] -= moved.max()
    low = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]  # from each place on, outside entries included
    own = np.sqrt(_squared(parts, entries[near[:, :1]])[:, 0].astype(np.float64)) * (1 + SLACK)
    # Ties are not certain, as the lower number wins them.
    open_places = (low[:, 1:] <= own[:, None]).sum(1)
    low[:, 0] = own * (1 - 2 * SLACK)
    for places in np.unique(open_places[open_places > 0]):
        rows = np.flatnonzero(open_places == places)
        if places >= keep:
            near[rows], low[rows] = _search(parts[rows], entries, keep)
            continue
        listed = near[rows, : places + 1]
        names, far = _closest(_squared(parts[rows], entries[listed]), listed, places + 1)
        near[rows, : places + 1] = names
        low[rows, : places + 1] = far[:, : places + 1]
    return near, np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1], open_places + 1


def _assign(batches: Iterator[pa.RecordBatch], books: np.ndarray, keep: int, moved: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Find the nearest entries of every part: afresh, or from the bounds of the round before if entries ``moved``."""
    count, length, size = books.shape
    kind = np.uint8 if length <= 256 else np.int32
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            rows = batch.slice(start, SLICE_ROWS)
            n = rows.num_rows
            if moved is None:
                parts = rows.column("vector").flatten().to_numpy().astype(np.int64).reshape(n, count, size)
                near, low = np.empty((n, count, keep), kind), np.empty((n, count, keep + 1), np.float32)
            else:
                parts = _matrix(rows.column("parts"), np.int32, n).astype(np.int64).reshape(n, count, size)
                near = _matrix(rows.column("near"), kind, n).reshape(n, count, -1)[:, :, :keep].copy()
                old = _matrix(rows.column("low"), np.float32, n).reshape(n, count, -1)
                low = np.concatenate([old[:, :, :keep], old[:, :, keep:].min(2, keepdims=True)], 2)
            deepest = np.ones(n, np.int64)
            for part in range(count):
                mine = parts[:, part]
                if moved is None:
                    near[:, part], low[:, part] = _search(mine, books[part], keep)
                else:
                    found, bounds, depth = _renew(mine, books[part], near[:, part].astype(np.int64), low[:, part].astype(np.float64), moved[part])
                    near[:, part], low[:, part] = found, bounds
                    deepest = np.maximum(deepest, np.where(depth > keep, 1, depth))
            columns = [rows.column("vec_id"), rows.column("label"), _binary(parts.astype(np.int32).reshape(n, -1)), _binary(near.reshape(n, -1)), _binary(low.reshape(n, -1)), pa.array(deepest, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "parts", "near", "low", "deepest"])


def _sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """Per part and entry of a task's rows: their number and the sum of their components."""
    count, length, size = shape
    kind = np.uint8 if length <= 256 else np.int32
    total, deepest = np.zeros((count, length, size + 1), np.int64), 1
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        parts = _matrix(batch.column("parts"), np.int32, n).reshape(n, count, size)
        entry = _matrix(batch.column("near"), kind, n).reshape(n, count, -1)[:, :, 0]
        deepest = max(deepest, int(np.max(batch.column("deepest").to_numpy())))
        for part in range(count):
            np.add.at(total[part], entry[:, part], np.concatenate([parts[:, part], np.ones((n, 1), np.int64)], 1))
    place = np.flatnonzero(total[:, :, size].ravel())
    rows = total.reshape(-1, size + 1)[place]
    sums = pa.ListArray.from_arrays(np.arange(len(place) + 1, dtype=np.int32) * (size + 1), pa.array(rows.ravel()))
    yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), sums, pa.array(np.full(len(place), deepest, np.int32))], names=["place", "sums", "deepest"])


def _averages(state: DataFrame, books: np.ndarray) -> tuple[np.ndarray, int]:
    """Entries replaced by the rounded-down means of their parts, and the longest list that a part needed."""
    shape = books.shape
    found = state.select("parts", "near", "deepest").mapInArrow(lambda batches: _sums(batches, shape), "place long, sums array<long>, deepest int")
    each = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(shape[2] + 1)]
    new, deepest = books.copy().reshape(-1, shape[2]), 1
    for row in found.groupBy("place").agg(F.max("deepest").alias("deepest"), *each).collect():  # one row an entry
        new[row.place] = [row[f"s{i}"] // row[f"s{shape[2]}"] for i in range(shape[2])]
        deepest = max(deepest, row.deepest)
    return new.reshape(shape), deepest


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, closest: int = 8) -> tuple[DataFrame, np.ndarray]:
    """Codes of whole-number vectors (see ``whole_vectors``) and the codebooks they refer to.

    Codebooks start as the parts of the first ``entries`` vectors by id. Each round assigns every
    part to its nearest entry (ties to the lower number) and moves entries to the mean of their
    parts; entries without parts stay. Returns ``vec_id``, ``label``, ``code`` (binary, one byte for
    each part, or four beyond 256 entries) and ``error`` (summed squared distance), and an array
    (parts, entries, size). ``closest`` is the length of the first lists of near entries.

    Repeated ids and rows are kept. Vectors whose length differs from that of the first one, or can't
    be cut into equal parts, stop the query. Without rows, the result and the codebooks are empty.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        empty = vectors.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.empty((parts, 0, 0), np.int64)
    length = len(first[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    wrong = F.raise_error(F.lit(f"a vector doesn't have {length} components"))
    state = vectors.withColumn("vector", F.when(F.size("vector") == length, F.col("vector")).otherwise(wrong))
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    folder = new_work_dir(vectors.sparkSession, "vector-codes")
    keep, moved = min(closest, len(first)), None
    for turn in range(rounds + 1):
        state = state.mapInArrow(lambda batches, b=books, k=keep, m=moved: _assign(batches, b, k, m), STATE)
        if turn == rounds:
            break
        state.write.parquet(f"{folder}/{turn}")
        state = vectors.sparkSession.read.parquet(f"{folder}/{turn}")
        new, deepest = _averages(state, books)
        if turn:
            keep = min(keep, max(deepest, 2))
        moved = np.sqrt(((new - books) ** 2).sum(2).astype(np.float64)) * (1 + SLACK)
        books = new
    return state.mapInArrow(lambda batches: _errors(batches, books), "vec_id long, label string, code binary, error long"), books


def _errors(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    count, length, size = books.shape
    kind = np.uint8 if length <= 256 else np.int32
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        code = _matrix(batch.column("near"), kind, n).reshape(n, count, -1)[:, :, 0]
        gap = _matrix(batch.column("parts"), np.int32, n).reshape(n, count, size) - books[np.arange(count), code]
        columns = [batch.column("vec_id"), batch.column("label"), _binary(code), pa.array((gap * gap).sum((1, 2)))]
        yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all vectors of the label; NULL labels count as one."""
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return codes.join(sums, codes["label"].eqNullSafe(sums["_label"]), "left").drop("_label")

"""Records of text files whose quoted fields may hold line breaks, read by many tasks per file.

A file can be split anywhere only if a task knows whether its part begins
inside quotes. So the quotes of every part are counted first; running sums over the parts
of a file, which are as few as its splits, tell how each begins. Tasks then put the
lines of records together. Only records that lie across two parts are shuffled.

A quote may stand only around a field or, doubled, inside a quoted one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Where a piece of text lies in its part of the file: before the first whole record, a whole one, or after the last.
HEAD, WHOLE, TAIL = 0, 1, 2
PIECES = "file string, start long, place int, header boolean, text string"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records of each part of a file, and what its first and last lines hold of others."""
    part, pending, place, header = None, None, WHOLE, False

    def piece(text: pa.Array | list[str], places: list[int], headers: list[bool]) -> pa.RecordBatch:
        n = len(text)
        columns = [pa.array([part[0]] * n, pa.string()), pa.array([part[1]] * n, pa.int64()), pa.array(places, pa.int32()), pa.array(headers, pa.bool_())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(text, pa.string()) if isinstance(text, list) else text.cast(pa.string())], names=["file", "start", "place", "header", "text"])

    def unfinished() -> Iterator[pa.RecordBatch]:
        if pending is not None:
            yield piece(["\n".join(pending)], [HEAD if place == HEAD else TAIL], [header])

    for batch in batches:
        files, starts = pc.fill_null(batch.column("file"), ""), batch.column("start").to_numpy()
        names = files.dictionary_encode()
        change = (np.diff(starts) != 0) | (np.diff(names.indices.to_numpy()) != 0)
        edges = [0, *(np.flatnonzero(change) + 1), batch.num_rows] if batch.num_rows else [0]
        for a, b in zip(edges[:-1], edges[1:]):
            lines, now = batch.column("value").slice(a, b - a), (files[a].as_py(), int(starts[a]))
            fresh = now != part
            if fresh:
                yield from unfinished()
                part, pending, header = now, None, False
                if batch.column("inside")[a].as_py():
                    pending, place = [], HEAD
            quotes = pc.count_substring(lines, '"').to_numpy().astype(np.int64)
            after = (quotes.cumsum() + (pending is not None)) % 2 == 1
            before = np.concatenate([[pending is not None], after[:-1]])
            alone = ~before & ~after
            first = fresh and now[1] == 0  # the first record of a file is its header
            headers = np.zeros(int(alone.sum()), bool)
            if first and alone[0]:
                headers[0] = True
            if alone.any():
                yield piece(lines.filter(pa.array(alone)), [WHOLE] * len(headers), headers.tolist())
            texts, places, marks = [], [], []
            for i in np.flatnonzero(~alone):
                if not before[i]:
                    pending, place, header = [], WHOLE, bool(first and i == 0)
                pending.append(lines[int(i)].as_py())
                if not after[i]:
                    texts.append("\n".join(pending))
                    places.append(place)
                    marks.append(header)
                    pending, header = None, False
            if texts:
                yield piece(texts, places, marks)
    yield from unfinished()


def read_lines_of_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``file`` and ``text`` of every record of the files, without the first one of each file and without empty lines.

    Record text is as written, quoted line breaks included, without the line break that ends it.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.char_length(F.regexp_replace("value", '[^"]', ""))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    parts = parts.select("file", "start", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    # One row per split of the input, as many as the scan has been planned with anyway. A broadcast keeps lines in order.
    pieces = lines.join(F.broadcast(parts), ["file", "start"]).select("file", "start", "value", "inside").mapInArrow(_pieces, PIECES)

    # A tail begins a record; what follows in the next parts ends it.
    order = Window.partitionBy("file").orderBy("start", "place")
    cut = pieces.where(F.col("place") != WHOLE).withColumn("record", F.count_if(F.col("place") == TAIL).over(order))
    inner = F.sort_array(F.collect_list(F.struct("start", "place", "header", "text")))
    joined = cut.groupBy("file", "record").agg(inner.alias("all")).select("file", F.exists("all", lambda x: x["header"]).alias("header"), F.array_join("all.text", "\n").alias("text"))
    records = pieces.where(F.col("place") == WHOLE).select("file", "header", "text").union(joined).where("NOT header")
    return records.select("file", F.regexp_replace("text", r"\r\z", "").alias("text")).where("text != ''")

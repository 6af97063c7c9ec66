"""How the vocabulary of each source differs from other sources of its language, and the terms that mark it.

Shares of terms are whole numbers, so all results are exact. Terms and documents are counted per task
before they are shuffled. The leading terms of a group are found without scoring all of its terms: a term's
lead over the rest of the language rises with its count in the group and falls with its count in the
language, so a term that ``k`` earlier-sorted terms match or beat in both can't be among the first ``k``.
Each task keeps only the terms that fewer than ``k`` others dominate in this way (a skyband), these sets
are merged by the same rule, and the few that remain are ranked by their exact lead.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import as_bytes, slices
from starmart.session import new_work_dir

#: Letters A to Z in lower case, other bytes up to 0x7F as blanks; all bytes of other characters stay.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Distinct terms that a task counts before it passes its counts on.
HELD_TERMS = 300_000
BLOCK_ROWS = 256

GROUP = ["lang", "source"]
COUNTS = "lang string, source string, term string, occurrences long, docs long"
BAND = "lang string, source string, term string, here long, everywhere long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by group; the empty term counts the documents themselves."""
    held: dict = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, docs) in held.items():
            terms = pa.array(list(docs), pa.binary()).cast(pa.string())
            columns = [pa.array([lang] * len(docs), pa.string()), pa.array([source] * len(docs), pa.string()), terms]
            columns += [pa.array([occurrences[t] for t in docs], pa.int64()), pa.array(list(docs.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "occurrences", "docs"])
        held.clear()

    for batch in slices(batches):
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), as_bytes(batch.column("text"))):
            terms = Counter(text.translate(TERM_BYTES).split())
            occurrences, docs = held[lang, source]
            for term, n in terms.items():
                occurrences[term] += n
                docs[term] += 1
            docs[b""] += 1
        if sum(len(docs) for _, docs in held.values()) > HELD_TERMS:
            yield from counted()
    yield from counted()


def term_counts(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, ``occurrences`` and ``docs`` (documents with the term).

    Terms are the longest runs of letters A to Z (in lower case) and characters beyond ASCII. NULL reads as
    an empty string in all three columns. A row with an empty term gives each group's number of documents.
    """
    read = lambda name, to: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).alias(to)
    counted = docs.select(read(lang, "lang"), read(source, "source"), read(text, "text")).mapInArrow(_count, COUNTS)
    return counted.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("docs").alias("docs"))


def _band(here: np.ndarray, everywhere: np.ndarray, terms: np.ndarray, k: int) -> np.ndarray:
    """Places of the terms that fewer than ``k`` others dominate: no lower count here, no higher one everywhere, sorted earlier.

    Terms are taken in an order in which none comes before one that dominates it, so comparing each with
    those kept so far is enough: of ``k`` or more terms that dominate it, the first ``k`` have been kept.
    """
    order = np.lexsort((terms, everywhere, -here))
    everywhere, terms = everywhere[order], terms[order]  # the count here falls along the order
    kept = np.empty(0, np.int64)
    for start in range(0, len(order), BLOCK_ROWS):
        block = np.arange(start, min(start + BLOCK_ROWS, len(order)))
        before = ((everywhere[kept] <= everywhere[block, None]) & (terms[kept] < terms[block, None])).sum(1)
        block, before = block[before < k], before[before < k]
        inside = (everywhere[block] <= everywhere[block, None]) & (terms[block] < terms[block, None])
        before += (inside & np.tri(len(block), k=-1, dtype=bool)).sum(1)
        kept = np.concatenate([kept, block[before < k]])
    return order[kept]


def _skybands(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The skyband of each group in a task's rows; rows are thinned whenever many have been read."""
    held, waiting, rows = None, [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= HELD_TERMS:
            held = _thin(pa.Table.from_batches([*(held.to_batches() if held else []), *waiting]), k)
            waiting, rows = [], 0
    if waiting:
        held = _thin(pa.Table.from_batches([*(held.to_batches() if held else []), *waiting]), k)
    if held:
        yield from held.to_batches()


def _thin(rows: pa.Table, k: int) -> pa.Table:
    rows = rows.combine_chunks()
    group = np.zeros(rows.num_rows, np.int64)
    for name in GROUP:
        codes = rows[name].combine_chunks().dictionary_encode()
        group = group * (len(codes.dictionary) + 1) + codes.indices.to_numpy()
    here, everywhere = rows["here"].to_numpy(), rows["everywhere"].to_numpy()
    # UTF-8 sorts as its code points do, and so do Python's strings.
    terms = np.unique(np.array(rows["term"].to_pylist(), object), return_inverse=True)[1].reshape(-1)
    order = np.argsort(group, kind="stable")
    keep = [part[_band(here[part], everywhere[part], terms[part], k)] for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(part)]
    return rows.take(pa.array(np.concatenate(keep))) if keep else rows


def skyband(terms: DataFrame, k: int) -> DataFrame:
    """Of the rows (``lang``, ``source``, ``term``, ``here``, ``everywhere``), those that may rank among their group's first ``k``."""
    thinned = terms.select("lang", "source", "term", "here", "everywhere").mapInArrow(lambda rows: _skybands(rows, k), BAND)
    return thinned.repartition(*GROUP).mapInArrow(lambda rows: _skybands(rows, k), BAND)


def _share_sql(count: str, total: str) -> str:
    """1 + floor(10^9 * (count + 5) / (total + 5 * n_terms)), exactly."""
    above = f"CAST(1000000000 AS DECIMAL(10, 0)) * CAST({count} + 5 AS DECIMAL(20, 0))"
    return f"1 + ({above}) DIV CAST({total} + 5 * n_terms AS DECIMAL(20, 0))"


def divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and each source's leading terms.

    Terms in at least ``min_docs`` documents of their language count. A group (language and source) gives
    each such term a share, smoothed by 5 occurrences. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``:

    * part ``pair``: for every other source of the language, the summed differences of all shares, largest first;
    * part ``term``: the ``top`` terms whose share in the group exceeds that in the language by most.

    Equal values rank by item in UTF-8 order. Groups without terms take part in pairs. NULL reads as an
    empty string. Without documents the result is empty.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "source-terms")
    term_counts(docs).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    by_term = counts.where("term != ''").groupBy("lang", "term").agg(
        F.sum("occurrences").alias("everywhere"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "occurrences")).alias("held")
    )
    by_term.where(F.col("docs") >= min_docs).select("lang", "term", "everywhere", "held").write.parquet(f"{folder}/terms")
    kept = spark.read.parquet(f"{folder}/terms")  # one row a term, with at most one place for each source
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("everywhere").alias("lang_total"))

    single = kept.select("lang", "term", "everywhere", F.explode("held").alias("at"))
    single = single.select("lang", F.col("at.source").alias("source"), "term", F.col("at.occurrences").alias("here"), "everywhere")
    totals = single.groupBy(*GROUP).agg(F.sum("here").alias("total"))
    groups = counts.where("term = ''").select(*GROUP).join(totals, GROUP, "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "n_terms", "lang_total"])
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    leads = skyband(single, top).join(groups, GROUP)
    lead = F.expr(f"({_share_sql('here', 'total')}) - ({_share_sql('everywhere', 'lang_total')})")
    terms = leads.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), lead.alias("value")).where("value > 0")
    terms = _ranked(terms).where(F.col("rank") <= top)
    return _ranked(_pairs(kept, groups)).unionByName(terms)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), F.col("item"))
    return rows.withColumn("rank", F.row_number().over(order))


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed differences of shares for every two sources of a language.

    A row holds one term's shares in all sources, so its differences need no join. Tasks sum them up
    before the shuffle; a task holds as many sums as its languages have pairs of sources.
    """
    every = F.array_sort(F.collect_list(F.struct("source", "total")))
    sides = groups.groupBy("lang").agg(every.alias("sides"), F.first("n_terms").alias("n_terms"))
    found = kept.join(sides, "lang").select("lang", "n_terms", F.map_from_entries("held").alias("held"), "sides")
    here = "coalesce(held[side.source], 0L)"
    shares = found.select("lang", F.expr(f"transform(sides, side -> {_share_sql(here, 'side.total')})").alias("shares"))
    sums = shares.mapInArrow(_differences, "lang string, place int, sums array<long>")
    sums = sums.select("lang", "place", F.posexplode("sums").alias("other", "value")).groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))

    place = sides.select("lang", F.posexplode("sides").alias("place", "side")).select("lang", "place", F.col("side.source").alias("source"))
    other = place.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    pairs = place.join(other, "lang").where("place != other").join(sums, ["lang", "place", "other"], "left")
    return pairs.select(*GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language of a task's rows, the absolute differences between every two places of ``shares``, summed."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        names, which = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
        for number, lang in enumerate(names):
            mine = batch.column("shares").take(pa.array(np.flatnonzero(which == number)))
            shares = mine.flatten().to_numpy().reshape(len(mine), -1).T.copy()
            total = sums.setdefault(lang, np.zeros((len(shares), len(shares)), np.int64))
            for place, own in enumerate(shares):
                total[place] += np.abs(shares - own).sum(1)
    for lang, total in sums.items():
        columns = [pa.array([lang] * len(total), pa.string()), pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "place", "sums"])

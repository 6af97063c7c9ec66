"""Source divergence compared with its definition over small made-up documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm import queries, source_terms


def _definition(rows, min_docs, top):
    """All rows of the result in plain Python: every share and difference, fully ranked."""
    groups, docs = {}, {}
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.setdefault((lang or "", source or ""), Counter()).update(terms)
        docs.setdefault(lang or "", Counter()).update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        mine = {s: c for (x, s), c in groups.items() if x == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum(mine.values(), Counter()))
        each = {s: shares(c) for s, c in mine.items()}
        for s, p in each.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), o) for o, q in each.items() if o != s]
            terms = [(p[t] - whole[t], t) for t in kept if mine[s][t] and p[t] > whole[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out.update((lang, s, part, item, value, rank) for rank, (value, item) in enumerate(found[:last], start=1))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in three languages, with NULL and empty values, ties, and sources without any term."""
    rng = random.Random(4)
    words = [a + b for a in ["Sun", "größe", "日本", "x", "É", "𝒳", "ﬀ"] for b in ["", "a", "B", "c", "dé", "ef"]]
    weights = [1 / (k + 1) for k in range(len(words))]
    rows = []
    for i in range(600):
        drawn = words if i % 3 else words[::-1]
        text = rng.choice([" ", "\n", "-", "7"]).join(rng.choices(drawn, weights, k=rng.randint(0, 25)))
        rows.append((text, rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "b", "c", None, "日"])))
    return rows + [(None, "en", "empty"), ("123 _ 4", "de", "digits"), ("only here", "fr", "a"), ("", "fr", "b"), (words[0] * 9000, "en", "a")] + rows[:9]


@pytest.mark.parametrize(("min_docs", "top"), [(30, 50), (3, 4), (1, 1)])
def test_result_equals_the_definition(spark, monkeypatch, rows, min_docs, top):
    monkeypatch.setattr(source_terms, "BLOCK_ROWS", 5)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, term string").repartition(5)
    got = [tuple(r) for r in source_terms.divergence(docs, min_docs, top).select("lang", "source", "part", "item", "value", "rank").collect()]
    want = _definition(rows, min_docs, top)
    assert len(got) == len(want) and set(got) == want and {r[2] for r in got} == {"pair", "term"}


def test_skyband_drops_only_dominated_terms():
    rng = np.random.default_rng(0)
    here, everywhere, terms = rng.integers(0, 30, 900), rng.integers(0, 30, 900), rng.permutation(900)
    beats = (here >= here[:, None]) & (everywhere <= everywhere[:, None]) & (terms < terms[:, None])
    for k in (1, 5, 40):
        assert set(source_terms._band(here, everywhere, terms, k)) == set(np.flatnonzero(beats.sum(1) < k))


def test_query_and_no_documents(spark, tmp_path):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    nothing.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.source_divergence(spark, str(tmp_path)).count() == 0

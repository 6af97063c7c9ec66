"""Plan shape: no Python evaluation anywhere, and no single-task window over unbounded rows."""

import json

import pytest

from starmart.plans import queries as q

BATCH_QUERIES = [
    "dim_movie", "dim_user", "dim_date", "fact_user_rating", "fact_belief", "fact_recommendation",
    "user_kpis", "user_kpis_corrected", "movie_kpis", "top_10_movies", "movies_50_plus", "genre_performance",
    "ratings_temporal", "recommendation_quality", "error_by_genre", "error_by_movie", "quality_report",
    "approx_key_coverage", "dq_rating_dup_grain", "dq_orphan_movies", "dq_user_parity", "dq_belief_histogram",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, tiny_dir, name):
    plan = _plan(getattr(q, name)(spark, tiny_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize("name", [n for n in BATCH_QUERIES if not n.startswith("dim_")])
def test_no_window_over_rows(spark, tiny_dir, name):
    # the star schema is stored, so datasets over it need no window at all
    assert "Window" not in _plan(getattr(q, name)(spark, tiny_dir))


def _tree(nodes):
    """Rebuild the pre-order node list of a plan's JSON into (node, children) pairs."""
    it = iter(nodes)

    def build():
        node = next(it)
        return node, [build() for _ in range(node["num-children"])]

    return build()


def _unaggregated_relations(tree):
    node, children = tree
    kind = node["class"].rsplit(".", 1)[-1]
    if kind == "Aggregate":
        return []
    if kind == "LogicalRelation":
        return [str(node.get("output"))]
    return [r for c in children for r in _unaggregated_relations(c)]


def _joins(tree):
    node, children = tree
    found = [tree] if node["class"].endswith(".Join") else []
    return found + [j for c in children for j in _joins(c)]


@pytest.mark.parametrize("name", ["user_kpis", "user_kpis_corrected", "movie_kpis", "top_10_movies", "genre_performance",
                                  "error_by_genre"])
def test_facts_are_aggregated_before_any_join(spark, tiny_dir, name):
    plan = json.loads(getattr(q, name)(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toJSON())
    joins = _joins(_tree(plan))
    assert joins
    for _, children in joins:
        for child in children:
            for relation in _unaggregated_relations(child):
                # a fact reaches a join only through a per-entity aggregate
                assert "rating_timestamp" not in relation and "belief_timestamp" not in relation


def test_quality_report_scans_each_fact_once(spark, tiny_dir):
    plan = q.quality_report(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    for column in ("rating_timestamp", "belief_timestamp", "recommendation_timestamp"):
        assert len([line for line in plan.split("\n") if "Relation [" in line and column in line]) == 1

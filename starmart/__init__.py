"""starmart: a Spark-native movie-rating warehouse.

The package turns six raw sources of a movie-rating study (catalog, two rating
cohorts, an expectation study, the study's movie selection and the served
recommendations) into a star schema, checks that schema for quality problems
and computes the KPI and recommender-accuracy datasets behind a dashboard.

Layout:

* ``starmart.functions``  column expressions (rounding, calendar parts, tags)
* ``starmart.sources``    typed readers and versioned table storage
* ``starmart.operators``  reusable DataFrame operators (keys, lookups, checks, metrics)
* ``starmart.plans``      the ratings warehouse built from those operators
* ``starmart.streaming``  incremental versions of two dashboard metrics
"""

__version__ = "0.1.0"

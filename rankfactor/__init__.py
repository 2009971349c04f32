"""Graph ranking and sparse-matrix factorization as Spark DataFrame jobs.

Subpackages:

* ``sources``   - text line readers and writers, typed tables, saved models
* ``functions`` - column expressions: vectors, seeded starts, line grammars
* ``operators`` - table operators: graph tables, propagation and PageRank,
  factorization, scoring, rating-log maintenance
* ``plans``     - whole jobs and named queries over a data folder
* ``streaming`` - incremental versions of the log-monitoring queries
"""

__version__ = "0.1.0"

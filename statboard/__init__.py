"""statboard: ranked summaries of entity, fact and lookup tables on Spark.

The library turns raw statistics tables (people, stat lines, team seasons,
awards) into ranked summaries such as a career-goal leaderboard, and ships
the load checks, revision merges, season reports and streaming jobs that
keep those summaries current.  Every operator is a lazy function from
DataFrames to a DataFrame, or from Columns to a Column; Spark plans and runs
the work.

Subpackages:

* ``functions`` -- column expressions (id resolution, names, goal parsing).
* ``operators`` -- schema-agnostic table operators (aggregates, joins, ranks).
* ``sources``   -- reading and writing files, shared scratch folders.
* ``plans``     -- the hockey jobs built from the operators.
* ``streaming`` -- Structured Streaming versions of the jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

"""muster: attendance and engagement analytics on Spark.

The library turns free-text session reports and a member-by-session
attendance log into one fact table (the *master*), and derives from it
alerts for site leaders, rule-based achievements, weekly participation
series, regional comparisons and data-quality checks.  Every job is a
composition of DataFrame operations, so Catalyst prunes columns, pushes
filters into the Parquet scans and plans shuffles on the grouping keys.

Layout:

* ``sources``   -- table schemas and readers, CSV/Parquet sinks, the outbox.
* ``functions`` -- column expressions: report parsing, calendars, activity rules.
* ``operators`` -- reusable DataFrame operators (latest version per key,
  top-1 per group, ratio to a group mean, upsert, graph iterations).
* ``plans``     -- the analytics themselves, each a DataFrame -> DataFrame step.
* ``streaming`` -- Structured Streaming versions of the report and log feeds.
* ``jobs``      -- one entry point per job, taking ``(spark, base_dir)``.
"""

__all__ = ["jobs"]

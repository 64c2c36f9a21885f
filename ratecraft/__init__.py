"""ratecraft: rating analytics and additive bias models on Spark DataFrames.

The package audits and summarises tables of user-item ratings, makes
repeatable hash-based splits, fits additive item, user and genre bias models
and least-squares time trends, compares them by RMSE, scores the chosen model
on held-out ratings, and maintains current ratings from an event feed with
Structured Streaming.  Every step is a DataFrame plan that Catalyst optimises;
nothing passes whole through the Spark driver.

Layout:

* ``sources``   -- checked readers and stored tables
* ``functions`` -- column expressions (time, release year, rounding, predicates)
* ``operators`` -- relational building blocks (audits, aggregates, ranks, splits, joins)
* ``plans``     -- the analyses: effect models, regressions, evaluation, reports
* ``streaming`` -- the rating event feed
* ``jobs``      -- one function per named query, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"

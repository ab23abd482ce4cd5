"""Spark jobs for archives of raw tweet-stream lines.

The package turns newline-delimited tweet JSON into validated, typed DataFrames and
answers questions over them: which tweets are in a language, which word pairs are most
frequent, which authors are retweeted most and what their best tweet is.  Every job is
a composition of Spark DataFrame operations, so it runs unchanged on a laptop or on a
cluster.

Layout:

* ``sources``    reading archives (tables or raw files) and writing exports and reports
* ``functions``  column expressions: JSON field extraction, token rules, JSON rendering
* ``operators``  DataFrame -> DataFrame building blocks (ingest, filters, bigrams, ...)
* ``plans``      end-to-end jobs, one function per named query
* ``streaming``  Structured Streaming versions of the jobs
* ``cli``        the language filter, top bigrams and leaderboard jobs from the command line
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

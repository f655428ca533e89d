"""cinecast: rating analytics and additive-effect rating models on Apache Spark.

The library turns raw rating logs, movie catalogues, text dumps and zip archives into
clean fact tables, cuts repeatable stratified holdouts, fits penalized movie, user and
release-year effect models, tunes the penalty and reports accuracy, all as DataFrame
plans that Spark distributes.

Layout:

* ``functions`` - column expressions (release year, rating scale, split order keys).
* ``sources``   - readers for the tables, text dumps and zip archives.
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, splits, effects).
* ``plans``     - whole jobs over a folder of input tables, one per report or table.
* ``streaming`` - Structured Streaming versions of the ingest and quarantine jobs.
"""

__version__ = "0.1.0"

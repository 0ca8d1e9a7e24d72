"""placerank: preparing, searching and ranking places and their reviews on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   -- readers and writers (JSON lines, CSV, rating files, result stores)
* ``functions`` -- column expressions shared by the operators (terms, dates, geo, numbers)
* ``operators`` -- the relational building blocks (search, joins, ranking, ratings, nested data)
* ``plans``     -- the recommendation and conversion pipelines composed from operators
* ``streaming`` -- topic publishing and checkpointed stream ingest
* ``jobs``      -- ready-to-run jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"

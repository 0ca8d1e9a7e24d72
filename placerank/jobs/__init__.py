"""Ready-to-run jobs.

Each job takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``), runs one operator or pipeline over the whole
tables with its default parameters, and returns the result DataFrame.  Where
the result can be stated in SQL, the module holds that SQL beside the job as
a constant named ``<JOB>_SQL``; it reads the tables under their own names.
"""

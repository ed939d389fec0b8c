"""Query and job entry points.

Every function here takes ``(spark, tables_dir)`` -- a session and the folder
holding the ``<table>.parquet`` inputs -- plus keyword parameters with the
defaults of the standard reports, and returns a DataFrame.  Jobs also write
their outputs to a run folder (see ``wagegrid.sources.store``) and return
the written rows read back.

Where a result can be stated in plain SQL, the module carries that SQL as a
constant next to the function; the test suite runs it in DuckDB over the
same tables and compares.
"""

"""Jobs and reports, with one package per domain.

Functions that take ``(spark, data_dir)`` run a job on the input tables in ``data_dir`` and return
its result. Any files they write go to a new scratch folder in the shared workspace. The other
functions take DataFrames and paths, for use with persistent tables.
"""

"""Entry points that take (spark, archive_dir) and run each job or analysis with its defaults.

Each query returns a DataFrame. Queries that write files use a new scratch directory under
`spark.checkpoint.dir`; to choose the paths, call the function in `jobs` or `streaming` instead.
"""

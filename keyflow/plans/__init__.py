"""Ready-made jobs over topic tables, each a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write output put it in a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return a DataFrame that
reads it back.
"""

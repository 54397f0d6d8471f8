"""End-to-end jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the Parquet tables (``reviews.parquet``,
``review_feed.parquet``, ``products.parquet``, ``training_runs.parquet``,
``train_batches.parquet``). Jobs that must persist results write them below
the shared checkpoint folder (see ``opinio.session.job_dir``).
"""

"""Whole jobs: each reads the tables of a data folder and answers one question.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
table per feed (``category_nodes``, ``product_rows``, ``catalog_snapshot``,
``feed_lines``) and returns a DataFrame. Jobs that store catalogs write new
versions under the shared checkpoint folder of the session.
"""

"""Jobs over the four data families: college, app store, museum documents and the movie graph.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet table per input, and
returns a DataFrame. Jobs that store results take an optional ``out_dir``.
"""

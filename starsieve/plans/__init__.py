"""Predefined plans that run each job and report against a dataset directory.

Each plan is a function ``(spark, data_dir)`` that returns a DataFrame. The directory layout is
described in :mod:`starsieve.sources.dataset`. Plans never modify the dataset. Output tables are
written to a workspace under ``spark.checkpoint.dir`` that exists for the application's lifetime.
"""

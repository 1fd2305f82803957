"""Batch jobs that open a registry directory, run operators and return a DataFrame.

Every job is called as ``job(spark, registry_dir, ...)``. Feeds are read from ``feed_dir``, which
defaults to the registry directory. Output is written under ``target_dir``, which defaults to a
new directory in the session's shared scratch space.
"""

"""Transformations from registry tables and feeds to DataFrames.

Operators are storage-agnostic; ``packhouse.plans`` connects them to storage. The files in ``sql/``
implement the same logic in DuckDB SQL as an independent check on the results.
"""

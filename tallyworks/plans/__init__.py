"""Business reports, with one package per domain.

In each package, `jobs` holds the entry points that read a data folder and write outputs. The other
modules contain DataFrame transformations, and `sql` reproduces the results in DuckDB SQL
as an independent check.
"""

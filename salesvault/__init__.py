"""salesvault: retail sales extracts into a historised Data Vault, on Spark.

Packages:

- ``functions``: column expressions for null markers, numbers, dates and keys.
- ``sources``: readers for extract tables, CSV lines and CSV files; landing checks.
- ``operators``: hub/link and type-2 satellite loads, marts, analyses, reports,
  estimates and identity clusters, as functions from DataFrames to DataFrames.
- ``plans``: the vault model, the commit-log store, the loader and the jobs that
  take a Spark session and a table folder.
- ``streaming``: the Structured Streaming file feed.
"""

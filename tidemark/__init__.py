"""tidemark: migrate and reconcile registry extracts with Spark.

Extracts are staged as all-text tables, mapped onto typed target tables with
declarative column rules, loaded all or nothing, and validated with keyed
diffs, control totals and cross-table invariants. Every step is a DataFrame
plan; nothing passes through the Spark driver row by row.
"""

__version__ = "0.1.0"

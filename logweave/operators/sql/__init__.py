"""Reference SQL (DuckDB dialect) for the line-parsing jobs; see ``logweave.plans.sql``."""

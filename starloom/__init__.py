"""starloom: a dimensional-warehouse toolkit on Apache Spark.

Raw marketplace extracts are landed as all-text staging tables, cleaned into
typed reconciled tables, modelled as a star schema with deterministic surrogate
keys and versioned dimensions, and audited for completeness, validity,
uniqueness and consistency. Every step is a DataFrame transformation that
Catalyst plans; only the I/O and pipeline modules trigger actions.
"""

__version__ = "0.1.0"

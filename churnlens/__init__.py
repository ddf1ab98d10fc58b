"""churnlens: Spark-native churn analytics for family funeral-plan contracts.

The package cleans a contract export and a covered-member workbook, unnests the
invoice and collection-attempt histories stored as JSON text, derives household
features, folds rare categories, and trains, evaluates and applies a boosted-tree
classifier that lists the active contracts most likely to cancel.

Layout:

* ``functions``  -- ``Column -> Column`` helpers (parsing, text cleaning, JSON).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks (de-duplication,
  imputation, rare-category folding, pivots, sampling, scaling, metrics, graphs).
* ``sources``    -- typed readers and writers of the raw tables and reports.
* ``plans``      -- the named jobs, each a function of ``(spark, source_dir)``.
* ``streaming``  -- Structured Streaming versions of the ingest and scoring jobs.
"""

__all__ = ["config", "schemas", "session"]

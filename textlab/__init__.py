"""textlab: PySpark jobs for analysing and classifying petition texts with vote counts.

The package is organised by role:

* ``sources``    – readers for the petition tables and the raw CSV export files.
* ``functions``  – column expressions (tokenisers, normalisers, UTC dates, rounding).
* ``operators``  – DataFrame-to-DataFrame steps (deduplication, labelling, splits,
  features, models, vote validation, near-duplicate search, ...).
* ``plans``      – end-to-end jobs, one function ``job(spark, data_dir)`` per report.
* ``streaming``  – Structured Streaming jobs over arriving vote logs and export files.
"""

__version__ = "0.1.0"

"""Volatility-risk scoring of traded assets on Spark.

The package turns three raw inputs -- a per-asset snapshot, a price history
and a positional risk-metrics sheet -- into volatility labels, per-asset
history profiles, a labelled model table and random-forest risk scores.

Layout:

* ``functions``  -- column expressions (guarded division, change ratios, bands)
* ``sources``    -- declared schemas, readers with cleaning rules, sinks
* ``operators``  -- reusable DataFrame operators (latest version per key,
  skew-safe rolling deviation, category dictionaries, exact hash split)
* ``plans``      -- the named jobs, each ``job(spark, data_dir, ...)``
* ``streaming``  -- Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"

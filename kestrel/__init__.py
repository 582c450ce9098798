"""kestrel: Spark jobs that load, validate, clean and report on shop and rental-listing data.

The package is organised by what a piece of code is:

* ``functions``  -- Column -> Column expressions (money and date parsing, exact rounding).
* ``operators``  -- DataFrame -> DataFrame building blocks (dedup, key checks, profiles).
* ``sources``    -- readers and writers (CSV, versioned Parquet tables, layouts, views).
* ``plans``      -- the reports and the cleaning pipeline, as lazy DataFrame plans.
* ``streaming``  -- the same work fed by Structured Streaming sources.
* ``jobs``       -- one function per runnable job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

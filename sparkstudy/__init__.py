"""sparkstudy: DataFrame-in, DataFrame-out operators for profiling, testing,
classifying and cleaning large tables on Spark.

Layout:

* ``sources``    -- reading the raw tables, lead file sets with drifting
                    headers, intake validation with quarantine, partitioned
                    export.
* ``functions``  -- column-level helpers: phone number cleaning, the inverse
                    normal CDF as a Column, and p-values of the t, F, normal
                    and studentized range distributions.
* ``operators``  -- distributed building blocks: profiles, exact ranks and
                    quantiles, hypothesis tests, correlation, distribution
                    tables and linear discriminant classification.
* ``plans``      -- the named jobs over the staff, review-score and lead
                    tables, each a function of ``(spark, tables_dir)``.
* ``streaming``  -- incremental lead ingest with Structured Streaming.
"""

__version__ = "0.1.0"

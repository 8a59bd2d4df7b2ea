"""tillcast: demand forecasting and customer-value analytics as Spark DataFrame jobs.

The package is organised the way the work flows:

* ``sources``    declared schemas, table readers and writers, upserts, model artifacts
* ``functions``  column expressions (strict parsing, uplift segments, error terms, calendar)
* ``operators``  reusable DataFrame operators (daily series, features, folds, ordinals,
                 seeded sampling, evaluation, profiling)
* ``plans``      the jobs: sales forecasting, monitoring, churn, lifetime value, uplift,
                 targeting and the reports built on them
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.1"

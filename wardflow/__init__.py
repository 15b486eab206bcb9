"""wardflow: thirty-day readmission analytics on longitudinal hospital records, built on Spark.

Layout:

- ``sources``    read the hospital tables by column name with declared schemas, stage them
- ``functions``  column expressions (elapsed time, code normalisation, hashing)
- ``operators``  DataFrame -> DataFrame building blocks (labels, history, comorbidity,
                 features, metrics, models)
- ``plans``      jobs of the form ``job(spark, root)`` that read the tables and compose operators
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

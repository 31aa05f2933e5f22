"""Batch jobs: each module holds DataFrame transforms, a ``*_job(spark, folder)``
runner per job, and, where a job's result can be stated in SQL, that statement
as a ``*_SQL`` constant (DuckDB dialect) used to check the job."""

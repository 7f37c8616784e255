"""Batch jobs, grouped by domain.

A module usually has two layers: DataFrame transformations that contain the logic, and a job
that takes ``(spark, data_dir)``, reads the tables and returns the result. Jobs that also write
output take an ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. A
``.sql`` file next to a module is the reference query used to test the job of the same name.
"""

"""Batch jobs, organized into one package per domain.

Every job is a function ``job(spark, data_dir, ...)`` that returns a DataFrame. Jobs that write
tables also take ``output_dir``; all other options are keyword-only and have defaults.
"""

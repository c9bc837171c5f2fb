"""The hockey jobs, composed from the operators.

Each module holds library functions over DataFrames plus, for the jobs a
data team schedules, an entry point taking ``(spark, folder)`` that reads
the landing zone's Parquet tables from ``folder`` and returns the result.
"""

"""The lender's batch jobs.

Every job is called as ``job(spark, data_dir, warehouse=None, **options)`` and returns its result
as a DataFrame. ``data_dir`` contains the input tables. Jobs that persist data write to
``warehouse``, or to a new scratch warehouse if none is given.
"""

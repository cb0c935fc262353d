"""Jobs: each reads the stored tables under a data folder and returns a DataFrame.

Every public ``*_job`` function takes ``(spark, data_dir)`` plus keyword
parameters with the documented defaults.
"""

"""The shop's jobs, grouped by domain.

Each job has an entry point, named for what it does, that takes its sources, outputs and `Run`. A companion
function taking `(spark, data_dir)` runs the job once over stored tables and returns the result.
Each package's `expected` module defines the expected results in plain SQL.
"""

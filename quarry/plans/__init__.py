"""End-to-end jobs over a folder of raw Parquet tables.

Every public function here takes ``(spark, data_dir)`` and returns a
DataFrame, so a job can be run, inspected with ``explain`` or collected. Jobs
that write outputs put them in a fresh folder under the session's checkpoint
folder (see :mod:`quarry.session`) and return what was written. The ``*_SQL``
constants state the same results in plain SQL over the raw tables; the test
suite runs them on DuckDB as an independent check.
"""

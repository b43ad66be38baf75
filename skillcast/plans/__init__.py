"""Jobs: each reads the stored tables under a folder and returns its result.

Every job takes ``(spark, tables_dir)``.  Jobs that store results write under
the session's shared checkpoint folder (see :mod:`skillcast.session`).
"""

"""Runnable jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the source
tables as ``<name>.parquet``, and returns the job's result as a DataFrame.

Jobs that write tables put them in a fresh folder under the session's checkpoint
directory (see ``kestrel.session``) and return what they wrote, read back.
"""

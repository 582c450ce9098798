"""Structured Streaming versions of the shop and listings jobs.

Sources are folders of Parquet files read in arrival order. Every query keeps its
progress (offsets and operator state) in a checkpoint folder, so a restart resumes where
the last committed batch ended, without losing or repeating rows.
"""

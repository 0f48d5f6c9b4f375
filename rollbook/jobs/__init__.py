"""Batch jobs that update tables.

Each job reads the warehouse in ``data_dir`` and commits to the one in ``output_dir``, which may be
the same directory. Omitting ``output_dir`` performs a dry run that writes to scratch space.
"""

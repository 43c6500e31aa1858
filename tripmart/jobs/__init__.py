"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Jobs
that publish models write them under the warehouse root (see
``tripmart.session.warehouse_root``) in the layer the model belongs to.
"""

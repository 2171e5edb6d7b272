"""Entry points that run each report and job from ``(spark, data_dir)`` with default settings.

``data_dir`` is a :class:`reelrank.sources.dataset.Dataset` folder and is treated as read-only. Jobs
write their output to a new folder inside ``spark.checkpoint.dir``. To choose the output paths, call
the job directly from ``reelrank.plans`` or ``reelrank.streaming``.

Each module has a ``<module>_sql`` counterpart with DuckDB reference queries that give the exact
results expected by the tests.
"""

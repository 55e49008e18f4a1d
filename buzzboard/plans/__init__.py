"""End-to-end jobs. Each is a function of ``(spark, data_dir, ...)`` returning a DataFrame.

``data_dir`` is a folder holding the input tables as Parquet: ``feed_records.parquet``,
``feed_lines.parquet`` and ``board_files.parquet``. Jobs that leave files behind take
an output folder, or a fresh one under the session's ``spark.checkpoint.dir``.
"""

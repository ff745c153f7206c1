"""Batch jobs and queries.

Each takes a SparkSession and ``data_dir``, the directory of input tables, and returns a DataFrame.
Jobs that write also take ``output_dir``. Rerunning a job on the same directory resumes or repeats
its work without creating duplicates. If ``output_dir`` is omitted, a new directory is created
under ``spark.checkpoint.dir``.
"""

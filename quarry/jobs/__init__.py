"""Ready-to-run jobs.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns its result as a DataFrame.  Jobs that write side outputs
(models, rejects, messages, stream checkpoints) put them in a fresh folder
under the session's ``spark.checkpoint.dir``.  Where a job's answer can be
stated in SQL, the SQL sits beside the job as a ``*_SQL`` constant; the tests
run it in DuckDB over the same tables and compare.
"""

"""quarry: Spark-native jobs for ticket, flower, image and message-stream data.

The package turns stored objects, warehouse tables and message topics into
counts, parsed records, features, trained models and scored streams.  Every
job is a plain DataFrame transformation or a Spark ML pipeline, so Catalyst
plans it and the cluster runs it; Python runs inside tasks only where the
built-in functions cannot express the work (image resizing, batched model
scoring).

Layout:
    sources/    readers and writers: tables, stored objects, topics, sinks
    functions/  column expressions: byte and text handling, number parsing, image arrays
    operators/  DataFrame -> DataFrame jobs over objects, records, tickets, topics, images
    plans/      Spark ML feature stages, training, tuning, metrics and batched inference
    streaming/  Structured Streaming jobs with checkpoints and idempotent sinks
    jobs/       ready-to-run jobs taking (spark, tables_dir), with DuckDB check SQL
"""

__version__ = "0.1.0"

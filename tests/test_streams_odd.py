"""The stream jobs, run end to end on the odd tables (NULLs, repeated rows and keys), equal their SQL."""

import pytest

from quarry.jobs import records, streams
from tests.oracle import assert_matches_sql

CASES = [
    ("ingest", streams.topic_ingest_stream, streams.TOPIC_INGEST_STREAM_SQL),
    ("drain", streams.stream_drain_counts, streams.STREAM_DRAIN_COUNTS_SQL),
    ("tumbling", streams.stream_tumbling_counts, streams.STREAM_TUMBLING_COUNTS_SQL),
    ("sliding", streams.stream_sliding_counts, streams.STREAM_SLIDING_COUNTS_SQL),
    ("sessions", streams.stream_session_counts, streams.STREAM_SESSION_COUNTS_SQL),
    ("micro_batch", streams.micro_batch_flower_parse, records.FLOWER_RECORD_PARSE_SQL),
    ("upload_counts", streams.upload_line_count_stream, streams.UPLOAD_LINE_COUNT_STREAM_SQL),
    ("upload_notices", streams.upload_notification_stream, streams.UPLOAD_NOTIFICATION_STREAM_SQL),
    ("notified", streams.notified_line_count_stream, streams.NOTIFIED_LINE_COUNT_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_jobs_on_odd_tables(spark, odd, name, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)

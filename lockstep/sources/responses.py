"""Raw API responses, stored as JSON Lines with one line per successful or failed attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RESPONSE_SCHEMA = (
    "page_id bigint, scan_id bigint, object_type string, endpoint string, request_after string,"
    " http_status int, fetched_at timestamp_ntz, body string"
)


def land_responses(responses: DataFrame, path: str) -> None:
    """Write responses to a new folder, preserving each body as raw text."""
    writer = responses.write.option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.json(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed responses. A malformed line fails the job; a malformed body does not."""
    return spark.read.schema(RESPONSE_SCHEMA).json(path, mode="FAILFAST")

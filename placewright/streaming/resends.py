"""Request deduplication between the selector and the workers: each key is forwarded once per clock hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.functions.times import timestamp_literal, hour_start
from placewright.operators.messages import get_valid_requests
from placewright.operators.skew import narrow_to
from placewright.schemas import ID, KEY, MESSAGE_SCHEMA, TEXT, TIME, build_schema
from placewright.scratch import materialize
from placewright.sources.workspace import Workspace
from placewright.streaming.runner import Stage, run_stage

_FORWARDED_SCHEMA = build_schema(
    location_hash=TEXT, hour_start=TIME, message_id=ID, location=TEXT
)


def deduplicate_per_hour(requests: DataFrame) -> DataFrame:
    """Return the first decoded request, by `message_id`, for each key and `hour_start`."""
    first_request = F.min_by(
        F.struct(*MESSAGE_SCHEMA.names, "location"), "message_id"
    ).alias("request")
    grouped = requests.groupBy(KEY, hour_start(F.col("sent_at")).alias("hour_start"))
    return grouped.agg(first_request).select(KEY, "hour_start", "request.*")


def run_resend_filter(workspace: Workspace) -> DataFrame:
    """Publish deduplicated requests to the `forwarded_requests` topic, and return the log of all forwarded requests.

    Requests are deduplicated against that log. Unlike streaming state it needs no watermark, so requests can arrive
    arbitrarily late, and each batch reads only the range of hours it covers.
    """
    topic = workspace.sink("forwarded_requests")
    forwarded_log = workspace.log("forwarded_requests")

    def process_batch(batch_df: DataFrame, batch_name: str) -> dict[str, int]:
        deduped_df = materialize(deduplicate_per_hour(get_valid_requests(batch_df)))
        row_count, earliest, latest = deduped_df.selectExpr(
            "count(*)", "min(hour_start)", "max(hour_start)"
        ).first()
        if not row_count:
            return {"forwarded": 0}
        existing_df = forwarded_log.read(_FORWARDED_SCHEMA).filter(
            F.col("hour_start").between(
                timestamp_literal(earliest), timestamp_literal(latest)
            )
        )
        new_requests = materialize(
            deduped_df.join(
                narrow_to(existing_df, deduped_df, KEY, row_count),
                [KEY, "hour_start"],
                "left_anti",
            )
        )
        forwarded_count = topic.forward(new_requests, batch_name)
        forwarded_log.append(new_requests.select(*_FORWARDED_SCHEMA.names), batch_name)
        return {"forwarded": forwarded_count}

    run_stage(
        workspace,
        Stage("resend_filter", workspace.stream("request_messages"), process_batch),
    )
    return forwarded_log.read(_FORWARDED_SCHEMA)

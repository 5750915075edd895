"""Streaming ingestion that enriches addresses as they are scraped, without waiting for the selector."""

from collections import Counter

from pyspark.sql import DataFrame

from placewright.operators.lookup import Geocoder
from placewright.operators.skew import narrow_to
from placewright.operators.updates import distinct_addresses, enrich, new_locations
from placewright.schemas import KEY
from placewright.scratch import materialize, materialize_with_count
from placewright.sources.workspace import Workspace
from placewright.streaming.runner import Stage, run_stage


def run_intake(workspace: Workspace, geocoder: Geocoder) -> Counter:
    """Geocode and insert scraped addresses missing from the table. Return counts of `addresses` seen and rows `inserted`.

    Addresses are deduplicated against the table itself, so the stream is stateless and never drops late records.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> dict[str, int]:
        table = workspace.location_table
        now = workspace.settings.now()
        addresses, address_count = materialize_with_count(distinct_addresses(batch_df))
        existing_df = narrow_to(table.read(), addresses, KEY, address_count)
        new_df, new_count = materialize_with_count(
            new_locations(addresses, existing_df, now)
        )
        if not new_count:
            return {"addresses": address_count, "inserted": 0}
        enriched_df = materialize(
            enrich(new_df, geocoder.for_unit(batch_name), now, new_count)
        )

        def get_rows_to_insert(locations: DataFrame) -> DataFrame:
            return enriched_df.join(
                narrow_to(locations, enriched_df, KEY, new_count).select(KEY),
                KEY,
                "left_anti",
            )

        return {
            "addresses": address_count,
            "inserted": table.update(get_rows_to_insert),
        }

    return run_stage(
        workspace,
        Stage(
            "intake",
            workspace.stream("scraped_addresses").select("address"),
            process_batch,
        ),
    )

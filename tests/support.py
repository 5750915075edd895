"""Test data builders and SQL comparison helpers. All addresses, keys and responses are synthetic."""

import json
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from placewright.plans.check_sql import load_check_sql
from placewright.schemas import COMPLETE, INPUT_SCHEMAS, KEY, RESULT_FIELDS
from placewright.settings import DETERMINISTIC_SETTINGS

NOW = DETERMINISTIC_SETTINGS.run_time


def ago(**duration):
    return NOW - timedelta(**duration)


def add_rows(data_dir, **tables):
    """Append rows, given as dicts, to each named table as a new Parquet file, and return the data directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name])),
            table_dir / "_unfinished",
        )
        (table_dir / "_unfinished").rename(part_file)
    return str(data_dir)


def location(key, **columns):
    """Build an enabled location row that has never been enriched."""
    return {
        KEY: key,
        "location": address_of(key),
        "enrichment_enabled": True,
        "load_dttm": ago(days=400),
    } | columns


def answered(key, days_ago=1, **columns):
    """Build a location row with a stored geocoding result."""
    enrichment_fields = {
        "enrichment_status": COMPLETE,
        "last_update_dttm": ago(days=days_ago),
        "result_count": 1,
    }
    return (
        location(key, place_id=f"old {key}", long_route="Old Road", **enrichment_fields)
        | columns
    )


def address_of(key):
    return f"1 {key} Street"


def make_address_component(name, *types):
    return {"long_name": name, "short_name": name[:2], "types": list(types)}


def make_candidate(place_id, lat=1.5, lng=2.5, **fields):
    """Build a single candidate for a geocoder response."""
    return {
        "address_components": [
            make_address_component("1", "street_number"),
            make_address_component("Nowhere", "country", "political"),
        ],
        "formatted_address": f"{place_id}, Nowhere",
        "geometry": {"location": {"lat": lat, "lng": lng}, "location_type": "ROOFTOP"},
        "place_id": place_id,
        "types": ["street_address"],
    } | fields


def make_recorded_response(key):
    """Build a geocoder_answers row that resolves the key's address to the place ID `new <key>`."""
    return {
        "address": address_of(key),
        "response": json.dumps([make_candidate(f"new {key}")]),
    }


def make_message(message_id, payload, sent_at=NOW, partition_id=0):
    return {
        "message_id": message_id,
        "partition_id": partition_id,
        "sent_at": sent_at,
        "payload": payload,
    }


def make_request(message_id, key, sent_at=NOW, partition_id=0):
    return make_message(
        message_id, json.dumps([key, address_of(key)]), sent_at, partition_id
    )


def make_result(message_id, key, sent_at=NOW, **fields):
    body = (
        dict.fromkeys(RESULT_FIELDS)
        | {KEY: key, "enrichment_api_response": "[]", "result_count": 1}
        | fields
    )
    return make_message(message_id, json.dumps(body), sent_at)


def collect_by_key(df, value_columns, key=KEY):
    """Collect a DataFrame into a dict mapping a unique key to one column's value, or to a tuple of several."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    if isinstance(value_columns, str):
        return {row[key]: row[value_columns] for row in rows}
    return {row[key]: tuple(row[name] for name in value_columns) for row in rows}


def explain_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def great_circle_distance_m(a, b):
    """Return the great-circle distance in meters between two (latitude, longitude) pairs, using chord length."""
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(unit_vector(*a), unit_vector(*b)) / 2))
    )


def unit_vector(latitude, longitude):
    lat = math.radians(latitude)
    lng = math.radians(longitude)
    return math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)


def trigram_set(text):
    return {text[start : start + 3] for start in range(len(text) - 2)}


def jaccard(a, b):
    return len(a & b) / len(a | b)


@contextmanager
def stopped_after(owner, method):
    """Inject a crash right after the first call to the method completes, and assert that the block raises it."""
    original = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(owner, method, call_then_raise)
        yield


@contextmanager
def interrupted_before(owner, method, interruption):
    """Simulate a concurrent job by calling `interruption` just before the block's first call to the method."""
    original = getattr(owner, method)
    with pytest.MonkeyPatch.context() as patch:

        def interrupt_then_call(*args):
            patch.undo()
            interruption()
            return original(*args)

        patch.setattr(owner, method, interrupt_then_call)
        yield


def query(data_dir, sql):
    """Run DuckDB SQL against the tables in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.execute(sql)


def assert_matches_sql(spark, job, data_dir, *settings):
    """Assert that the job's columns and rows match its reference SQL, and return the row count."""
    actual_df = job(spark, data_dir, *settings)
    expected = query(data_dir, load_check_sql(job))
    assert actual_df.columns == [column[0] for column in expected.description]
    actual_rows = _to_row_multiset(actual_df.collect())
    expected_rows = _to_row_multiset(expected.fetchall())
    assert (list(actual_rows - expected_rows), list(expected_rows - actual_rows)) == (
        [],
        [],
    )
    return expected_rows.total()


def _to_row_multiset(rows):
    return Counter(
        tuple(round(value, 7) if isinstance(value, float) else value for value in row)
        for row in rows
    )

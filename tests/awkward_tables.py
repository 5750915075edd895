"""A small, skewed dataset of edge cases, in which one hot key accounts for about a third of each table.

All data is synthetic, and the malformed JSON and CSV are intentional.
"""

import hashlib
import json
import random
from datetime import timedelta
from decimal import Decimal

from placewright.schemas import COMPLETE, IN_PROCESS, KEY
from placewright.sources.csv_files import CSV_SCHEMA, HEADER
from tests.support import (
    NOW,
    add_rows,
    ago,
    make_candidate,
    make_address_component,
    make_message,
    make_result,
)

HOT_KEY_ADDRESS = "38 Busy Drive, Hubton"
ADDRESSES = [
    HOT_KEY_ADDRESS,
    "38 BUSY DRIVE;  hubton",
    f"c/o Someone,  Floor 2,{HOT_KEY_ADDRESS}",
    "",
    "   ",
    "\t",
    "N/A",
    ",,",
    'The "Old" Mill\\, Line\nBreak',
    "12 Rue Éloïse, Ville",
    "Улица 5, Город",
    "クダヤ 大路 84 \U0001f3e0",
    "Long Lane, " * 400 + "1 Elm Street, Town 1",
    *[f"{number} Elm Street, Town {number % 3}" for number in range(40)],
]
NON_LIST_RESPONSES = [
    None,
    "",
    "null",
    "{}",
    "<html>busy</html>",
    '[{"place_id": "cut',
    "[] trailing",
    "[],[]",
    "['single']",
]
EDGE_CASE_RESPONSES = [
    [],
    [{}],
    [None, make_candidate("second")],
    [7, "text"],
    [
        make_candidate("half", 1.0000005, -1.0000005),
        make_candidate("far", -1.0, 179.5, partial_match=True),
    ],
    [make_candidate("absurd", 123456.5), make_candidate("sane")],
    [
        make_candidate(
            "flagged", partial_match=True, formatted_address='says "types": ["fake"]'
        )
    ],
    [make_candidate("deep", extras=[{"inner": {"types": ["café", "ward", "Route"]}}])],
    [
        make_candidate(
            "misshapen",
            geometry=5,
            address_components=[3, make_address_component("After", "route")],
        )
    ],
    [
        make_candidate(
            "components",
            address_components=[
                make_address_component("First", "locality"),
                make_address_component("Untyped"),
                {"long_name": "Bare"},
                make_address_component("Last", "locality", "political"),
                make_address_component("Second place", "political", "route"),
                make_address_component("Shouted", "COUNTRY"),
                {"short_name": "only", "types": ["premise"]},
                make_address_component("Posttown", "postal_town"),
            ],
        )
    ],
]
RESPONSES = NON_LIST_RESPONSES + [
    json.dumps(response, indent=indent)
    for response in EDGE_CASE_RESPONSES
    for indent in (None, 2)
]
# A typical location, both sides of the antimeridian, the equator and a pole.
COORDINATES = [
    (48.1, 11.5),
    (-17.0, 179.9997),
    (-17.0, -179.9997),
    (0.0, 0.0),
    (89.9997, 30.0),
]
AGES = [timedelta(days=days) for days in (-1, 0, 1, 29, 30, 31, 360, 361)] + [
    timedelta(days=30, microseconds=1)
]


def write_edge_case_tables(data_dir):
    """Write each input table as two files, and return the data directory."""
    rng = random.Random(7)
    locations = _make_locations(rng)
    keys = [row[KEY] for row in locations]

    def sample_key():
        return (
            keys[0]
            if rng.random() < 1 / 3
            else rng.choice([*keys, "unknown", keys[0].lower()])
        )

    tables = {
        "ref_location": locations,
        "geocoder_answers": _make_responses(),
        "request_messages": _make_requests(rng, sample_key),
        "result_messages": _make_results(rng, sample_key),
        "location_csv": _make_csv_records(rng, sample_key),
        "location_changes": _make_changes(rng, sample_key),
        "scraped_addresses": _make_scraped_records(rng),
        "status_resets": [
            {"reset_id": 1, "reset_at": ago(minutes=70)},
            {"reset_id": 2, "reset_at": ago(minutes=10)},
        ],
        "worker_offsets": [
            {"partition_id": i, "next_message_id": 150, "committed_at": NOW}
            for i in (0, 1)
        ],
    }
    add_rows(data_dir, **{name: rows[1::2] for name, rows in tables.items()})
    return add_rows(data_dir, **{name: rows[0::2] for name, rows in tables.items()})


def _random_address(rng):
    return HOT_KEY_ADDRESS if rng.random() < 1 / 3 else rng.choice([None, *ADDRESSES])


def _random_timestamp(rng):
    """Sample from timestamps that tie, or differ by exactly or just over 5 seconds, 1 minute or 10 minutes."""
    return ago(
        minutes=rng.choice([0, 1, 2, 10, 20, 60, 70, 1440]),
        seconds=rng.choice([0, 0, 5]),
        microseconds=rng.choice([0, 0, 1]),
    )


def _make_locations(rng):
    address_by_key = {
        hashlib.md5(address.encode()).hexdigest().upper(): address
        for address in ADDRESSES[:-6]
    }
    address_by_key[hashlib.md5(b"N/A").hexdigest()] = "N/A"
    address_by_key[hashlib.sha256(HOT_KEY_ADDRESS.encode()).hexdigest()] = (
        HOT_KEY_ADDRESS
    )
    address_by_key |= {f"key-é{i}": _random_address(rng) for i in range(150)}
    return [
        _make_location(rng, key, address) for key, address in address_by_key.items()
    ]


def _make_location(rng, key, address):
    choice = rng.choice
    lat, lng = (
        Decimal(f"{degrees + rng.randint(-6, 6) / 10_000:.6f}")
        for degrees in choice(COORDINATES)
    )
    long_route, short_route = choice(
        [
            ("Elm Street", "Elm St"),
            ("Oak  Street", "Oak Str."),
            ("A B", "AB"),
            (None, "X"),
        ]
    )
    return {
        KEY: key,
        "location": address,
        "enrichment_enabled": choice([True, True, True, False, None]),
        "enrichment_status": choice(
            [None, "", " ", "complete", IN_PROCESS, COMPLETE, COMPLETE, COMPLETE]
        ),
        "formatted_address": choice([None, "", address, "Somewhere Else Entirely"]),
        "latitude": choice([lat] * 12 + [None, Decimal(999)]),
        "longitude": lng,
        "load_dttm": choice(
            [None, ago(days=400), ago(days=400), ago(days=2, microseconds=500_000)]
        ),
        "last_update_dttm": choice([None, *[NOW - age for age in AGES]]),
        "place_id": choice(
            [
                None,
                "",
                "hub",
                "hub",
                f"place {rng.randrange(25)}",
                f"place {rng.randrange(25)}",
            ]
        ),
        "partial_match": choice([None, False, True]),
        "result_count": choice([None, -1, 0, 0, 1, 1, 2]),
        "result_type": choice(
            [
                None,
                "{}",
                "[]",
                '{"types": "x"}',
                '{"types": ["SHOP", "shop", 1, null, " Inn"]}',
                "{",
            ]
        ),
        "long_street_number": choice([None, "", "1"]),
        "long_route": long_route,
        "short_route": short_route,
        "long_locality": choice([None, "", "Hubton", "Hubton", "Hubton", "hubton"]),
        "long_postal_code": choice([None, "", "007", "7"]),
        "long_postal_town": choice([None, None, ""]),
        "short_country": choice([None, "", "XA", "XA", "XA", "XA", "x/a"]),
        "short_admin_area_level_1": choice([None, None, "S1"]),
        "location_type": choice(
            [
                None,
                '{"types": "ROOFTOP"}',
                '{"types": ["ROOFTOP"]}',
                '{"types": 1}',
                '"ROOFTOP"',
            ]
        ),
        "enrichment_api_response": choice(RESPONSES),
    }


def _make_responses():
    responses = [json.dumps([make_candidate("hub")]), *RESPONSES, *reversed(RESPONSES)]
    return [
        {
            "address": address,
            "response": response,
            "error_code": "TIMEOUT" if response is None else None,
        }
        for address, response in zip(ADDRESSES[:-2], responses, strict=False)
    ]


def _make_requests(rng, sample_key):
    edge_cases = [
        *NON_LIST_RESPONSES,
        "[]",
        '["k"]',
        '[null, "a"]',
        '[1, "a"]',
        '["k", {}]',
        '["k", 1]',
        ' ["k" ,null, 3] ',
        '"k"',
    ]
    payloads = edge_cases + [
        json.dumps([sample_key(), _random_address(rng)]) for _ in range(200)
    ]
    rng.shuffle(payloads)
    burst_requests = [
        make_message(1000 + i, json.dumps([sample_key(), None]), ago(minutes=20))
        for i in range(125)
    ]
    return burst_requests + [
        make_message(3 * i, payload, _random_timestamp(rng), i % 3)
        for i, payload in enumerate(payloads)
    ]


def _make_results(rng, sample_key):
    variants = [
        {
            "place_id": "hub",
            "formatted_address": "Hub",
            "latitude": 1.0000005,
            "longitude": "-2.0000005",
        },
        {
            "place_id": "hub",
            "result_type": '{"types": ["x"]}',
            "location_type": "{broken",
            "partial_match": True,
        },
        {"result_count": 0, "result_type": []},
        {
            "result_count": "0",
            "latitude": 1e9,
            "partial_match": "maybe",
            "enrichment_api_response": "[",
        },
        {
            "latitude": "north",
            "longitude": 180,
            "enrichment_api_response": None,
            "extra": {"a": [1]},
        },
    ]
    edge_cases = [
        *NON_LIST_RESPONSES,
        "[{}]",
        '{"location_hash": 5}',
        '{"location_hash": null}',
        json.dumps({KEY: sample_key()}),
    ]
    valid_results = [
        make_result(2 * i, sample_key(), _random_timestamp(rng), **rng.choice(variants))
        for i in range(150)
    ]
    outage_results = [
        make_result(500 + i, sample_key(), ago(days=3), result_count=int(i == 0))
        for i in range(5)
    ]
    return (
        valid_results
        + outage_results
        + [
            make_message(600 + i, payload, _random_timestamp(rng))
            for i, payload in enumerate(edge_cases)
        ]
    )


def _make_csv_records(rng, sample_key):
    variants = [
        {},
        {
            "location": '"a, ""b"" \\ c\nd"',
            "enrichment_status": '""',
            "enrichment_enabled": "TRUE",
        },
        {
            "latitude": '"1.5"',
            "load_dttm": '"2024-02-29 01:02:03.5"',
            "result_count": "2",
            "location_type": '"{}"',
        },
        {"location": " unquoted ", "enrichment_api_response": '"[]"'},
        {KEY: ""},
        {"partial_match": "yes"},
        {"latitude": '""'},
        {"longitude": "123456"},
        {"last_update_dttm": '"2025-02-30 00:00:00"'},
        {"load_dttm": '"2025-02-01"'},
        {"result_count": "many"},
        {"result_type": '"{""types"":"'},
        {"location": "one,too many"},
    ]
    rows = [{KEY: f'"{sample_key()}"'} | rng.choice(variants) for _ in range(90)]
    records = [
        HEADER,
        "",
        '"short"',
        *[",".join(row.get(name, "") for name in CSV_SCHEMA.names) for row in rows],
    ]
    return [
        {"line_id": i, "file_name": "old.csv", "csv_record": text}
        for i, text in enumerate(records)
    ]


def _make_changes(rng, sample_key):
    changes = [
        {
            "change_id": i,
            KEY: rng.choice(
                [sample_key(), sample_key(), sample_key(), None, f"new {i % 5}"]
            ),
            "location": _random_address(rng),
            "enrichment_enabled": rng.choice([True, True, False, None]),
            "changed_at": _random_timestamp(rng),
        }
        for i in range(150)
    ]
    return changes + changes[:10]


def _make_scraped_records(rng):
    records = [
        {
            "record_id": i,
            "source_name": rng.choice(["a", "a", "b"]),
            "entity_id": rng.choice(
                [None, 0, 0, *[rng.randrange(120) for _ in range(4)]]
            ),
            "address": _random_address(rng),
            "scraped_at": _random_timestamp(rng)
            - timedelta(days=rng.choice([0, 28, 60])),
        }
        for i in range(300)
    ]
    return records + records[:1] * 150

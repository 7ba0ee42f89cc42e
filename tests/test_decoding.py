"""Fuzz tests that compare request decoding with Python's JSON parser on randomly mutated synthetic bodies."""

import copy
import json
import random
from itertools import product

from spate.operators.columns import create_local_df
from spate.operators.requests import decode_requests
from spate.operators.shapes import parse_zones
from spate.sources import schemas
from tests.support import rules
from tests.support.compare import assert_rows_equal, collect_rows

RING = [[-95.5, 41], [-95, 41.25], [-95.125, 42, 300], [-95.5, 41]]
REQUEST_BODY = {
    "lat": 41.5,
    "lng": -95,
    "minElevation": 2.93e2,
    "maxElevation": 314,
    "floodLevel": 1e-7,
    "floodLevels": [1, 0.5],
}
PATHS = ["/elevation", "/flood-percentages", "/flood-tiles/1/0/1", "/flood-value/0/0/0"]
EDGE_CASE_VALUES = [
    None,
    True,
    "",
    "1",
    "NaN",
    "[1]",
    0,
    -1.5,
    85,
    180.5,
    10**25,
    0.1 + 0.2,
    [],
    [1],
    [1, 2],
    [[1, 2]],
    RING,
    {},
]


EDGE_CASE_NUMBERS = [
    *"1e999 -1E+999 1e-999 -0 -0.0 41.0e0 4.1E1 1e22 1e38 0.00000000000000000000000000000000000041".split(),
    *["9" * digits for digits in (18, 19, 38, 39, 400)],
    f"41.{'3' * 40}",
]
INVALID_NUMBERS = [
    '"Infinity"',
    '"-Infinity"',
    '"41"',
    "Infinity",
    "NaN",
    "null",
    "{}",
    '{"a":1,"a":2}',
    "041",
    "+41",
]


def iter_containers(value):
    if isinstance(value, dict | list) and value:
        yield value
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_containers(child)


def make_mutated_body(rng: random.Random) -> str:
    geometry_type, coordinates = rng.choice(
        [("Polygon", [RING, RING[:3]]), ("MultiPolygon", [[RING], [RING[:3]]])]
    )
    body = json.loads(
        json.dumps(
            REQUEST_BODY
            | {
                "multiPolygon": {"type": geometry_type, "coordinates": coordinates},
                "note": "é\n",
            }
        )
    )
    for _ in range(rng.randrange(3)):
        parent = rng.choice(list(iter_containers(body)))
        key = rng.choice(
            list(parent) if isinstance(parent, dict) else range(len(parent))
        )
        parent[key] = rng.choice([[parent[key]], *copy.deepcopy(EDGE_CASE_VALUES)])
        if rng.random() < 0.2:
            del parent[key]
    text = json.dumps(
        body, indent=rng.choice([None, 1, "\t"]), ensure_ascii=rng.random() < 0.5
    )
    if rng.random() < 0.4:
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", *"[]{},:\"0-+.e /\\'"])
            + text[offset + rng.randrange(2) :]
        )
    return text


def serialize_fuzzed_json(value, rng: random.Random, mutation_rate: float) -> str:
    """Serialize a value as JSON, randomly injecting duplicate keys, extreme numbers and leading or trailing values."""

    def serialize(value) -> str:
        if isinstance(value, dict):
            members = list(value.items())
            while rng.random() < 10 * mutation_rate:
                key = rng.choice([*value, "extra"])
                extra_member = key, rng.choice(
                    [value.get(key), {"type": 1}, *EDGE_CASE_VALUES]
                )
                members.insert(rng.randint(0, len(members)), extra_member)
            return (
                "{"
                + ",".join(f'"{key}":{serialize(child)}' for key, child in members)
                + "}"
            )
        if isinstance(value, list):
            extra_items = [rng.choice(EDGE_CASE_NUMBERS * 3 + INVALID_NUMBERS)] * (
                len(value) == 2 and rng.random() < 5 * mutation_rate
            )
            return "[" + ",".join([*map(serialize, value), *extra_items]) + "]"
        return (
            rng.choice(EDGE_CASE_NUMBERS + INVALID_NUMBERS)
            if rng.random() < mutation_rate
            else json.dumps(value)
        )

    text = serialize(value)
    extra_text = rng.choice(["7", '"x"', "[]", serialize(value)])
    split_text = text.replace(',"', '},{"', 1)
    return rng.choice(
        [text] * 20
        + [
            f"{text},{extra_text}",
            f"{extra_text},{text}",
            f"{text}{extra_text}",
            f"[{text}]",
            split_text,
        ]
    )


def test_bodies_with_duplicate_keys_extra_values_and_extreme_numbers(spark):
    rng = random.Random(2)
    body = REQUEST_BODY | {"multiPolygon": {"type": "Polygon", "coordinates": [RING]}}
    bodies = [
        serialize_fuzzed_json(body, rng, rng.choice([0.01, 0.05]))
        for _ in range(10_000)
    ]
    assert_decoded(
        spark, [(n, None, rng.choice(PATHS), text) for n, text in enumerate(bodies)]
    )


def test_zones_with_duplicate_keys_extra_values_and_extreme_numbers(spark):
    rng = random.Random(3)
    geometry = {
        "type": "MultiPolygon",
        "p": {"a": 1},
        "coordinates": [[RING, RING[:3]]],
    }
    zones = [
        (n, None, serialize_fuzzed_json(geometry, rng, rng.choice([0.01, 0.05])))
        for n in range(10_000)
    ]
    expected = [
        (n, rules.parse_geometry(rules.load_json(text))) for n, _, text in zones
    ]
    assert 0.2 < sum(geom is None for _, geom in expected) / len(zones) < 0.8
    assert_rows_equal(
        collect_rows(
            parse_zones(create_local_df(spark, zones, schemas.ZONES)).select(
                "zone_id", "geom"
            )
        ),
        expected,
        1,
    )


def test_mutated_bodies_match_reference_decoder(spark):
    rng = random.Random(0)
    assert_decoded(
        spark,
        [(n, None, rng.choice(PATHS), make_mutated_body(rng)) for n in range(20_000)],
    )


def test_ignores_duplicate_keys_in_unknown_fields(spark):
    rng = random.Random(1)
    duplicate_key_prefixes = [
        '{"note": 1, "note": 2, ',
        '{"properties": {"type": [], "type": {"lat": 1, "lat": 1}}, ',
    ]
    bodies = [
        make_mutated_body(rng).replace(
            "{", rng.choice(duplicate_key_prefixes), rng.randint(1, 2)
        )
        for _ in range(5000)
    ]
    assert_decoded(
        spark, [(n, None, rng.choice(PATHS), body) for n, body in enumerate(bodies)]
    )


def test_bodies_with_trailing_text_and_infinite_numbers(spark):
    body = json.dumps(
        REQUEST_BODY | {"multiPolygon": {"type": "Polygon", "coordinates": [RING]}}
    )
    bodies = [f'{body},"end of text"] junk', f"{body}]", f"[{body}]", f"{body},{body}"]
    bodies += [
        body.replace(old, new)
        for old in ("300", "-95.125", "0.5]", "314")
        for new in ("1e999", "-1e999]", '"Infinity"')
    ]
    assert_decoded(
        spark, [(n, None, *request) for n, request in enumerate(product(PATHS, bodies))]
    )


def assert_decoded(spark, request_rows):
    def build_expected_row(request_id, _, path, text):
        request = rules.decode_request(path, text)
        return request_id, *map(
            request.get,
            ("status", "geom", "floodLevels", "floodLevel", "minElevation", "lng"),
        )

    decoded_df = decode_requests(create_local_df(spark, request_rows, schemas.REQUESTS))
    actual_df = decoded_df.select(
        "request_id",
        "status",
        "geom",
        "flood_levels",
        "flood_level",
        "min_elevation",
        "lng",
    )
    assert_rows_equal(
        collect_rows(actual_df), [build_expected_row(*row) for row in request_rows], 1
    )

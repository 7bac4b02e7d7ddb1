"""The flight record layout.

A detail record arrives as nested JSON. The flights table stores it flat: every leaf
path becomes one column, named by its keys joined with ``_`` (multi-word keys are
camelCase, so ``_`` never occurs inside a key). Lists are kept whole.

The flat column order below is the stored order of the flights table. The nested
schema used to parse raw records is derived from it by splitting names on ``_``,
so the two can never drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One point of a flight's embedded position trail.
TRAIL_POINT = _struct(("lat", S), ("lng", S), ("alt", I), ("spd", I), ("ts", S), ("hd", I))

# One aircraft photo reference.
IMAGE = _struct(("src", S), ("link", S), ("copyright", S), ("source", S))

TIMEZONE = _struct(
    ("name", S), ("offset", I), ("offsetHours", S), ("abbr", S), ("abbrName", S), ("isDst", B)
)


def _past_airport(country: T.StructType) -> T.StructType:
    return _struct(
        ("name", S),
        ("code", _struct(("iata", S), ("icao", S))),
        (
            "position",
            _struct(
                ("latitude", S),
                ("longitude", S),
                ("altitude", I),
                ("country", country),
                ("region", _struct(("city", S))),
            ),
        ),
        ("timezone", TIMEZONE),
        ("visible", B),
        ("website", S),
    )


# In the history list the origin country id is a number and the destination's is text.
PAST_ORIGIN_COUNTRY = _struct(("id", I), ("name", S), ("code", S), ("codeLong", S))
PAST_DESTINATION_COUNTRY = _struct(("id", S), ("name", S), ("code", S))

# One earlier flight of the same aircraft.
PAST_FLIGHT = _struct(
    ("identification", _struct(("id", S), ("number", _struct(("default", S))))),
    (
        "airport",
        _struct(
            ("origin", _past_airport(PAST_ORIGIN_COUNTRY)),
            ("destination", _past_airport(PAST_DESTINATION_COUNTRY)),
            ("time", _struct(("real", _struct(("departure", S))))),
        ),
    ),
)

# The 94 payload columns of the flights table, in stored order.
PAYLOAD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("level", S),
    ("promote", B),
    ("owner", S),
    ("airspace", S),
    ("ems", S),
    ("availability", T.ArrayType(S)),
    ("trail", T.ArrayType(TRAIL_POINT)),
    ("firstTimestamp", S),
    ("s", S),
    ("identification_id", S),
    ("identification_row", S),
    ("identification_callsign", S),
    ("status_live", B),
    ("status_text", S),
    ("status_icon", S),
    ("status_estimated", S),
    ("status_ambiguous", B),
    ("aircraft_countryId", S),
    ("aircraft_registration", S),
    ("aircraft_age", S),
    ("aircraft_msn", S),
    ("aircraft_hex", S),
    ("airline_name", S),
    ("airline_short", S),
    ("airline_url", S),
    ("airport_real", S),
    ("flightHistory_aircraft", T.ArrayType(PAST_FLIGHT)),
    ("identification_number_default", S),
    ("identification_number_alternative", S),
    ("aircraft_model_code", S),
    ("aircraft_model_text", S),
    ("aircraft_images_thumbnails", T.ArrayType(IMAGE)),
    ("aircraft_images_medium", T.ArrayType(IMAGE)),
    ("aircraft_images_large", T.ArrayType(IMAGE)),
    ("airline_code_iata", S),
    ("airline_code_icao", S),
    ("airport_origin_name", S),
    ("airport_origin_visible", B),
    ("airport_origin_website", S),
    ("airport_destination_name", S),
    ("airport_destination_visible", B),
    ("airport_destination_website", S),
    ("time_scheduled_departure", S),
    ("time_scheduled_arrival", S),
    ("time_real_departure", S),
    ("time_real_arrival", S),
    ("time_estimated_departure", S),
    ("time_estimated_arrival", S),
    ("time_other_eta", S),
    ("time_other_updated", S),
    ("time_historical_flighttime", S),
    ("time_historical_delay", S),
    ("status_generic_status_text", S),
    ("status_generic_status_color", S),
    ("status_generic_status_type", S),
    ("status_generic_eventTime_utc", S),
    ("status_generic_eventTime_local", S),
    ("airport_origin_code_iata", S),
    ("airport_origin_code_icao", S),
    ("airport_origin_position_latitude", S),
    ("airport_origin_position_longitude", S),
    ("airport_origin_position_altitude", I),
    ("airport_origin_timezone_name", S),
    ("airport_origin_timezone_offset", I),
    ("airport_origin_timezone_offsetHours", S),
    ("airport_origin_timezone_abbr", S),
    ("airport_origin_timezone_abbrName", S),
    ("airport_origin_timezone_isDst", B),
    ("airport_origin_info_terminal", S),
    ("airport_origin_info_baggage", S),
    ("airport_origin_info_gate", S),
    ("airport_destination_code_iata", S),
    ("airport_destination_code_icao", S),
    ("airport_destination_position_latitude", S),
    ("airport_destination_position_longitude", S),
    ("airport_destination_position_altitude", I),
    ("airport_destination_timezone_name", S),
    ("airport_destination_timezone_offset", I),
    ("airport_destination_timezone_offsetHours", S),
    ("airport_destination_timezone_abbr", S),
    ("airport_destination_timezone_abbrName", S),
    ("airport_destination_timezone_isDst", B),
    ("airport_destination_info_terminal", S),
    ("airport_destination_info_baggage", S),
    ("airport_destination_info_gate", S),
    ("airport_origin_position_country_id", S),
    ("airport_origin_position_country_name", S),
    ("airport_origin_position_country_code", S),
    ("airport_origin_position_region_city", S),
    ("airport_destination_position_country_id", S),
    ("airport_destination_position_country_name", S),
    ("airport_destination_position_country_code", S),
    ("airport_destination_position_country_codeLong", S),
    ("airport_destination_position_region_city", S),
]

HOUR_COLUMNS = ["tech_year", "tech_month", "tech_day", "tech_hour"]
RUN_COLUMNS: list[tuple[str, T.DataType]] = [(c, I) for c in HOUR_COLUMNS] + [
    ("created_at_ts", T.TimestampType())
]

PAYLOAD_NAMES = [n for n, _ in PAYLOAD_COLUMNS]
FLIGHT_NAMES = PAYLOAD_NAMES + [n for n, _ in RUN_COLUMNS]

SEP = "_"


def flights_schema() -> T.StructType:
    """The 99-column flat schema of the flights table."""
    return _struct(*PAYLOAD_COLUMNS, *RUN_COLUMNS)


def payload_paths() -> list[tuple[str, ...]]:
    """Each payload column as its path of keys in the raw record."""
    return [tuple(n.split(SEP)) for n in PAYLOAD_NAMES]


def nested_payload_schema() -> T.StructType:
    """The raw record schema, rebuilt from the flat names.

    Keys keep the order in which their first column appears, which is the
    order in which the flat columns are emitted again by :func:`flat_columns`.
    """
    tree: dict = {}
    types = dict(PAYLOAD_COLUMNS)
    for name in PAYLOAD_NAMES:
        node = tree
        keys = name.split(SEP)
        for k in keys[:-1]:
            node = node.setdefault(k, {})
            if not isinstance(node, dict):
                raise ValueError(f"column {name} runs through leaf {k}")
        if keys[-1] in node:
            raise ValueError(f"column {name} repeats a path")
        node[keys[-1]] = types[name]

    def build(node: dict) -> T.StructType:
        return T.StructType(
            [
                T.StructField(k, build(v) if isinstance(v, dict) else v, True)
                for k, v in node.items()
            ]
        )

    return build(tree)


def known_prefixes() -> set[str]:
    """Every dotted key path that is a column path or a prefix of one."""
    out: set[str] = set()
    for path in payload_paths():
        for i in range(1, len(path) + 1):
            out.add(".".join(path[:i]))
    return out


def leaf_paths() -> set[str]:
    """Dotted key paths of the 94 payload columns."""
    return {".".join(p) for p in payload_paths()}


def list_paths() -> set[str]:
    """Dotted key paths of the list-typed payload columns."""
    return {n.replace(SEP, ".") for n, t in PAYLOAD_COLUMNS if isinstance(t, T.ArrayType)}

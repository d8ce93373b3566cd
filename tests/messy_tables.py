"""Small test input tables that are far dirtier than real data. All content, including the corruption, is synthetic.

They contain nulls in every nullable column, duplicate rows and keys, and hot keys that hold a third of all rows.
"""

import json
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path
from random import Random

from sparkmart.schemas import FEEDS
from tests import builders
from tests.builders import DAY, MORNING, MORNING_MS

EDGE_CASE_TEXTS = [
    "",
    " Acme ",
    "ACME",
    "Ärger",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    "\U0001f68c",
    "\uff21",
]


def write_messy_tables(output_dir: Path, seed: int = 7) -> None:
    random = Random(seed)
    retail_tables = {
        feed: generate_rows(random)
        for feed, generate_rows in _RETAIL_GENERATORS.items()
    }
    status_rows = _generate_bus_status(random)
    tables = {
        **{f"retail_{feed}": rows for feed, rows in retail_tables.items()},
        "feed_lines": _generate_feed_lines(random, retail_tables),
        "landing_objects": _generate_landing_objects(random),
        "bus_status": status_rows,
        "bus_changes": _generate_bus_changes(random, status_rows),
        "bus_polls": _generate_bus_polls(random),
        "bus_stops": _generate_bus_stops(),
    }
    for name, rows in tables.items():
        builders.write_table(output_dir, name, random.sample(rows, len(rows)))


def _inject_nulls_and_duplicates(
    random: Random, rows: list[dict], keep: tuple[str, ...] = ()
) -> list[dict]:
    """Randomly null out values outside the ``keep`` columns and append duplicate rows."""
    rows_with_nulls = [
        {
            name: value
            for name, value in row.items()
            if name in keep or random.random() > 0.05
        }
        for row in rows
    ]
    return rows_with_nulls + random.choices(rows_with_nulls, k=len(rows) // 8)


def _random_date(random: Random) -> date:
    return DAY + timedelta(
        days=random.randint(-9, 4) - random.choice([0] * 8 + [35, 364])
    )


def _random_store_product_key(random: Random) -> dict:
    if random.random() < 1 / 3:
        return {"store_key": 1, "prod_key": 1}
    return {
        "store_key": random.randint(1, 5),
        "prod_key": random.choice([-3, 1, 2, 3, 4, 10, 2**40]),
    }


def _generate_sales(random: Random) -> list[dict]:
    rows = []
    for _ in range(1000):
        quantity = random.choice([-1, 0, 0.25, 1, 1, 2, 9, 10])
        price = random.choice([0, 0.99, 2.5, 19.99])
        amount = round(quantity * price, 2)
        cost = round(quantity * 0.6, 2)
        measures = {
            "sales_qty": quantity,
            "sales_price": price,
            "sales_amt": amount,
            "sales_cost": cost,
        }
        margin_and_shipping = {
            "sales_mgrn": round(amount - cost, 2) if random.random() < 0.9 else 1,
            "ship_cost": 0.1,
        }
        transaction = {
            "trans_id": random.choice(
                [0, random.randint(1, 90), random.randint(1, 90)]
            ),
            "trans_time": 9999,
        }
        rows.append(
            {
                **_random_store_product_key(random),
                "trans_dt": _random_date(random),
                **transaction,
                **measures,
                **margin_and_shipping,
            }
        )
    return [
        *_inject_nulls_and_duplicates(random, rows),
        builders.sale(sales_qty=10**17),
        builders.sale(prod_key=99, store_key=99),
    ]


def _generate_inventory(random: Random) -> list[dict]:
    rows = [
        {
            **_random_store_product_key(random),
            "cal_dt": _random_date(random),
            "inventory_on_hand_qty": random.choice([-2, 0, 0.5, 9, 10, 40]),
            "inventory_on_order_qty": random.choice([0, 12, 12]),
            "out_of_stock_flg": random.choice([0, 0, 1]),
            "waste_qty": random.choice([0, 0, 1.5]),
            "promotion_flg": random.random() < 0.2,
            "next_delivery_dt": DAY + timedelta(days=random.randint(0, 5)),
        }
        for _ in range(700)
    ]
    return _inject_nulls_and_duplicates(random, rows)


def _generate_products(random: Random) -> list[dict]:
    rows = [
        {
            "prod_key": key,
            "prod_name": random.choice(EDGE_CASE_TEXTS),
            "brand_name": random.choice(EDGE_CASE_TEXTS),
            "vol": 1.25,
            "status_code": random.randint(1, 2),
            "category_key": random.choice([None, 1, 2]),
        }
        for key in [None, -3, 1, 1, 2, 2, 3, 10, 10, 11, 2**40] * 2
    ]
    return _inject_nulls_and_duplicates(random, rows)


def _generate_stores(random: Random) -> list[dict]:
    rows = [
        {
            "store_key": key,
            "store_type_cd": random.choice(EDGE_CASE_TEXTS),
            "market_key": random.choice([None, 1, 2]),
            "submarket_key": random.choice([None, 1, 2]),
            "latitude": None if key == 4 else round(random.uniform(-80, 80), 6),
            "longitude": round(random.uniform(-180, 180), 6),
        }
        for key in [None, 1, 1, 2, 2, 3, 4, 6]
    ]
    return _inject_nulls_and_duplicates(random, rows)


def _generate_calendar(random: Random) -> list[dict]:
    rows = []
    for day in sorted({_random_date(random) for _ in range(300)}):
        year, week, _ = day.isocalendar()
        for week_offset in range(
            random.choice([0, 1, 1, 1, 1, 2]) if day != DAY else 1
        ):
            quarter = year * 10 + (day.month + 2) // 3
            rows.append(
                {
                    "cal_dt": day,
                    "wk_num": week + week_offset,
                    "yr_wk_num": year * 100 + week,
                    "yr_qtr_num": quarter,
                }
            )
    return _inject_nulls_and_duplicates(random, rows, keep=("cal_dt",))


_RETAIL_GENERATORS = {
    "sales": _generate_sales,
    "inventory": _generate_inventory,
    "product": _generate_products,
    "store": _generate_stores,
    "calendar": _generate_calendar,
}


def _generate_feed_lines(
    random: Random, retail_tables: dict[str, list[dict]]
) -> list[dict]:
    rows = builders.feed_lines("store_2023-07-31.csv", builders.header("store"))
    for feed, source_rows in retail_tables.items():
        header = builders.header(feed)
        valid_lines = [
            builders.to_csv_line(feed, row).replace("\n", " ")
            for row in source_rows[:250]
        ]
        malformed_lines = [
            "",
            header,
            valid_lines[0] + ",1",
            "1,2",
            '"' + valid_lines[1],
            " " + valid_lines[2],
            valid_lines[3].replace("-0", "-3"),
        ]
        for suffix in (
            "2023-07-27.csv",
            "2023-07-29.csv",
            "2023-07-30.csv",
            "2023-02-30.csv",
            "2023-07-31.csv.tmp",
        ):
            lines = random.sample(valid_lines, len(valid_lines) * 3 // 4) + (
                malformed_lines if "30" in suffix else []
            )
            rows += builders.feed_lines(
                f"{feed}_{suffix}", header, *random.sample(lines, len(lines))
            )
    return rows


def _generate_landing_objects(random: Random) -> list[dict]:
    invalid_keys = [
        "SALES_2023-07-30.csv",
        "old/sales_2023-07-30.csv",
        "sales_2023-07-30.csv.tmp",
        "sales_2023-08-1.csv",
    ]
    invalid_keys += [
        "sales_20230730.csv",
        "sales_2023-02-30.csv",
        "price_list_2023-07-30.csv",
        " sales_2023-07-30.csv",
        "",
    ]
    rows = []
    for bucket, delivery_rate in {
        "full": 1,
        "patchy": 0.8,
        "sparse": 0.2,
        "strays-only": 0,
    }.items():
        days = [DAY + timedelta(days=offset) for offset in range(-20, 5)]
        valid_keys = [
            (f"{feed}_{day}.csv", day)
            for feed in FEEDS
            for day in days
            if random.random() < delivery_rate
        ]
        for key, day in valid_keys + [(key, DAY) for key in invalid_keys]:
            modified_at = datetime.combine(day, time(), timezone.utc) + timedelta(
                hours=random.choice([2, 2, 9, 23, 24])
            )
            size = random.choice([0, 100, 1000, 1050, 1100])
            rows.append(
                {
                    "bucket_name": bucket,
                    "object_key": key,
                    "size_bytes": size,
                    "modified_at": modified_at,
                }
            )
    return rows


def _generate_bus_status(random: Random) -> list[dict]:
    rows = []
    leader_by_vehicle = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 6, 7: 8, 8: 7, 9: 8}
    for vehicle, leader in leader_by_vehicle.items():
        event_time_ms = MORNING_MS - 56 * 3_600_000
        route = vehicle % 4
        direction = "north"
        for _ in range(360 if vehicle == 1 else 90):
            event_time_ms += random.choice(
                [0, 1, 60_000, 60_000, 120_000, 120_000, 240_000, 600_000, 600_001]
            )
            direction = random.choice([direction] * 4 + ["north", "south"])
            stop = route + random.randint(0, 1)
            lat = 45.0001 + stop / 100 + random.random() / 900
            lon = 9.0001 + random.random() / 900
            lat, lon = random.choice(
                [(lat, lon)] * 12
                + [(0.0, 0.0), (91.0, lon), (lat + 1, lon), (45.5, 9.5)]
            )
            values = {
                "id": vehicle,
                "route_id": random.choice([route] * 20 + [9]),
                "direction_id": random.choice(
                    [direction] * 8 + [direction.upper(), None]
                ),
                "secs_since_report": random.choice([0, 5, 120, 121]),
                "kph": random.choice([0, 0, 0, 0, 0, 17, 50, 51, 51, 120, -1, 255]),
                "heading": random.choice([None, -1, 0, 359, 360]),
                "leading_vehicle_id": leader,
                "event_time": random.choice([event_time_ms] * 30 + [None, 0, -5]),
            }
            rows.append(
                builders.report(len(rows) * 7 % 1081, lat=lat, lon=lon, **values)
            )
    return rows


def _generate_bus_changes(random: Random, status_rows: list[dict]) -> list[dict]:
    fields = [
        {"field": "record_id", "type": "int64", "optional": False},
        {"field": "photo", "type": "bytes"},
    ]
    current_rows_by_id, messages = {row["record_id"]: row for row in status_rows}, []
    for i in range(330):
        record_id = random.choice(
            [0, random.randint(1, 30), random.randint(5000, 5030)]
        )
        before = current_rows_by_id.get(record_id)
        op = random.choice("uuud") if before else random.choice("ccr")
        after = current_rows_by_id[record_id] = (
            None if op == "d" else random.choice(status_rows) | {"record_id": record_id}
        )
        source = {
            "file": f"log.{i // 120:06d}",
            "pos": i % 120 * 50_000,
            "ts_ms": MORNING_MS + i * 20_000,
        }
        envelope = builders.envelope(op, after, before, **source)
        envelope["schema"] = {
            "fields": [
                {"field": "before"},
                {"field": "after", "fields": fields[: 1 + i // 200]},
            ]
        }
        messages += [
            _corrupt_message(random, envelope),
            *random.choices([None, random.choice(messages or [None])], k=i % 5 // 4),
        ]
    return [
        row | {"msg_partition": random.choice([0, 0, 1])}
        for row in builders.messages(*messages)
    ]


def _corrupt_message(random: Random, envelope: dict) -> dict | str | bytes:
    payload = envelope["payload"]
    text = json.dumps(envelope)
    if random.random() < 0.1:
        malformed_messages = [
            text[:-9],
            text + "}",
            b"\xff" + text.encode(),
            "",
            "oops",
            "[]",
        ]
        return random.choice([*malformed_messages, payload, {"payload": 3}])
    section = payload[random.choice(["after", "after", "before", "source"])]
    if section and random.random() < 0.3:
        section[random.choice([*section, "occupancy"])] = random.choice(
            [None, "12", 1.5, True, [1], {"a": {"b": 1}}, 2**40]
        )
    return json.dumps(
        envelope, indent=random.choice([None, 1]), sort_keys=random.random() < 0.5
    )


def _generate_bus_polls(random: Random) -> list[dict]:
    variants = [
        {},
        {},
        {"predictable": True},
        {"predictable": False, "DIRECTION_ID": " North"},
        {"heading": None},
    ]
    variants += [
        {"kph": "fast"},
        {"lat": None},
        {"kph": 2**40},
        {"route_id": 2},
        {"extra": {"kph": 1}},
        {"lon": "9.5"},
    ]
    rows = []
    for poll_id in range(90):
        records = [
            builders.make_vehicle_record(**random.choice(variants))
            for _ in range(random.randint(1, 4))
        ]
        edge_case_bodies = [
            None,
            "",
            "<html>",
            "7",
            [],
            records[0],
            [None, 3, *records],
            json.dumps(records)[:-1],
        ]
        values = {
            "route_id": random.randint(1, 2),
            "status_code": random.choice([200] * 8 + [299, 300, 404, 503, None]),
            "fetched_at": MORNING + timedelta(seconds=random.randint(0, 60) * 200.25),
        }
        rows.append(
            builders.make_poll(
                poll_id, random.choice([records] * 10 + edge_case_bodies), **values
            )
        )
    return rows


def _generate_bus_stops() -> list[dict]:
    """Generate curved routes with two co-located stops, plus a single-stop route. One route has no stops."""
    coordinates = [
        (45.0004, 9.0),
        (45.001, 9.001),
        (45.001, 9.001),
        (45.006, 9.002),
        (45.0108, 9.0),
    ]
    stops = [
        {
            "route_id": route,
            "direction_id": direction,
            "stop_seq": step * i,
            "lat": lat + route / 100,
            "lon": lon,
        }
        for route in range(3)
        for direction, step in (("north", 3), ("south", -1))
        for i, (lat, lon) in enumerate(coordinates)
    ]
    stops.append(
        {
            "route_id": 9,
            "direction_id": "north",
            "stop_seq": 1,
            "lat": 45.0105,
            "lon": 9.0005,
        }
    )
    return [stop | {"stop_id": 100 - i} for i, stop in enumerate(stops)]

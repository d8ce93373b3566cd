"""Tests that each audit detects the data quality issues it targets."""

from sparkmart.plans.changes.envelope_schemas import cdc_rescued_fields
from sparkmart.plans.changes.replication import audit_continuity, measure_drift
from sparkmart.plans.feeds.deliveries import feed_header_audit
from sparkmart.schemas import INVENTORY, STORE
from tests.builders import (
    DAY,
    to_multiset,
    envelope,
    feed_lines,
    header,
    messages,
    report,
    table,
    write_table,
)


def test_header_audit_detects_swapped_renamed_extra_and_missing_fields(spark, tmp_path):
    modified_header = (
        header("sales")
        .replace("PROD_KEY,STORE_KEY", 'STORE_KEY,"PROD_KEY"')
        .replace("DISCOUNT", "")
        + ",TAX"
    )
    lines = feed_lines(f"sales_{DAY}.csv", modified_header, "1,2") + feed_lines(
        f"sales_{DAY}.csv.tmp", "half"
    )
    lines += feed_lines(f"store_{DAY}.csv", header("store").removesuffix(",LONGITUDE"))
    lines += feed_lines(f"inventory_{DAY}.csv", "lost", "1,2")[1:]
    write_table(tmp_path, "feed_lines", lines)

    mismatches_df = (
        feed_header_audit(spark, str(tmp_path))
        .filter("verdict != 'matches'")
        .drop("file_name")
    )
    assert to_multiset(mismatches_df) == to_multiset(
        [
            (2, "prod_key", "store_key", "moved"),
            (3, "store_key", "prod_key", "moved"),
            (9, "discount", "", "renamed"),
            (13, None, "tax", "extra"),
            (len(STORE), "longitude", None, "missing"),
            *(
                (position, name, None, "missing")
                for position, name in enumerate(INVENTORY.names, start=1)
            ),
        ]
    )


def test_rescues_unknown_fields_and_type_mismatches(spark, tmp_path):
    invalid_report = report(
        2,
        route_id="7",
        heading="north",
        direction_id=None,
        occupancy=12,
        doors=[1],
        note=None,
    )
    write_table(
        tmp_path,
        "bus_changes",
        messages(
            envelope("c", report(1)),
            envelope("u", invalid_report),
            None,
            {"payload": 1},
        ),
    )
    assert to_multiset(cdc_rescued_fields(spark, str(tmp_path))) == to_multiset(
        [
            (0, 1, "routeId", "7", "wrong_type"),
            (0, 1, "heading", "north", "wrong_type"),
            (0, 1, "occupancy", "12", "unknown_field"),
            (0, 1, "doors", "[1]", "unknown_field"),
        ]
    )


def test_continuity_audit_detects_missing_cdc_message(spark):
    versions = [report(1, kph=kph) for kph in range(4)]
    first_update, _, third_update = (
        envelope("u", after, before, pos=after["kph"])
        for before, after in zip(versions, versions[1:])
    )
    changes = messages(
        third_update, first_update, first_update, envelope("d", before=report(2), pos=7)
    )
    audit_df = audit_continuity(
        table(spark, "bus_status", versions[:1]), table(spark, "bus_changes", changes)
    )
    assert to_multiset(audit_df, "verdict", "changes", "first_log_pos") == to_multiset(
        [("follows", 1, 1), ("differs", 1, 3), ("unknown_record", 1, 7)]
    )


def test_detects_each_drift_type_in_upserted_table(spark):
    status_df = table(
        spark, "bus_status", [report(record_id) for record_id in range(1, 6)]
    )
    changes = messages(
        envelope("d", before=report(1)),
        envelope("u", report(2, route_id=2)),
        envelope("u", report(3, event_time=1)),
        envelope("u", report(4, kph=1)),
    )
    assert to_multiset(
        measure_drift(status_df, table(spark, "bus_changes", changes))
    ) == to_multiset([(1, 1, 1, 1, 1), (2, 1, 0, 0, 0)])

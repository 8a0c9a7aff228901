"""Tests for ingesting API pages into raw tables. All documents are synthetic, including the corrupted ones."""

import json
from datetime import date

import pytest

from gridbook.jobs import ingest
from gridbook.operators import fetch_audits, flatten
from gridbook.operators.payloads import parse_pages
from gridbook.operators.relational import append_new_keys, merge_keep_first
from gridbook.operators.revisions import DELIVERY_ORDER
from gridbook.sources import landing
from gridbook.sources.tables import read_tables, read_output_table
from tests.building import (
    make_result_element,
    make_document,
    make_page,
    make_race_element,
    write_tables,
)
from tests.comparing import as_rows, assert_same_rows

ADA = {"driverId": "ada", "givenName": "Ada", "familyName": "Alder"}
VALID_DOCUMENT = make_document("drivers", [ADA])
BAD_ELEMENT_DUPLICATE_KEY_DOCUMENT = make_document("drivers", [7, ADA]).replace(
    '"givenName"', '"code": "A", "code": "B", "givenName"'
)


def test_usable_page_requires_complete_valid_json_with_record_array(table):
    expected_states = {
        VALID_DOCUMENT: "usable",
        f"\n {VALID_DOCUMENT} \n": "usable",
        make_document("drivers", []): "usable",
        make_document("drivers", [7, None, ADA]): "usable",
        VALID_DOCUMENT.replace(
            '"givenName"', '"code": "A", "code": "B", "givenName"'
        ): "usable",
        BAD_ELEMENT_DUPLICATE_KEY_DOCUMENT: "usable",
        BAD_ELEMENT_DUPLICATE_KEY_DOCUMENT + ",1": "malformed",
        VALID_DOCUMENT + ',"x":1': "malformed",
        VALID_DOCUMENT + ',"whole":true}<html>': "malformed",
        f'{VALID_DOCUMENT},{{}}],"parts":[{{}},{VALID_DOCUMENT}': "malformed",
        f"{VALID_DOCUMENT},{VALID_DOCUMENT}": "malformed",
        VALID_DOCUMENT[:-1]: "malformed",
        VALID_DOCUMENT + "}": "malformed",
        VALID_DOCUMENT + VALID_DOCUMENT: "malformed",
        VALID_DOCUMENT + "<br>": "malformed",
        VALID_DOCUMENT.replace('"', "'"): "malformed",
        VALID_DOCUMENT.replace("null", "NaN"): "malformed",
        make_document("drivers", {}): "malformed",
        make_document("constructors", []): "malformed",
        "": "blank",
        None: "blank",
    }
    pages = [
        make_page(page_id, "drivers", body)
        for page_id, body in enumerate(expected_states)
    ]
    pages += [
        make_page(100, "drivers", VALID_DOCUMENT, http_status=500),
        make_page(101, "drivers", VALID_DOCUMENT, http_status=None),
    ]
    parsed_df = parse_pages(table("api_pages", pages)).select("page_id", "state")
    assert_same_rows(
        parsed_df,
        [*enumerate(expected_states.values()), (100, "failed"), (101, "failed")],
    )


def test_duplicate_json_key_with_invalid_element_preserves_valid_records(table):
    results_body = make_document(
        "results",
        ["odd", make_race_element(2020, 1, [], make_result_element(1, "ada"))],
    )
    results_body = results_body.replace('"round"', '"url": "a", "url": "b", "round"')
    pages_df = table(
        "api_pages",
        [
            make_page(1, "drivers", BAD_ELEMENT_DUPLICATE_KEY_DOCUMENT),
            make_page(2, "results", results_body),
        ],
    )
    assert_same_rows(
        flatten.flatten_drivers(pages_df).select("driver_id", "surname"),
        [("ada", "Alder")],
    )
    assert_same_rows(
        flatten.flatten_results(pages_df).select("result_id", "driver_id"),
        [("1_2020_1_1", "ada")],
    )


def test_driver_deduplication_takes_all_columns_from_earliest_season(table):
    later = {**ADA, "familyName": "Ash", "code": "ASH"}
    earliest = {**ADA, "permanentNumber": "07", "dateOfBirth": "2000-02-29"}
    pages_df = table(
        "api_pages",
        [
            make_page(1, "drivers", [later], 2021),
            make_page(2, "drivers", [earliest, later], 2020),
        ],
    )
    assert_same_rows(
        flatten.flatten_drivers(pages_df),
        [("ada", 7, None, None, "Ada", "Alder", date(2000, 2, 29), None)],
    )


def test_flattens_constructors_and_races_from_matching_entity_pages(table):
    race_element = make_race_element(
        2020,
        "03",
        raceName="North GP",
        date="2020-02-30",
        Circuit={"circuitId": "ring"},
    )
    rows = [
        make_page(1, "constructors", [{"constructorId": "red", "name": " Redline "}]),
        make_page(2, "races", [race_element, make_race_element(2020, "TBC")]),
        make_page(3, "results", [make_race_element(2020, 4)]),
    ]
    pages_df = table("api_pages", rows)
    assert_same_rows(
        flatten.flatten_constructors(pages_df), [("red", None, " Redline ", None)]
    )
    assert_same_rows(
        flatten.flatten_races(pages_df),
        [(1_2020_03, 1, 2020, 3, "ring", "North GP", None)],
    )


def test_every_result_is_accepted_or_discarded_with_reason(table):
    first_race = make_race_element(
        2020,
        1,
        make_result_element(1, "ada"),
        make_result_element("01", "ada"),
        make_result_element(1, "ben"),
    )
    second_race = make_race_element(
        2020,
        2,
        make_result_element("R", "cy"),
        make_result_element(1, None),
        make_result_element(1, None),
    )
    pages_df = table(
        "api_pages",
        [make_page(1, "results", [first_race, {"Results": None}, second_race])],
    )
    accepted_df = flatten.flatten_results(pages_df).select("result_id", "driver_id")
    assert_same_rows(accepted_df, [("1_2020_1_1", "ada"), ("1_2020_2_1", None)])
    discarded_df = flatten.discarded_results(
        flatten.extract_entity_records(pages_df, "results")
    )
    expected = [
        (2, "repeat", "ada"),
        (3, "collision", "ada"),
        (4, "no_key", None),
        (6, "repeat", None),
    ]
    assert_same_rows(
        discarded_df.select("record_no", "reason", "kept_driver_id"), expected
    )


def test_audit_distinguishes_missing_malformed_and_empty_payloads(table):
    bodies = {
        2018: VALID_DOCUMENT,
        2019: VALID_DOCUMENT[:20],
        2020: make_document("drivers", []),
        2021: "",
    }
    pages_df = table(
        "api_pages",
        [make_page(season, "drivers", body, season) for season, body in bodies.items()],
    )
    audit_df = (
        fetch_audits.payload_audit(pages_df, range(2018, 2023))
        .filter("entity = 'drivers'")
        .orderBy("season")
    )
    assert [row.state for row in audit_df.collect()] == [
        "ok",
        "malformed",
        "empty",
        "missing",
        "missing",
    ]


def test_duplicate_page_does_not_mask_partial_load(table):
    partial_body = make_document("drivers", [ADA], total="2")
    pages_df = table(
        "api_pages",
        [make_page(1, "drivers", partial_body), make_page(2, "drivers", partial_body)],
    )
    assert_same_rows(
        fetch_audits.partial_load_check(pages_df),
        [(1, 2020, "drivers", 1, 1, 2, 1, False)],
    )


def test_ingestion_reports_and_quarantines_invalid_records_and_pages(
    spark, table, tmp_path
):
    pages = [
        make_page(1, "drivers", [ADA, {"givenName": "Nobody"}]),
        make_page(2, "drivers", "<html>"),
        make_page(3, "races", []),
    ]
    reports = ingest.ingest_pages(table("api_pages", pages), str(tmp_path))
    assert reports["drivers"] == ingest.IngestReport(
        True, accepted_records=1, quarantined_records=1, skipped_pages=1
    )
    assert reports["races"].replaced and not reports["results"].replaced
    quarantine_df = read_output_table(
        spark, ingest.quarantine_path(str(tmp_path), "drivers")
    )
    missing_key_row, skipped_page_row = quarantine_df.orderBy("page_id").collect()
    assert (
        missing_key_row.record_no,
        missing_key_row.reason,
        json.loads(missing_key_row.record),
    ) == (2, "no_key", {"givenName": "Nobody"})
    assert (skipped_page_row.page_id, skipped_page_row.reason) == (2, "malformed")


def test_preserves_existing_table_when_entity_has_no_usable_pages(spark, tmp_path):
    def run_ingestion(name, pages):
        source = write_tables(tmp_path / name, api_pages=pages)
        return dict(
            as_rows(ingest.ingest_raw_tables(spark, source, str(tmp_path / "target")))
        )

    constructors = [{"constructorId": "red"}, {"constructorId": "blu"}]
    first_counts = run_ingestion(
        "first",
        [make_page(1, "drivers", [ADA]), make_page(2, "constructors", constructors)],
    )
    assert first_counts == {"drivers": 1, "constructors": 2, "races": 0, "results": 0}
    second_counts = run_ingestion(
        "second",
        [
            make_page(3, "drivers", None, http_status=503),
            make_page(4, "constructors", []),
        ],
    )
    assert second_counts == {**first_counts, "constructors": 0}


def test_landing_is_idempotent_and_season_filter_prunes_partitions(
    spark, table, tmp_path
):
    root = tmp_path / "landing"
    pages_df = table(
        "api_pages",
        [
            make_page(1, "drivers", VALID_DOCUMENT, 2020),
            make_page(2, "drivers", VALID_DOCUMENT, 2021),
            make_page(3, "races", ""),
        ],
    )
    landing.land_pages(pages_df, str(root))
    landing.land_pages(pages_df, str(root))
    assert_same_rows(
        landing.scan_payloads(spark, str(root)).select("page_id", "payload"),
        [(1, VALID_DOCUMENT), (2, VALID_DOCUMENT)],
    )
    for file in root.glob("*/season=2020/*.parquet"):
        file.write_bytes(b"unreadable")
    assert_same_rows(
        landing.scan_payloads(spark, str(root), [2021]),
        [(2, 1, "drivers", 2021, 0, VALID_DOCUMENT)],
    )


def test_reads_json_response_files_in_page_order(spark, tmp_path):
    partition_dir = tmp_path / "entity=drivers" / "season=2020"
    partition_dir.mkdir(parents=True)
    (partition_dir / "page-10.json").write_text(
        make_document("drivers", [{**ADA, "familyName": "Ash"}])
    )
    (partition_dir / "page-9.json").write_text(
        make_document("drivers", [ADA], indent=2)
    )
    assert (
        flatten.flatten_drivers(landing.read_documents(spark, str(tmp_path)))
        .first()
        .surname
        == "Alder"
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_merge_prefers_earlier_batch_regardless_of_row_order(
    spark, rough_dir, partitions
):
    existing_df, feed_df = read_tables(spark, rough_dir, "results", "result_feed")
    merged_df = merge_keep_first(
        [existing_df, feed_df.repartition(partitions), feed_df],
        ["result_id"],
        DELIVERY_ORDER,
    )
    assert_same_rows(
        merged_df, append_new_keys(existing_df, feed_df, ["result_id"], DELIVERY_ORDER)
    )
    assert_same_rows(
        merged_df.filter("message_id is null").select(existing_df.columns), existing_df
    )

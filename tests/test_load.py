"""Test CSV ingestion into the raw tables and CSV exports."""

import csv
import gzip
import random
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from gatherlake.plans.load import load_inbox, load_raw, read_quarantine
from gatherlake.sources.dialect import INPUT_DIALECT
from gatherlake.sources.exports import export_csv, read_export
from gatherlake.sources.inbox import Inbox
from gatherlake.sources.raw import RawTables
from tests.support import create_df, land_file, settings, collect_tuples

# Synthetic category records, mapped to their expected parsed rows.
VALID_RECORDS = {
    "1,café,x,y": (1, "café", "x", "y"),
    '2,"a ""q"", b\r\nline", x ,y': (2, 'a "q", b\r\nline', " x ", "y"),
    '3,NA,"null",""': (3, None, None, None),
    '4.5,"back\\",Null,na': (5, "back\\", "Null", "na"),
    '6.0,5" nail,#,\xa0': (6, '5" nail', "#", "\xa0"),
    ",,,": (None, None, None, None),
}

# Intentionally malformed records, mapped to their expected rejection reasons.
INVALID_RECORDS = {
    "7,short": "field_count",
    "8,a,b,c,": "field_count",
    f'9,"{"long " * 2000}\n"': "field_count",
    "ten,a,b,c": "bad_value",
    "1e3,a,b,c": "bad_value",
    "9223372036854775808,a,b,c": "bad_value",
}


def make_venue_record(venue_id="1", name="Hall", rating="4.995"):
    return f"{venue_id},,,,,1.5,,-.5,{name},{rating},,,007,"


def test_bad_records_are_counted_and_quarantined_without_affecting_others(
    spark, tmp_path
):
    records = [
        record
        for pair in zip(VALID_RECORDS, INVALID_RECORDS, strict=True)
        for record in pair
    ]
    land_file(tmp_path / "in/categories/a b+c.csv.gz", records)
    inbox, raw, quarantine = (
        str(tmp_path / name) for name in ("in", "raw", "quarantine")
    )

    report = load_raw(
        spark, inbox, raw, datasets=["categories"], quarantine_dir=quarantine
    )

    assert collect_tuples(report) == [("categories", 6, 6, 7)]
    assert collect_tuples(RawTables(spark, raw)["categories"]) == list(
        VALID_RECORDS.values()
    )
    columns = ("record_no", "file_name", "record_text", "reason")
    assert collect_tuples(read_quarantine(spark, quarantine), *columns) == [
        (record_no, "a b+c.csv.gz", record, INVALID_RECORDS[record])
        for record_no, record in enumerate(records, start=1)
        if record in INVALID_RECORDS
    ]


def test_length_limits_count_characters_and_decimals_are_rounded(spark, tmp_path):
    landed_at = datetime(2025, 3, 9, 2, 30)
    records = [
        make_venue_record(name="é" * 255),
        make_venue_record(name="é" * 256),
        make_venue_record(rating="9.995"),
    ]
    land_file(tmp_path / "venues.csv.gz", records, landed_at)

    load_raw(spark, str(tmp_path), str(tmp_path), datasets=["venues"])

    venues_df = RawTables(spark, str(tmp_path))["venues"]
    assert collect_tuples(
        venues_df, "venue_name", "rating", "lon", "zip", "loaded_at"
    ) == [("é" * 255, Decimal("5.00"), -0.5, "007", landed_at)]


def test_append_keeps_duplicates_and_overwrite_replaces_rows(spark, tmp_path):
    land_file(tmp_path / "venues.csv.gz", [make_venue_record(), make_venue_record()])
    row_counts = []
    for append in (False, True, False):
        load_raw(
            spark, str(tmp_path), str(tmp_path), datasets=["venues"], append=append
        )
        row_counts.append(RawTables(spark, str(tmp_path))["venues"].count())
    assert row_counts == [2, 4, 2]


def test_inbox_ignores_files_of_other_datasets_with_same_prefix(spark, tmp_path):
    group_files = ["groups.csv.gz", "groups_0001.csv.gz"]
    for name in [*group_files, "groups_topics.csv.gz", "groups_topics_0001.csv.gz"]:
        land_file(tmp_path / name, ["1"])
    assert collect_tuples(Inbox(spark, str(tmp_path)).read("groups"), "file_name") == [
        (n,) for n in group_files
    ]


def test_dataset_without_files_loads_as_empty_table(spark, tmp_path):
    report = load_raw(spark, str(tmp_path), str(tmp_path), datasets=["topics"])
    assert collect_tuples(report) == [("topics", 0, 0, 0)]
    assert RawTables(spark, str(tmp_path))["topics"].count() == 0


def test_missing_inbox_raises_before_writing_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_raw(spark, str(tmp_path / "nowhere"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_null_tokens_are_configurable(spark, tmp_path):
    land_file(tmp_path / "categories.csv.gz", ['1,NA,it\'s,"z"'])
    dialect = replace(INPUT_DIALECT, null_tokens=("it's",))
    load_raw(
        spark, str(tmp_path), str(tmp_path), datasets=["categories"], dialect=dialect
    )
    assert collect_tuples(RawTables(spark, str(tmp_path))["categories"]) == [
        (1, "NA", None, "z")
    ]


def test_inbox_handles_mixed_line_endings_and_accounts_for_every_record(
    spark, tmp_path
):
    # Synthetic files with intentional blank lines.
    files = {
        "mixed[1]": 'h\r\n1,a,b,NULL\r\n\r\n2,"x\r\n\n9,y,z,z",b,"c\r"\r\n\n3,a,b,"c\r"\n4,é,b,c',
        "header only": '"two\nlines"\r\n',
        "blank end": "h\n5,a,b,c\n\n",
    }
    (tmp_path / "in/categories").mkdir(parents=True)
    for name, text in files.items():
        content = gzip.compress(text.encode("latin-1"))
        (tmp_path / f"in/categories/{name}.csv.gz").write_bytes(content)

    report = load_inbox(spark, str(tmp_path / "in"), str(tmp_path))

    assert collect_tuples(report) == [
        ("blank end.csv.gz", "categories", 1, 1, 0, 3),
        ("header only.csv.gz", "categories", 0, 0, 0, 0),
        ("mixed[1].csv.gz", "categories", 4, 2, 1, 23),
    ]
    assert collect_tuples(RawTables(spark, str(tmp_path / "raw"))["categories"]) == [
        (1, "a", "b", None),
        (2, "x\r\n\n9,y,z,z", "b", "c\r"),
        (3, "a", "b", "c\r"),
        (4, "é", "b", "c"),
        (5, "a", "b", "c"),
    ]
    rejected_df = read_quarantine(spark, str(tmp_path / "quarantine"))
    assert collect_tuples(
        rejected_df, "file_name", "record_no", "reason", "record_text"
    ) == [
        ("blank end.csv.gz", 2, "field_count", ""),
        ("mixed[1].csv.gz", 2, "field_count", ""),
        ("mixed[1].csv.gz", 4, "field_count", ""),
    ]


@pytest.mark.parametrize("lines_per_batch", ["1", "7", "10000"])
def test_record_parsing_is_independent_of_arrow_batch_size(
    spark, tmp_path, lines_per_batch
):
    rng = random.Random(3)
    fields = ["", "a", '5" x', '""', '"\n"', '"a""\r\n"",\n\nb"', '",\n"""']
    files = {
        f"topics_{file_no}.csv.gz": [
            ",".join(rng.choices(fields, k=rng.randrange(4)))
            for _ in range(20 * file_no)
        ]
        for file_no in range(4)
    }
    for name, records in files.items():
        land_file(tmp_path / name, records, end=rng.choice(["\n", "\r\n"]))
    spark_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": lines_per_batch,
        "spark.sql.files.openCostInBytes": "0",
    }

    with settings(spark, spark_conf):
        result = Inbox(spark, str(tmp_path)).read("topics")
        assert collect_tuples(result, "file_name", "record_no", "record_text") == [
            (name, *entry)
            for name in files
            for entry in enumerate(files[name], start=1)
        ]


@pytest.mark.parametrize("append", [False, True])
def test_failed_load_leaves_table_unchanged(spark, tmp_path, append):
    file = tmp_path / "venues.csv.gz"
    land_file(file, [make_venue_record(venue_id) for venue_id in range(200)])
    load_raw(spark, str(tmp_path), str(tmp_path), datasets=["venues"])
    # Truncate the gzip file to force a read failure.
    file.write_bytes(file.read_bytes()[:-20])

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_raw(
            spark, str(tmp_path), str(tmp_path), datasets=["venues"], append=append
        )

    assert RawTables(spark, str(tmp_path))["venues"].count() == 200


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    df = spark.range(3)
    export_csv(df, export_dir)
    with pytest.raises(Exception, match="made-up outage"):
        export_csv(
            df.filter("assert_true(id < 2, 'made-up outage') IS NULL"), export_dir
        )
    assert collect_tuples(read_export(spark, export_dir, df.schema)) == [
        (0,),
        (1,),
        (2,),
    ]


def test_large_file_is_distributed_across_partitions(spark, tmp_path):
    land_file(
        tmp_path / "venues.csv.gz",
        [make_venue_record(venue_id) for venue_id in range(500)],
    )
    records_df = Inbox(spark, str(tmp_path), bytes_per_task=300).read("venues")
    partition_ids = collect_tuples(records_df.selectExpr("spark_partition_id()"))
    assert len(partition_ids) == 500 and len(set(partition_ids)) > 1


def test_export_overwrites_previous_files_and_writes_standard_csv(spark, tmp_path):
    texts = [" Ÿ ", 'a,"b"', "two\nlines", "return\r", "both\r\n", "back\\", "#", None]
    rows = [
        (text, row_id, datetime(2025, 3, 9, 2, 30)) for row_id, text in enumerate(texts)
    ]
    df = create_df(spark, "name string, id long, at timestamp_ntz", rows)
    export_dir = tmp_path / "export"

    export_csv(df.union(df), str(export_dir))
    export_csv(df.coalesce(1), str(export_dir))

    assert collect_tuples(
        read_export(spark, str(export_dir), df.schema)
    ) == collect_tuples(df)
    (file,) = export_dir.glob("*.csv.gz")
    with gzip.open(file, "rt", encoding="utf-8", newline="") as lines:
        header, *records = csv.reader(lines)
    assert header == ["name", "id", "at"]
    assert records == [
        [text or "NULL", str(row_id), str(ts)] for text, row_id, ts in rows
    ]


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    land_file(tmp_path / "venues.csv.gz", [make_venue_record()])
    for invalid_target in (tmp_path, tmp_path / "venues.csv.gz"):
        with pytest.raises(FileExistsError):
            export_csv(spark.range(1), str(invalid_target))
    assert (tmp_path / "venues.csv.gz").is_file()

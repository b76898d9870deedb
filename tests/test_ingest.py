"""Tests for CSV ingestion from folders. All test data, including the malformed lines, is synthetic."""

import datetime as dt

import pytest

from spotgauge.jobs import archive, ingest
from spotgauge.sources.store import Store

HEADER = "Timestamp,AZ,InstanceType,SpotPrice,OnDemandPrice"
GOOD_LINE = "2024-10-18 06:00:00,north-x-1a,m1,0.25,1"

LINES_AND_REASONS = [
    (GOOD_LINE, None),
    (' 2024-10-18T07:00:00Z ,north-x-1a,"m1, ""big""", 4.1e-02 ,+.5', None),
    (
        '2024-10-18 06:00:00,north-x-1a,"' + 'long, ""quoted"" ' * 5000 + '",0.25,1',
        None,
    ),
    ('2024-10-18 06:00:00,north-x-1a,"m1,0.25,1', "malformed"),
    (GOOD_LINE + ",", "malformed"),
    (HEADER, "bad_time"),
    ("2024-02-30 06:00:00,north-x-1a,m1,0.25,1", "bad_time"),
    ("2024-10-18 24:00:00,north-x-1a,m1,0.25,1", "bad_time"),
    ("2024-10-18 06:00:00,north-x-1a,m1,0.25", "bad_price"),
    ("2024-10-18 06:00:00,north-x-1a,m1,1d,1", "bad_price"),
    ("2024-10-18 06:00:00,north-x-1a,m1,0.25,1e999", "bad_price"),
    ("2024-10-18 06:00:00,north-x-1a,m1,10,20", "price_range"),
    ("2024-10-18 06:00:00,nx1-az1,m1,0.25,1", "no_pool"),
]


def write(folder, file_name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / file_name).write_text("\r\n".join(lines), encoding="utf-8")
    return str(folder / file_name)


def test_each_price_file_is_loaded_once_using_its_own_header(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    write(input_dir, "plain.csv", HEADER, "", *(line for line, _ in LINES_AND_REASONS))
    write(input_dir, "two_times.csv", HEADER + ",updated", GOOD_LINE)
    assert ingest.load_price_folder(spark, str(input_dir), output_dir).count() == 3

    header = '\N{ZERO WIDTH NO-BREAK SPACE} REGION ,"Price, spot",on-demand,Type of Instance,Availability_Zone,Date'
    without_region = ",0.5,2,m2,north-x-1a,2024-10-19 00:00:00"
    write(input_dir, "reordered.csv", header, "West " + without_region, without_region)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "commit", lambda _: 1 / 0)
        ingest.load_price_folder(spark, str(input_dir), output_dir)
    prices = (
        ingest.load_price_folder(spark, str(input_dir), output_dir)
        .orderBy("ts", "line_no")
        .collect()
    )

    assert [(row.line_no, row.region, row.spot_price) for row in prices] == [
        (3, "north-x-1", 0.25),
        (5, "north-x-1", 0.25),
        (4, "north-x-1", 0.041),
        (2, "West ", 0.5),
    ]
    assert prices[2].instance_type == 'm1, "big"'
    store = Store(spark, output_dir)
    rejected = [case for case in LINES_AND_REASONS if case[1]]
    rejected += [(GOOD_LINE, "bad_file"), (without_region, "no_pool")]
    assert sorted(
        store.read(ingest.QUARANTINE).select("line_text", "reason").collect()
    ) == sorted(rejected)
    statuses = dict(
        store.read(ingest.PRICE_FILES).select("file_name", "status").collect()
    )
    assert statuses == {
        "plain.csv": "ok",
        "two_times.csv": "ambiguous",
        "reordered.csv": "ok",
    }


def test_calendars_without_a_date_column_are_reported(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    lines = [' 2025-01-02 ," Fête, ""big"""', "2025-02-30,never", "2025-01-03 08:00:00"]
    write(input_dir, "a.csv", "event_date,event_name", *lines)
    write(input_dir, "b.csv", "title,when", "fair,2025-01-04")
    calendar_df = ingest.load_calendar_folder(spark, str(input_dir), output_dir)
    events_df = calendar_df.orderBy("line_no").select("event_date", "event_name")
    assert events_df.collect() == [
        (dt.datetime(2025, 1, 2), ' Fête, "big"'),
        (dt.datetime(2025, 1, 3, 8), None),
    ]
    files_df = (
        Store(spark, output_dir)
        .read(ingest.CALENDAR_FILES)
        .select("file_name", "status")
    )
    assert dict(files_df.collect()) == {"a.csv": "ok", "b.csv": "no_date_column"}


def test_periods_are_combined_into_a_raw_archive(spark, tmp_path):
    train_path = write(
        tmp_path, "2024.csv", HEADER, GOOD_LINE, "soon,north-x-1a,m1,n/a,1"
    )
    test_paths = [
        write(
            tmp_path,
            "q1.csv",
            "date,az,instance type,spot price,on_demand",
            "2025-01-01,north-x-1b,m1,12.5,",
        ),
        write(
            tmp_path, "q2.csv", HEADER, "2025-04-01T00:00:00.250Z,north-x-1b,m1,0.5,1"
        ),
    ]
    polls = (
        archive.import_prices(spark, train_path, test_paths, str(tmp_path / "data"))
        .orderBy("split", "obs_id")
        .collect()
    )
    assert len({row.obs_id for row in polls}) == 4
    assert [row[1:] for row in polls] == [
        (dt.datetime(2025, 1, 1), "north-x-1", "m1", "north-x-1b", 12.5, None, "test"),
        (
            dt.datetime(2025, 4, 1, microsecond=250_000),
            "north-x-1",
            "m1",
            "north-x-1b",
            0.5,
            1.0,
            "test",
        ),
        (
            dt.datetime(2024, 10, 18, 6),
            "north-x-1",
            "m1",
            "north-x-1a",
            0.25,
            1.0,
            "train",
        ),
        (None, "north-x-1", "m1", "north-x-1a", None, 1.0, "train"),
    ]
    with pytest.raises(ValueError, match="line 3 of 2024.csv"):
        archive.import_prices(
            spark, train_path, test_paths, str(tmp_path / "data"), strict_times=True
        )


def test_import_fails_on_ambiguous_header(spark, tmp_path):
    csv_path = write(tmp_path, "twice.csv", HEADER + ",spot price usd", GOOD_LINE)
    with pytest.raises(ValueError, match="twice.csv: ambiguous"):
        archive.import_prices(spark, csv_path, csv_path, str(tmp_path / "data"))

"""Tests for CSV reading, validation and ingestion. The malformed lines are synthetic."""

import gzip
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from linksieve.errors import UnusableDataError
from linksieve.operators.validation import validate_lines
from linksieve.plans.ingest import DeliveryStore
from linksieve.sources import deliveries, files
from linksieve.sources.tables import SCHEMAS, literal_table
from linksieve.streaming.deliveries import DeliveryIntake

MALFORMED_CSV = """url,label
http://a.example/x,0
"http://b.example/?q=1,2",1
http://c.example/?q=1,2,1
#frag.example, 0

,1
 http://D.example/é ,
url,label
"http://e.example/\\"q\\"",0.5
"http://f.example/unclosed,1
"""


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "week 1+2 100%.csv").write_text(MALFORMED_CSV, encoding="utf-8")
    return folder


def test_read_raw_preserves_headers_and_text(spark, inbox):
    rows = deliveries.read_raw(spark, str(inbox)).collect()
    assert {row.file_name for row in rows} == {"week 1+2 100%.csv"}
    expected_labels = ["label", "0", "1", "2", " 0", "1", None, "label", "0.5", None]
    assert [row["_c1"] for row in rows] == expected_labels


def test_read_labeled_tolerates_malformed_lines(spark, inbox):
    assert deliveries.read_labeled(spark, str(inbox)).drop("file_name").collect() == [
        ("http://a.example/x", 0),
        ("http://b.example/?q=1,2", 1),
        ("http://c.example/?q=1", 2),
        ("#frag.example", 0),
        (None, 1),
        (" http://D.example/é ", None),
        ("url", None),
        ('http://e.example/"q"', None),
        ("http://f.example/unclosed,1", None),
    ]


def test_resolves_columns_by_header_name(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        'Label,source, URL\n1,mail,"a.example/x,y"\n', encoding="utf-8-sig"
    )
    records_df = deliveries.read_labeled(spark, str(csv_path))
    assert records_df.collect() == [("export.csv", "a.example/x,y", 1)]


def test_part_files_take_file_name_from_partition_value(spark, tmp_path):
    file_names = ["a b/c=50%+é.csv"] * 3 + ["007", ""]
    schema = "file_name string, url string, label int"
    input_df = literal_table(spark, schema, file_names, list("vwxyz"), [1] * 5)
    folder = f"{tmp_path}/inbox"
    input_df.write.partitionBy("file_name").option("maxRecordsPerFile", 2).csv(
        folder, header=True
    )
    assert sorted(deliveries.read_labeled(spark, folder).collect()) == sorted(
        input_df.collect()
    )
    line_keys = deliveries.read_lines(spark, folder).drop("line").collect()
    assert len(set(line_keys)) == len(line_keys)
    assert {key.file_name for key in line_keys} == set(file_names)


def test_lines_are_numbered_across_splits(spark, tmp_path, settings):
    lines = [f"{n}{'x' * (n % 50)}" if n % 7 else "" for n in range(2000)] + [
        "y" * 9000,
        "last",
    ]
    (tmp_path / "plain.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "windows.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    settings("spark.sql.files.maxPartitionBytes", "4000")
    settings("spark.sql.files.openCostInBytes", "0")
    lines_df = deliveries.read_lines(spark, str(tmp_path)).drop("part")
    assert sorted(lines_df.collect()) == [
        (file_name, line_no, line)
        for file_name in ("packed.csv.gz", "plain.csv", "windows.csv")
        for line_no, line in enumerate(lines, start=1)
    ]


def test_validation_assigns_first_matching_status(spark):
    expected = {
        "  ": ("blank", None, None),
        "\t": ("malformed", None, None),
        '"a"b,1': ("malformed", None, None),
        ",1,2": ("malformed", None, None),
        '" ",bad': ("no_url", None, None),
        "url,label": ("bad_label", None, None),
        "a,01": ("bad_label", None, None),
        "a,": ("bad_label", None, None),
        ' #a ," 1"': ("ok", " #a ", 1),
        r'"a,\"b\"\c",0': ("ok", r'a,"b"\c', 0),
    }
    lines = ["first line,1", *expected]
    key_columns = ["f.csv"] * len(lines), range(1, len(lines) + 1)
    validated_rows = validate_lines(
        literal_table(spark, SCHEMAS["url_csv_lines"], *key_columns, lines)
    ).collect()
    assert {
        row.line: (row.status, row.url, row.label) for row in validated_rows
    } == expected


def test_load_resumes_after_crash_without_data_loss_or_duplicates(
    spark, inbox, tmp_path, crash
):
    store = DeliveryStore(spark, f"{tmp_path}/store")

    def load():
        store.load(deliveries.read_lines(spark, str(inbox)))

    load()
    (inbox / "later.csv").write_text(
        "url,label\nsame.example,1\nsame.example,1\noops\n"
    )
    with crash(files, "publish"):
        load()
    assert store.lines().count() == 10
    load()
    load()

    assert Counter(row.url for row in store.accepted().collect()) == {
        "http://a.example/x": 1,
        "http://b.example/?q=1,2": 1,
        "#frag.example": 1,
        "same.example": 2,
    }
    quarantined = store.quarantine().collect()
    assert len(quarantined) == 8
    assert ("later.csv", "", 4, "malformed", "oops") in quarantined


def test_same_file_name_in_different_folders_is_ingested_separately(spark, tmp_path):
    store = DeliveryStore(spark, f"{tmp_path}/store")
    for month in ("2025 01", "2025 02"):
        folder = tmp_path / "in box" / month
        folder.mkdir(parents=True)
        (folder / "urls.csv").write_text("url,label\na.example,1\n")
        store.load(deliveries.read_lines(spark, f"{tmp_path}/in box/"))
    file_names = sorted(row.file_name for row in store.accepted().collect())
    assert file_names == ["2025 01/urls.csv", "2025 02/urls.csv"]


def test_incremental_load_ingests_only_appended_lines(spark, inbox, tmp_path):
    store = DeliveryStore(spark, f"{tmp_path}/store")
    for text in ("url,label\na.example,1\n", "url,label\na.example,1\nb.example,0\n"):
        (inbox / "growing.csv").write_text(text)
        store.load(deliveries.read_lines(spark, str(inbox)))
    appended_df = store.lines([1]).select("file_name", "line_no", "url")
    assert appended_df.collect() == [("growing.csv", 3, "b.example")]


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path, settings):
    urls = [f"site{n}.example" for n in range(3000)]
    (tmp_path / "urls.csv").write_text(
        "url,label\n" + "".join(f"{url},1\n" for url in urls)
    )
    settings("spark.sql.files.openCostInBytes", "0")
    settings("spark.sql.files.maxPartitionBytes", "5000")
    lines_df = deliveries.read_lines(spark, f"{tmp_path}/urls.csv")
    settings("spark.sql.files.maxPartitionBytes", "7000")
    store = DeliveryStore(spark, f"{tmp_path}/store")
    store.load(lines_df)
    assert sorted(store.accepted().select("line_no", "url").collect()) == list(
        enumerate(urls, 2)
    )


def test_resolves_column_order_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("url,label\na.example,1\n")
    (tmp_path / "b.csv").write_text("label,url\n0,b.example\n")
    records = sorted(deliveries.read_labeled(spark, str(tmp_path)).collect())
    assert records == [("a.csv", "a.example", 1), ("b.csv", "b.example", 0)]


@pytest.mark.parametrize("header", ["address,label", "url,label,URL", ""])
def test_invalid_header_raises_error_with_file_name(spark, inbox, header):
    (inbox / "faulty.csv").write_text(f"{header}\na.example,1\n")
    with pytest.raises(UnusableDataError, match="faulty.csv"):
        deliveries.read_labeled(spark, str(inbox))


def test_infers_narrowest_common_type_for_extra_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "url,label,rank.n,seen,mixed\na,1,1,2025-01-06 01:00:00,7\n"
    )
    (tmp_path / "b.csv").write_text(
        "seen,mixed,label,url,rank.n,id,none\n"
        "2025-01-06T02:00:00.5+02:00,2025-01-06T02:00:00Z,0,b,0.5,3000000000\n"
    )
    df = deliveries.read_all_columns(spark, str(tmp_path))
    midnight = datetime(2025, 1, 6, tzinfo=UTC)

    assert ", ".join(map(" ".join, df.dtypes)) == (
        "url string, label int, id bigint, mixed string, none string, rank.n double, seen timestamp"
    )
    assert [tuple(row.values()) for row in df.orderBy("url").toArrow().to_pylist()] == [
        ("a", 1, None, "7", None, 1.0, midnight.replace(hour=1)),
        (
            "b",
            0,
            3 * 10**9,
            "2025-01-06T02:00:00Z",
            None,
            0.5,
            midnight + timedelta(seconds=0.5),
        ),
    ]


def test_readers_handle_unclosed_quotes_and_carriage_returns_consistently(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "edge.csv").write_bytes(b'url,label\r\n"abc\\\n"\na\rb,1\r\n')
    folder = f"{tmp_path}/in"
    raw_rows = deliveries.read_raw(spark, folder).drop("file_name").collect()
    labeled_rows = deliveries.read_labeled(spark, folder).drop("file_name").collect()
    job = DeliveryIntake(spark, f"{tmp_path}/job")

    assert raw_rows == [("url", "label"), ("abc\\", None), (None, None), ("a\rb", "1")]
    assert labeled_rows == [("abc\\", None), (None, None), ("a\rb", 1)]
    assert job.catch_up(deliveries.stream_lines(spark, folder)).collect() == [
        ("edge.csv", 1, 0, 2)
    ]
    assert [row.url for row in job.records.accepted().collect()] == ["a\rb"]

"""Small synthetic input tables with edge-case rows and skewed keys, for use in tests."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from linksieve.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2025, 1, 6, tzinfo=UTC)
FIRST_URL_ID = 5_000_000_000
HOT_URL = "http://verify.prize.invalid/login"

EDGE_CASE_URLS = [
    None,
    "",
    "://",
    " \tHTTP://Login.Example.com/a_b?x=1&x=2\r\n",
    "#frag.example,with,commas",
    "https://münchen.example/\N{ARABIC-INDIC DIGIT FOUR}/\N{WRAPPED PRESENT}",
    "http://BAN\N{KELVIN SIGN}.example/%20x/lo\N{ZERO WIDTH SPACE}gin",
    "http://long.invalid/" + "login/verify/" * 2500,
]
# Deliberately corrupted CSV lines.
EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    "\t",
    "url,label",
    "# a note",
    "#frag.example,0",
    ",1",
    " ,0",
    '"",1',
    "a.example,",
    "a.example",
    "a.example/?q=1,2,1",
    '"a.example/?q=1,2",1',
    '"a.example/?q=\\"x\\",y",0',
    '"a.example\\path\\\\x",0',
    '"a.example/unclosed,1',
    'a"b.example,1',
    'a.example,"1"',
    "a.example, 1 ",
    "a.example,+1",
    "a.example,01",
    "a.example,0.5",
    "a.example,2147483648",
    "a.example,\N{ARABIC-INDIC DIGIT ONE}",
    "a.example,bad",
    '"' + "long.example/," * 3000 + '",1',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_WORDS_BY_LABEL = {
    0: ["news", "docs", "wiki", "blog", "shop", "maps", "bank", "login"],
    1: ["login", "verify", "prize", "free", "bank", "account", "php", "news"],
}


def table(name, rows):
    """Build an Arrow table from tuples using the named input table's declared schema."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder, tables):
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, table_path(folder, name))
    return str(folder)


def generate_examples(rng, n):
    """Generate ``(url, label)`` pairs whose URL tokens predict most of the labels."""
    examples = []
    for _ in range(n):
        label = int(rng.random() < 0.35)
        words = rng.choices(_WORDS_BY_LABEL[label], k=rng.randint(1, 4))
        url = f"http://site{rng.randrange(40)}.example/{'-'.join(words)}?id={rng.randrange(10**6)}"
        examples.append((url, label if rng.random() < 0.9 else 1 - label))
    return examples


def _generate_edge_case_examples(rng, n):
    examples = generate_examples(rng, n) + [
        (HOT_URL, int(i % 9 > 0)) for i in range(n // 2)
    ]
    examples += [
        (url, label) for url in EDGE_CASE_URLS for label in (0, 1, None, 2, -1)
    ]
    return rng.sample(examples, len(examples))


def _random_boundary_timestamp(rng, days):
    """Return a timestamp on the hour or one microsecond before it, to test window boundaries."""
    return START_TIME + timedelta(
        hours=rng.randrange(24 * days), microseconds=-rng.randrange(2)
    )


def _randomly_nullify(rng, value):
    return None if rng.random() < 0.05 else value


def labeled_urls(examples):
    rng = random.Random(1)
    rows = []
    for index, (url, label) in enumerate(examples):
        added_at = _random_boundary_timestamp(rng, 21) + timedelta(
            weeks=rng.choice([0] * 20 + [6, 6, -3000])
        )
        feed = _randomly_nullify(rng, rng.choice(["crawl", "Crawl", "trap", ""]))
        rows.append(
            (FIRST_URL_ID + index, url, label, feed, _randomly_nullify(rng, added_at))
        )
    return table("labeled_urls", rows)


def _random_url_id(rng):
    return FIRST_URL_ID + (0 if rng.random() < 1 / 3 else rng.randrange(-10, 60))


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_csv_lines(rng):
    def generate_valid_lines(n):
        return [f"{url},{label}" for url, label in generate_examples(rng, n)]

    lines_by_file = {
        "clean.csv": generate_valid_lines(150) + [f"{HOT_URL},1"] * 20,
        "edited by hand+50%.csv": generate_valid_lines(50) + EDGE_CASE_CSV_LINES,
        "header_only.csv": [],
        "blank.csv": ["", " "],
        "numbers.csv": ["1,3000000000", "-2,+7"],
        "decimals.csv": ["1e3, 1", ".5,99999999999999999999"],
    }
    return [
        (file_name, line_no, line)
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(["url,label", *lines], start=1)
    ]


def _generate_updates(rng):
    rows = []
    for update_id, (url, label) in enumerate(_generate_edge_case_examples(rng, 80)):
        change_type = rng.choice(
            ["set"] * 8 + ["remove", "remove", "hold", "SET", None]
        )
        decided_at = START_TIME + timedelta(days=rng.randrange(21))
        rows.append(
            (
                update_id,
                _random_url_id(rng),
                change_type,
                url,
                label,
                decided_at,
                _random_boundary_timestamp(rng, 21),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_requests(rng):
    rows = []
    for request_id, (url, _) in enumerate(
        _generate_edge_case_examples(rng, 150), start=2**40
    ):
        client_id = _randomly_nullify(
            rng, rng.choice([7, request_id, rng.randrange(20)])
        )
        rows.append(
            (
                request_id,
                url,
                client_id,
                _randomly_nullify(rng, _random_boundary_timestamp(rng, 3)),
                _random_boundary_timestamp(rng, 3),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_scans(rng):
    rows = []
    for scan_id in rng.sample(range(10_000), 700):
        detector = rng.choice(
            ["fine", "fine", "votes", "Votes", "wide", "quiet", "benign", None]
        )
        label = 0 if detector == "benign" else int(rng.random() < 0.3)
        score = rng.gauss(label, 1)
        prediction = 0 if detector == "quiet" else int(score > 0.5)
        if detector in ("votes", "Votes"):
            score = float(math.floor(score))
        if detector == "wide":
            score *= 10.0 ** rng.randint(-300, 300)
        if rng.random() < 0.1:
            score = rng.choice([None, math.nan, math.inf, -math.inf, 0.0, -0.0])
        if rng.random() < 0.1:
            label, prediction = rng.choice(
                [(None, 1), (2, 0), (label, None), (label, -1)]
            )
        scored_at = START_TIME + timedelta(
            days=rng.randrange(21), microseconds=rng.choice([-1, 0, 1])
        )
        url_id = _randomly_nullify(rng, _random_url_id(rng))
        rows.append(
            (
                scan_id,
                url_id,
                detector,
                label,
                score,
                prediction,
                _randomly_nullify(rng, scored_at),
            )
        )
    return [*rows, (-1, FIRST_URL_ID, "scoreless", 1, None, 1, START_TIME)]


def replace_event_times(tables, timestamps):
    """Return the tables with event times from ``timestamps``, keeping duplicate rows identical."""
    event_time_columns = {
        "labeled_urls": "added_at",
        "url_requests": "requested_at",
        "detector_scores": "scored_at",
    }
    updated_tables = {}
    for name, column in event_time_columns.items():
        arrow_table = tables[name]
        event_times = [
            timestamps[key % len(timestamps)] for key in arrow_table[0].to_pylist()
        ]
        column_index = arrow_table.schema.get_field_index(column)
        updated_tables[name] = arrow_table.set_column(
            column_index, column, pa.array(event_times, _ARROW_TYPES["timestamp"])
        )
    return tables | updated_tables


def build_tables():
    rng = random.Random(0)
    word_bags = [
        None,
        [],
        [None],
        ["", "", " "],
        ["", "a", "A", None],
        ["ａ", "\U0001f381"],
    ] * 2
    texts = [None, "", " ", " a  b ", "a\tb\nc  d"]
    audit_examples = _generate_edge_case_examples(rng, 80)
    return {
        "labeled_urls": labeled_urls(_generate_edge_case_examples(rng, 300)),
        "audit_urls": table(
            "audit_urls", [(index, *row) for index, row in enumerate(audit_examples)]
        ),
        "url_csv_lines": table("url_csv_lines", _generate_csv_lines(rng)),
        "label_updates": table("label_updates", _generate_updates(rng)),
        "url_requests": table("url_requests", _generate_requests(rng)),
        "detector_scores": table("detector_scores", _generate_scans(rng)),
        "word_bags": table("word_bags", enumerate([*word_bags, ["stuffed"] * 50])),
        "documents": table("documents", enumerate(texts)),
    }

"""Hard input for the jobs. All rows here, the damaged lines and texts included, are made up for the tests."""

from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillworks.sources.tables import SCHEMAS

INT64_MAX = 2**63 - 1
NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_PARTITION_VALUES = [
    "nul\0byte",
    "/" * 80,
    "/" * 81,
    "long " * 60,
    "__HIVE_DEFAULT_PARTITION__",
]

ORDERS = [
    *[(1, "2024-07-01 10:00:00", 1, "COMPLETE")] * 3,
    *[(2, "2024-08-31", 1, "CLOSED")] * 2,
    (10, "2024-07-32 10:00:00", 2, "COMPLETE"),
    (11, "2024-02-29 23:59:59", 2, "COMPLETE"),
    (12, "2023-02-29 00:00:00", 3, "PENDING"),
    (13, "0000-01-01 00:00:00", 3, None),
    (14, None, None, "COMPLETE"),
    (15, "", 4, ""),
    (16, "01-08-2024", None, " CLOSED"),
    (17, "2024-7-01", 4, "Closed"),
    (18, " 2024-07-01", 5, "HOLD/STOCK=50%"),
    (19, "2024-10-31T08:00", 5, 'say "hi", \\n\tthere '),
    (20, "2025-01-01 24:00:00", 6, "PENDING"),
    (21, "2024-08-01\r\n", 6, "two\nlines\r"),
    (22, "2024-07-01 09:00:00", 1, None),
    (23, "2024-11-30 12:00:00", None, "COMPLETE"),
    (24, "2024-12-30", 7, "007"),
    (25, "2024-03-10 02:30:00", 7, "#réglé 🏕"),
    (26, "20", 8, "COMPLETE"),
    (27, "2024-09-08", 8, "null"),
    *(
        (30 + n, f"2024-09-1{n}", 8, status)
        for n, status in enumerate(EDGE_CASE_PARTITION_VALUES)
    ),
    (-5, "2024-07-04", -1, "AUTO_COMPLETE"),
    (INT64_MAX, "2024-07-01 10:00:00", INT64_MAX, "PENDING_CREDIT"),
]

ITEMS = [
    *[(1, 1, 1, 2, 19.98, 9.99)] * 2,
    (2, 1, 2, 1, 19.98, 19.98),
    (3, 1, 2, 3, 0.5, 200.0),
    (4, 2, 1, -1, -0.5, 0.5),
    (5, 2, 2, -2, -1234.5, 200.0),
    (6, 11, 3, 0, 0.0, 200.01),
    (7, 11, None, None, None, None),
    (8, None, 3, 20, 2.5, 200.0),
    (9, None, 1, 21, 1.5, 0.07),
    (10, 99, 99, 1234567, 131072.125, 999999.0),
    (11, 12, 4, None, None, 300.0),
    (12, 14, 4, 1, -0.0, None),
    (13, 22, 5, -(2**31), -0.004, 0.1),
    (14, 22, 5, 7, -131072.125, 0.1),
    (15, 24, 5, 2**31 - 1, 0.95, 0.1),
    (-16, 1, 8, 1, 3.5, 3.5),
    (INT64_MAX - 1, INT64_MAX, 1, 1, 9.99, 9.99),
    (INT64_MAX, INT64_MAX, 6, 1, 0.01, 0.01),
]

PRODUCTS = [
    (
        1,
        1,
        "  o'Neil's \"big\" Tent, in/out ",
        "line one\nline two\\",
        "10.00",
        "https://a.example/x/t.png",
    ),
    (2, 1, "Straße éCLAIR-mix", "", " 8 ", "http://b.example?x=/y.z?w"),
    (3, 1, "", None, "7.99", "b.example//pic"),
    (4, 1, None, "x" * 30_000, "10.0", ""),
    (5, 2, "\ttab\u00a0space 🏕", " ", "0", None),
    (6, None, "ßig  gap", "\r\n", "999999999.99", "a/b://c/d.tar.gz."),
    (7, 1, "Mat", "m", "8.00", "?"),
    (8, 3, "Pot", "p", "9,99", "https://é🏕.example/"),
    (9, 3, "Pan", "p", "1234567890", "://"),
    (10, 3, "Cup", "c", "5.\n", "x.jpg?\n"),
    (11, 2, "Rug", "r", "0.00", "12345678/9"),
    (12, 1, "Bag", "b", "10.01", "1234567/"),
    (13, 4, "Box", "b", None, "."),
    (14, 4, "Lid", "l", "-3", "/"),
    (15, 4, "Peg", "p", "5\n", "a.b/c"),
]

DETAILS = [
    '{"channel":"web","attempt":1,"refund":2,"gift":true,"tags":["a",1,null,["b"]],"ship":{"carrier":"X","boxes":2}}',
    ' { "attempt" : "1", "refund" : "2.5", "channel" : 5, "tags" : "a", "ship" : [1] } ',
    '{"attempt":1.0,"refund":-1.5e2,"ship":{"boxes":"2","carrier":null},"Channel":"app"}',
    '{"ch\\u0061nnel":"caf\\u00e9 \\"1\\" \\\\","attempt":9223372036854775807,"tags":[],"":null,"a.b":{}}',
    '{"attempt":9223372036854775808,"refund":123456789012345678901234567890,"note":"12345678901234567890"}',
    '{"channel":"web"} trailing',
    '{"channel":"web"},{"channel":"app"}',
    '{"channel":"web"}]',
    '{"channel":"web","attempt":01}',
    "{'channel':'web'}",
    '{"channel":"we',
    "{}",
    "[]",
    "7",
    "null",
    'two\r\nlines, "quoted" \\',
    "",
    None,
]

_ARRIVAL_TIME = datetime(2024, 11, 3, 6, 30)
UPDATES = [
    *[
        (
            1,
            "COMPLETE",
            1,
            1,
            "2024-07-01 10:00:00",
            datetime(2024, 11, 3, 5, 30),
            _ARRIVAL_TIME,
            DETAILS[0],
        )
    ]
    * 2,
    (
        2,
        None,
        None,
        1,
        None,
        datetime(2024, 11, 3, 5, 29, 59, 999999),
        _ARRIVAL_TIME,
        None,
    ),
    (
        3,
        "CLOSED",
        1,
        2,
        "2024-08-31",
        datetime(2024, 3, 10, 2, 30),
        _ARRIVAL_TIME,
        None,
    ),
    (
        4,
        "CLOSED",
        1,
        2,
        "2024-08-31",
        datetime(2024, 3, 10, 7, 0, 0, 1),
        _ARRIVAL_TIME,
        None,
    ),
    (5, "CLOSED", 1, 2, "2024-08-31", None, _ARRIVAL_TIME, None),
    (6, "COMPLETE", None, 14, None, None, _ARRIVAL_TIME, None),
    (
        7,
        None,
        4,
        15,
        "",
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        _ARRIVAL_TIME,
        None,
    ),
    (
        8,
        "",
        9,
        50,
        "2024-01-01 23:59:60",
        datetime(2024, 11, 3, 6, 30),
        _ARRIVAL_TIME,
        None,
    ),
    (
        9,
        " A/B=1% ",
        None,
        50,
        "2024-01-01 24:00:00",
        datetime(2024, 11, 3, 6, 30),
        _ARRIVAL_TIME,
        None,
    ),
    (
        10,
        "007",
        9,
        51,
        "0000-01-01 00:00:00",
        datetime(2024, 11, 3, 23, 59),
        _ARRIVAL_TIME,
        None,
    ),
    *(
        (20 + n, status, 9, 52, None, _ARRIVAL_TIME, _ARRIVAL_TIME, None)
        for n, status in enumerate(EDGE_CASE_PARTITION_VALUES)
    ),
    *(
        (
            100 + n,
            "PENDING",
            9,
            60 + n % 3,
            "2024-03-10 02:30:00",
            datetime(2024, 1, 1, n),
            _ARRIVAL_TIME,
            details,
        )
        for n, details in enumerate(DETAILS)
    ),
]

_RAW_LINES = {
    "orders": [
        "1,2024-07-01,7,CLOSED",
        "1,2024-07-01,7,CLOSED",
        "01,,,",
        '"2","a,b","+7","say ""hi"""',
        '"","","",""',
        "3, d ,-0, CLOSED",
        " 4,d,7 ,x",
        "9223372036854775808,d,-9223372036854775808,x",
        "5,d",
        "6,d,7,CLOSED,extra",
        "6,d,7,CLOSED,",
        '7,"open,7,x',
        '8,in"side,7,x',
        '9,"early"x,7,x',
        '9, "late",7,x',
        "#10,back\\slash,1.0,\t🏕",
        '11,"ends in \\",٣,"""quoted"""',
        "order_id,order_date,customer_id,order_status",
        ",,,",
        "\t",
        "  ",
        "",
    ],
    "order_items": [
        "1,1,1,2,19.98,9.99",
        "2,1,1,-2,-5,+7",
        "3,01,1,1,0.005,.5",
        "4,99,1,2147483648,5.,1e3",
        "5,99,1,999999999,999999999.99,NaN",
        "6,3,1,1,1" + "0" * 40 + ",1f",
        '"7","3","1","1","1.50","1,50"',
        "8,3,1,1,1.50",
        "9,3,1,1,1.50,1.50,",
        '10,"3,1,1,1.50,1.50',
        ",,,,,",
        "",
    ],
    "products": [
        '1,2,"Tent, 2"" pole","a\\b\t é",24.50,https://a.example/t.png',
        "1,, Mat ,,,",
        '+3,-4,"",""," 7 ",""',
        ",2,Pot,p,5,u",
        "4,x,Pot,p,5,u",
        "5,2,Pot,p,n/a,u",
        "6,2,Pot,p, ,u",
        "7,2,Pot,p,5.123,u",
        "8,2,Pot,p,5",
        '9,2,Pot 2" wide,p,5,u',
        '10,2,Long,"' + 'word, ""x"" ' * 3000 + '",5,u',
        " ",
        "",
    ],
    "notes": ["1,2,3,CLOSED"],
}
_FOLDER_LINES = [
    (folder, "drop-0.csv", line)
    for folder, lines in _RAW_LINES.items()
    for line in lines
]
CSV_LINES = [(line_id, *line) for line_id, line in enumerate(_FOLDER_LINES)]

EMPLOYEES = [
    (1, "o'bel-VEK 3rd", None, "Sales", "NY", 9000, 50),
    (2, "LIse ßeta", 1, "Sales", "NY", 8500, 30),
    (3, "éli  Li\t𠀋x", 1, "Sales", "ny", 8500, 30),
    (4, "", 2, "Sales", "CA", 8499, None),
    (5, None, 2, "Sales", "CA", None, 30),
    (6, "Ann", 2, "Sales", "CA", None, 50),
    (7, "Ann", 5, "sales", None, 100, None),
    (8, "Self", 8, None, None, 100, 40),
    (9, "Under Self", 8, None, "AZ", -250, 40),
    (10, "Ring A", 11, "", "AZ", 0, 20),
    (11, "Ring B", 12, "", "AZ", 1, 21),
    (12, "Ring C", 10, "", "NY", 10**12, 22),
    (13, "Under Ring", 12, "Solo", "TX", None, None),
    (14, "Further Under", 13, "Even", "WA", 8000, 33),
    (15, "Orphan", 999, "Even", "WA", 9000, 33),
    (INT64_MAX, "Under Orphan", 15, None, "NY", 250, 18),
]

SCORES = [
    *[("Ann", "English", 10, 20, 30)] * 2,
    ("Ann", "English", 45, None, None),
    ("Ann", "History", None, None, None),
    ("ann", "english", 50, 60, None),
    (None, "Music", 0, 100, 101),
    ("Bo", None, 70, 70, -3),
    ("Bo", "Algebra", 40, 50, None),
    ("Bo", "Biology", 40, 50, None),
    *(("Cy", "Algebra", n * 7 % 50, n * n % 31, n * 3) for n in range(12)),
    *(("Di", "Biology", n, 3 * n + 1, 50 - n) for n in range(10)),
    *(("Ed", "Drawing", n, n * n, n) for n in range(9)),
]

PROFILES = [
    (1, None, None, None, None, None, None, None, None),
    (2, "", "", [], [], [], [], [], []),
    (
        3,
        'É"va\n',
        "🏕",
        ["b", None, "Korvo", "b", None, "", "Korvo", "🏕", "\uffee"],
        [("hair", None), ("Hair", "red"), ("last_name", "Old"), ("", "")],
        [5, None, 7, 5, 9],
        [None, 8, 7, 6],
        [[1, None], [], [2]],
        [
            {"question": 2, "choice": "a"},
            None,
            {"question": None, "choice": "b"},
            {"question": 2, "choice": None},
        ],
    ),
    (4, "Al", None, [None], [("hair", "")], [None], [3, 3, None], [[1], None], [None]),
    (
        5,
        "Bo",
        "B",
        ["korvo", "b"],
        [("hair", None)],
        [100, 1],
        [98],
        [[]],
        [{"question": None, "choice": None}],
    ),
    (
        6,
        "Cy",
        "C",
        ["b"],
        None,
        [101],
        None,
        None,
        [{"question": 1, "choice": "x"}] * 2,
    ),
    (7, "Di", "D", None, [("eye", "grey")], None, [0], [None], None),
    (8, "Ed", "E", ["Korvo"], [], [], [None], [[3]], []),
    (9, "Fi", "F", ["a"], [], [0, 2, 1, 2], [2, 1, 0, 4, 5], [[3]], []),
]

_STREETS = [
    "5 Stavel St",
    "1 Rd Rd",
    "2 MainSt",
    "3 Main St.",
    "4 Main Rd\n",
    "4 Main ST",
    "St",
    "",
    None,
]
_LABELS = [None, "", "N/A", "n/a", "A-1"]
_WEIGHTS = [None, NAN, -1.0, 0.0, INFINITY]
_DAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

EDGE_CASE_TABLES = {
    "retail_orders": ORDERS,
    "order_items": ITEMS,
    "products": PRODUCTS,
    "order_updates": UPDATES,
    "csv_lines": CSV_LINES,
    "addresses": [(1, street, None) for street in _STREETS * 2],
    "parcel_checks": [
        (INT64_MAX - n // 2, ["sun", "Sun", None, "tue ", "sat"][n % 5], *readings)
        for n, readings in enumerate(product(_LABELS, _LABELS, _WEIGHTS, _WEIGHTS))
    ],
    "day_names": [(day[:3].lower(), day) for day in _DAYS],
    "employees": EMPLOYEES,
    "test_scores": SCORES,
    "student_profiles": PROFILES,
}

# Each column group is set to a single hot key on a third of the rows. "*" duplicates an entire row instead.
_SKEW_COLUMNS = {
    "retail_orders": ["*", ["customer_id", "order_status"]],
    "order_items": [["order_id"], ["product_id"]],
    "products": [["category_id", "price"]],
    "order_updates": ["*", ["order_id"]],
    "employees": [["dept", "salary", "age"], ["manager_id", "dept"]],
    "test_scores": ["*"],
}


def write_skewed_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables, adding skew so that each hot key or duplicated row makes up a third of its table."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        # Rows that share an id are duplicates and must stay identical, so index by id rather than by position.
        id_indices = (
            table.column(0)
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_pylist()
        )
        for bucket, columns in enumerate(_SKEW_COLUMNS.get(name, [])):
            template_row = rows[id_indices.index(300 + bucket)]
            hot_values = (
                dict(template_row)
                if columns == "*"
                else {column: template_row[column] for column in columns}
            )
            rows = [
                row | hot_values if id_index % 3 == bucket else row
                for id_index, row in zip(id_indices, rows)
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)

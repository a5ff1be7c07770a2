"""Small synthetic input tables sampled from pools of edge-case values."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

DAYS = [
    date.fromisoformat(day)
    for day in (
        *(
            "2023-12-27",
            "2023-12-28",
            "2023-12-31",
            "2024-01-01",
            "2024-02-01",
            "2024-02-21",
        ),
        *(
            "2024-02-25",
            "2024-02-27",
            "2024-02-28",
            "2024-02-29",
            "2024-03-01",
            "2024-03-02",
        ),
    )
]
CUSTOMERS = ["hot", "hot", "hot", "a", "A", " a", "", None]
BAD_DAYS = [
    None,
    "",
    " ",
    "20240230",
    "2024011",
    "20240229 ",
    "20240229\n",
    "00000101",
    "00010101",
]
BAD_DAYS += [
    "18991231",
    "99991231",
    "２０２４０２２９",
    "a/b=c%2F+:",
    "null",
    "2024-02-29",
    "${x}'\\",
]
BAD_DATES = [
    None,
    "",
    "2024-2-9",
    "2024-02-30",
    "2024/02/29",
    "20240229",
    "2024-02",
    "2024",
    "007",
]
BAD_DATES += [
    "0999-01-01",
    "2024-02-29 08:30:00",
    "D+1",
    "promoção",
    "2024-0229",
    "..",
    "_x",
]
BAD_MONTHS = [
    None,
    "",
    "202413",
    "20241",
    "2024-01",
    "000001",
    "190001",
    "202302",
    "202404",
]
BAD_PARTS = [
    ("2024", "2", "29"),
    ("2024", "02", "2"),
    ("2024", "02", ""),
    (None, "02", "29"),
]
BAD_PARTS += [
    ("2024", "02", None),
    ("2024", "02", "30"),
    ("202", "402", "29"),
    ("0000", "01", "01"),
]
BAD_PARTS += [
    ("2024", "01", "a/b"),
    ("2024", "1", "01"),
    ("2024/02", "2", "9"),
    ("0001", "01", "01"),
]
BAD_PARTS += [
    ("2024", "01", day) for day in (" ", "null", "é%41+", "x\n", "1.50", "*[a]{b}")
]

TABLES = [f"db.t{number}" for number in range(12)]
KEY_LISTS = [
    [("anomesdia", "string")],
    [("data", "STRING")],
    [("year", "int"), ("month", "INT"), ("day", "int")],
    [("anomes", "string")],
    [("year", "string"), ("month", "string")],
    [("ano", "bigint")],
    [("year", None)],
    [("taxa", "decimal(6,2)")],
    [("anomesdia", "string"), None],
    [],
    None,
]
GOOD_SPECS = [f"anomesdia={day:%Y%m%d}" for day in DAYS[5:]] + [
    f"data={day}" for day in DAYS[7:]
]
GOOD_SPECS += [
    "year=2024/month=02/day=29",
    "year=2024/month=03/day=01",
    "anomes=202402",
]
GOOD_SPECS += [
    "anomes=202310",
    "anomes=202403",
    "year=2023/month=12",
    "ano=2023",
    "year=2024",
]
BAD_SPECS = [
    "",
    "=",
    "plain",
    "anomesdia=20240230",
    "ANOMESDIA=20240229",
    "data=2024-1-5",
    "ano=9",
]
BAD_SPECS += [
    "ano=10",
    "ano=+11",
    "ano=99999999999999999999",
    "taxa=1.50",
    "taxa=1.5",
    "taxa=-0",
]
BAD_SPECS += [
    "taxa=1e3",
    "taxa=NULL",
    "taxa=",
    "k=__HIVE_DEFAULT_PARTITION__",
    "k=a%2Fb%2541+%e9%",
]
BAD_SPECS += [
    "k=a=b//x",
    "year=2024/month=3/day=1",
    "Year=2024/MONTH=001",
    "year=2024/day=31",
]
BAD_SPECS += [
    "x=1/year=1/year=2024/month=13",
    "year=1000/month=01/day=01",
    "year=9999",
    "year=",
]
BAD_SPECS += [
    "dt_anomes=2024-1",
    "anomesdia=09990101",
    "anomesdia=20240229\n",
    "my_year=2024",
]
LAGS = [None, 0, 0, 1, 1, 2, -1]
EXTREME_LAGS = [2**31 - 1, -(2**31)]
BOUNDS = [
    None,
    "190001",
    "202401",
    "20240131",
    "20240301",
    "20240230",
    "",
    "2024-01",
    "099901",
]
TEMPLATES = [
    None,
    None,
    "",
    "  ",
    "\t SELECT '{anomesdia}{ano}', {4}, {{data}} FROM db.t1 ; ;;\n",
    "SELECT {canal}, {mes} -- {Year} {_x1} {1x}",
    "SELECT '{year}/{month}/{day} {anomes}' FROM t2 ",
]
TIMES = [
    "2024-02-29T23:59:59+00:00",
    "2024-02-29T22:30:00-03:00",
    "2024-03-10T02:30:00+00:00",
]
TIMES += [
    "2024-03-01T05:45:00+05:30",
    "2024-02-30T00:00:00+00:00",
    "2024-02-29T23:59:59Z",
    "",
    None,
]
TIMES += [
    "2024-02-29 23:59:59+00:00",
    "2024-02-29T23:59:59.5+00:00",
    "2024-02-29T25:00:00+00:00",
]
MESSAGES = [
    "Try 1 of 22",
    "Try 333 of 4\n\tat line 5",
    'ação ✔ "x"',
    "\nlate",
    "٣",
    "",
    None,
]
MALFORMED_LOGS = [
    "",
    "null",
    "[",
    '{"level": "ERROR"}',
    '[{"level": "ERROR"}] x',
    "[null]",
]
MALFORMED_LOGS += [
    '[{"level": "ERROR"}, 1]',
    "[{'level': 'ERROR'}]",
    '[[{"level": "ERROR"}]]',
]
MALFORMED_LOGS += [
    '[{"level": "ERROR"}], []',
    '[{"level": "ERROR"}]]',
    '[{"level": "ERROR"}, ""]',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return (
        _sources(rng)
        | _generate_catalog(rng)
        | {"job_configs": _generate_jobs(rng)}
        | _generate_history(rng)
    )


def _sources(rng: random.Random) -> dict[str, list]:
    choice = rng.choice

    def generate_rows(count, make_values, make_key, bad_keys):
        rows = []
        for index in range(count):
            day = choice(DAYS)
            key = bad_keys[index] if index < len(bad_keys) else make_key(day)
            delay = timedelta(hours=choice([-30, 0, 5, 5, 24, 27, 48, 96, 900]))
            ingested_at = datetime(day.year, day.month, day.day) + delay
            row = (
                *make_values(),
                *(key if isinstance(key, tuple) else [key]),
                ingested_at,
            )
            rows += [row] * choice([1, 1, 1, 2])
        return rows

    def make_order_id():
        return choice(["o1", "o2", "O1", "", None])

    def vary_label(label):
        return choice([label, label, label, label.lower() + " ", "", None])

    def make_sale():
        amount = choice(
            ["1.50", "1.50", "-2.00", "99999999.99", None] * 6 + ["-100000000.00"]
        )
        ids = (choice([1, 2, None]), choice([1, None]), 1)
        return (
            *ids,
            amount and Decimal(amount),
            vary_label("Casa"),
            "pix",
            vary_label("APROVADA"),
        )

    def make_order():
        return (
            make_order_id(),
            choice(CUSTOMERS),
            choice([0.5, float("nan"), None]),
            choice([1, 2, None]),
        )

    def make_click():
        return (
            "e",
            choice(CUSTOMERS),
            vary_label("/carrinho"),
            choice([-1, 2**31 - 1, None]),
        )

    def make_invoice():
        return choice(CUSTOMERS), vary_label("ATRASADO"), choice([0.1, None])

    def format_yyyymmdd(day):
        return f"{day:%Y%m%d}"

    old_invoices = [
        (
            *make_invoice(),
            month,
            datetime(2023, 12, 10) + timedelta(days=choice([-1, 0, 60])),
        )
        for month in ["202303", "202310", "202311", "202312"] * 4
    ]
    return {
        "pedidos": generate_rows(120, make_order, format_yyyymmdd, BAD_DAYS),
        "faturamento": generate_rows(
            40, make_invoice, lambda day: f"{day:%Y%m}", BAD_MONTHS
        )
        + old_invoices,
        "logistica": generate_rows(
            80, lambda: ("d", make_order_id(), vary_label("Rio"), None), str, BAD_DATES
        ),
        "clickstream": generate_rows(
            90, make_click, lambda day: tuple(str(day).split("-")), BAD_PARTS
        ),
        "vendas_raw": generate_rows(200, make_sale, format_yyyymmdd, BAD_DAYS * 2),
    }


def _generate_catalog(rng: random.Random) -> dict[str, list]:
    choice = rng.choice
    schemas = [[("id", "int"), ("a `b`", "STRING")]] * 4 + [
        [("id", None)],
        [None],
        [],
        None,
    ]
    location_templates = [
        "lake/{}",
        "lake/{}",
        "lake/{}",
        "lake/{}//",
        "/lake/{}/",
        "lake",
        "//",
        "",
        None,
    ]
    tables = [
        (
            name,
            choice(schemas),
            partition_keys,
            template and template.format(name),
            datetime(2020, 1, 1),
        )
        for name, partition_keys in [
            *zip(TABLES, KEY_LISTS),
            ("undotted", []),
            ("a.b.c", KEY_LISTS[0]),
        ]
        for template in [choice(location_templates)]
    ]
    registrations = []
    object_keys = {"rootfile", "/rootfile", "lake/db.t1x/a", "lake//db.t1/k=v/f"}
    for registration_id in rng.sample(range(10_000), 700):
        table = choice(TABLES[:3] + TABLES)
        spec = choice(choice([GOOD_SPECS, GOOD_SPECS, BAD_SPECS]))
        location = f"lake/{table}/{spec or 'x'}"
        registered_at = datetime(2024, 2, choice([1, 14, 15, 24, 25, 26]))
        registrations.append(
            (
                registration_id,
                table,
                spec,
                choice([location, location, f"{location}/", "lake/k=v", None]),
                registered_at,
            )
        )
        object_keys.add(
            f"{choice([location, location, location + '1'])}/{choice(['f', 'f2', '/f', '', '_SUCCESS', '.crc'])}"
        )
    objects = [
        (key, choice([0, 7, 2**40]), datetime(2024, 1, 1), None)
        for key in sorted(object_keys)
    ]
    sql_files = {
        "a.sql": "SELECT 'ç'".encode(),
        "b.SQL": b"SELECT '\xe7\x80'",
        "empty.sql": b"",
    }
    sql_files |= {
        "bom.sql": b"\xef\xbb\xbfSELECT 1\r\n",
        "half.sql": b"\xed\xa0\x80",
        "no.sql": None,
    }
    objects += [
        (key, 1, datetime(2024, 1, 1), content) for key, content in sql_files.items()
    ]
    return {
        "catalog_tables": tables,
        "catalog_partitions": registrations,
        "store_objects": objects,
    }


def _vary_name_format(rng: random.Random, name: str) -> str:
    return rng.choice([name, name, name.upper(), f" {name} "])


def _generate_jobs(rng: random.Random) -> list[dict]:
    choice = rng.choice
    layouts = ["anomesdia", " Data", "ANOMES"] * 3 + [
        "ano",
        "mes",
        "canal",
        "year",
        "4",
        " ",
        None,
    ]
    sql_paths = [
        "a",
        "a.sql",
        "b.SQL",
        "b",
        " a",
        "empty",
        "bom",
        "half",
        "no",
        "",
        None,
    ]
    jobs = []
    for job_id in range(150):
        is_bounded = rng.random() < 0.4
        layout = choice(layouts)
        jobs.append(
            {
                "job_id": job_id,
                "db": choice([_vary_name_format(rng, "db")] * 8 + ["", None]),
                "table_name": choice(
                    [_vary_name_format(rng, choice(TABLES)[3:])] * 8
                    + ["new", " ", None]
                ),
                "path_sql_origem": choice(sql_paths),
                "inline_sql": choice(TEMPLATES),
                "region_name": choice(["north", "north", "\t", " ", None]),
                "partition_name": layout,
                "defasagem": choice(
                    LAGS + (EXTREME_LAGS if layout in ("ano", "mes") else [])
                ),
                "reprocessamento": choice([True, True, False, None]),
                "range_reprocessamento": choice([None, 0, 1, 3, -1]),
                "dia_corte": choice([None, None, 1, 29, 31, 0]),
                "dt_ini": choice(
                    BOUNDS + BOUNDS[2:5] * 2 if is_bounded else BOUNDS[:2]
                ),
                "dt_fim": choice(
                    BOUNDS + BOUNDS[2:5] * 2 if is_bounded else BOUNDS[:2]
                ),
                "log_level": choice(["debug", "ERROR", " ERROR", "loud", None]),
            }
        )
    return jobs


def _generate_history(rng: random.Random) -> dict[str, list]:
    choice = rng.choice

    def make_source():
        table = choice(
            [_vary_name_format(rng, choice(TABLES + ["db.gone"]))] * 9 + [None]
        )
        return choice(
            [(table, choice(GOOD_SPECS + BAD_SPECS + [None]), choice(LAGS))] * 15
            + [None]
        )

    def make_log_event():
        fields = {
            "timestamp": choice(TIMES[:4] + TIMES),
            "level": choice(["INFO", "error", "CRITICAL", " ERROR", None]),
            "Level": "ERROR",
            "logger": choice(["loader", "", None]),
            "message": choice(MESSAGES),
            "module": choice(["main", "Main", "", None]),
            "extra": {"nested": [1]},
        }
        return dict(rng.sample(sorted(fields.items()), choice([0, 5, 6, 7, 7])))

    runs, partition_results, logs = [], [], []
    for index, run_id in enumerate(rng.sample(range(1000), 200)):
        target = _vary_name_format(rng, choice(TABLES[:1] * 6 + TABLES))
        start = datetime(2024, 2, choice([14, 15, 22, 23, 28]), choice([0, 1, 2]))
        end = start + timedelta(
            hours=choice([-1, 0, 1, 1, 30]), microseconds=choice([0, 0, 1])
        )
        sources = choice(
            [[make_source() for _ in range(choice([1, 2, 3]))]] * 8 + [[], None]
        )
        owner = choice(["Ipê", " IPÊ", "n/a", " ", None])
        if index % 20:
            runs.append(
                (
                    run_id,
                    "exec",
                    target,
                    choice(["data", " DATA", None]),
                    owner,
                    start,
                    end,
                    sources,
                )
            )
        for seq in rng.sample(range(9), choice([0, 1, 1, 2, 3])):
            status = choice(["Success"] * 4 + ["First Load", "Failed", "success"])
            partition_value = choice(
                choice(
                    [
                        ["20240229", "202402"],
                        BAD_DAYS,
                        BAD_DATES,
                        [" 2024-1-5", "2024022912"],
                    ]
                )
            )
            elapsed = choice(
                [0.0, 1.005, 2.5, -1.0, 70.0, float("nan"), float("inf"), None]
            )
            details = (
                elapsed,
                choice([0, 10**9, -1, None]),
                choice(["q", None]),
                choice(MESSAGES),
            )
            partition_results += [
                (run_id, seq, partition_value, status, *details)
            ] * choice([1, 1, 2])
        log_json = json.dumps(
            [make_log_event() for _ in range(choice([0, 1, 4, 6]))],
            indent=choice([None, 1]),
        )
        logs.append(
            (
                run_id,
                target,
                end,
                MALFORMED_LOGS[index] if index < len(MALFORMED_LOGS) else log_json,
            )
        )
    return {
        "run_records": runs,
        "partition_results": partition_results,
        "log_files": logs,
    }

"""Small input tables that cover many edge cases.

All data is synthetic, including the deliberately corrupted text and CSV lines. It is also skewed:
one resource has a third of the rows, and half of those fall on one day.
"""

import csv
import io
import random
from pathlib import Path

import pyarrow.parquet as pq

from billwright import schemas
from billwright.functions.labels import KNOWN_LABELS
from billwright.sources.inputs import INPUT_TABLES
from tests.support import make_arrow_table, bill, day, update

DAYS = 220
COMPANIES = ["Acme", "Acme", "Acme", 'The "Big", Ltd', "a__b/c", "Ölwerk Ω"]
PROVIDERS = ["Stratus", "Cumulus", "../облако=1%"]
TEAMS = [
    "core",
    "line\nbreak",
    "both\r\nbreaks",
    "back\\slash\\",
    "#hash",
    "基盤",
    "x" * 2_000,
    "all",
]
BAD_DATES = [
    None,
    "",
    "2024",
    "2024-02-30",
    "2024-1-05",
    "2024-01-05 ",
    "2024-01-05\n",
    "0000-01-01",
]
NOISE = {
    "string": [None, "", " N/A", "NaN\t", "\xa0", " Padded\xa0"],
    "double": [None, float("nan"), -3.5, 0.0, 0.00005, 1.23456789, 250.0],
    "bigint": [None, 0, -1, 2**40],
    "boolean": [None, True, False],
}


def write(folder: Path, tables: dict[str, list[dict]] | None = None) -> str:
    """Write the given tables (default: the edge-case tables). Omitted tables are written empty."""
    tables = _make_edge_case_tables() if tables is None else tables
    for name, schema in INPUT_TABLES.items():
        arrow_table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=500)
    return str(folder)


def to_csv(rows: list[dict], columns=tuple(schemas.BILLING_RAW), **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def _make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    resources = [_make_resource(rng, index) for index in range(90)]
    billing = []
    for resource in resources:
        first_day, step = rng.randrange(-10, DAYS), rng.choice([1, 1, 1, 2, 4, 25])
        last_day = rng.choice([DAYS, DAYS, DAYS, DAYS, DAYS, min(DAYS, first_day + 20)])
        days = [
            offset
            for offset in range(first_day, last_day + 1, step)
            if rng.random() < 0.95
        ]
        billing += [_make_usage_row(rng, resource, offset) for offset in days]
    num_skew_rows = len(billing) // 4
    billing += [
        _make_usage_row(rng, resources[0], rng.randrange(DAYS))
        for _ in range(num_skew_rows)
    ]
    billing += [
        bill(DAYS - 3, **resources[0], cpu_utilisation=2.0, memory_utilisation=3.0)
    ] * num_skew_rows
    billing += rng.sample(billing, 100) + [
        bill(date=bad_date) for bad_date in BAD_DATES
    ]
    billing += [bill(DAYS, company="One Day", resource_id="lonely")]
    billing += [
        bill(n, company="Free", resource_id="free", cost_usd=0.0) for n in range(DAYS)
    ]
    billing += [
        bill(n, company="Flat", resource_id=None, cost_usd=3.3) for n in range(DAYS)
    ]
    rng.shuffle(billing)
    return {
        "billing_raw": billing,
        "billing_updates": _make_updates(rng, resources),
        "billing_files": _make_billing_files(billing),
        "resource_catalogue": _make_catalogue(rng, resources),
        "instance_rates": _make_instance_rates(),
        "region_rates": _make_region_rates(),
    }


def _make_resource(rng: random.Random, index: int) -> dict:
    return {
        "resource_id": rng.choice(["res-{}", "res-{}", "RES-{}", " é,{} "]).format(
            index
        ),
        "company": rng.choice(COMPANIES),
        "cloud_provider": rng.choice(PROVIDERS),
        "service": rng.choice(["Compute", "S3", "s3", "All"]),
        "instance_type": rng.choice(["m.small", "m.large", "m.huge", "M.LARGE"]),
        "region": rng.choice(["North", "south", "nowhere"]),
        "team": rng.choice(TEAMS),
        "is_reserved": rng.random() < 0.4,
        "storage_gb": round(rng.uniform(1, 900), 2),
        "waste_label": rng.choice([*KNOWN_LABELS, "under_review", None]),
    }


def _make_usage_row(rng: random.Random, resource: dict, offset: int) -> dict:
    label = resource["waste_label"]
    max_utilisation = {"zombie_instance": 5.5, "overprovisioned": 29}.get(label, 100)
    row = bill(
        offset,
        **resource,
        usage_hours=rng.choice([24.0, 24.0, 24.0, 22.0, 20.0, 10.0, 9.99, 0.0]),
        cpu_utilisation=round(rng.uniform(0, max_utilisation), 2),
        memory_utilisation=round(rng.uniform(0, max_utilisation), 2),
        get_requests=0 if label == "idle_storage" else rng.randrange(5),
        cost_usd=round(rng.uniform(1, 2) * (3 if offset > 150 else 1), 4),
        waste_score=round(rng.random(), 4),
    )
    return _inject_noise(rng, row)


def _inject_noise(rng: random.Random, row: dict) -> dict:
    return row | {
        name: rng.choice(NOISE[dtype])
        for name, dtype in schemas.BILLING_RAW.items()
        if rng.random() < 0.02
    }


def _make_updates(rng: random.Random, resources: list[dict]) -> list[dict]:
    messages = [
        update(0, 0, DAYS - 3, **resources[0]),
        update(1, 0, DAYS, resource_id="brand-new"),
    ]
    for update_id in range(2, 300):
        offset = rng.choice([5, 100, 144, 145, 146, DAYS - 2, DAYS, DAYS + 40])
        row = _make_usage_row(rng, rng.choice(resources[:40]), offset)
        if rng.random() < 0.1:
            row["company"] = "Rebooked"
        messages.append(
            update(update_id, rng.choice([0, 0, 59, 60, 1_439, 1_440]), **row)
        )
    messages += rng.sample(messages, 40)
    rng.shuffle(messages)
    return messages


def _make_billing_files(billing: list[dict]) -> list[dict]:
    columns = list(schemas.BILLING_RAW)
    header, line = to_csv([bill()]).split()
    edge_cases = [
        line + ",extra",
        '"open' + line,
        'a"b' + line,
        '"a"b' + line,
        header,
        line[:30],
        " ",
    ]
    edge_cases += [
        line.replace(",10.0,", f",{cost},")
        for cost in ("1e-3", "+.5", "5.", "1d", " 1", "inf")
    ]
    edge_cases += [
        line.replace(",100,", f",{n},")
        for n in ("1.0", "+7", "9" * 20, '"None"', '"3"')
    ]
    edge_cases += [line.replace("False", flag) for flag in ("tRUE", "yes", "1")]
    contents = [
        to_csv(billing[:60]),
        to_csv(billing[:60]),
        to_csv(
            billing[60:90], ["note", *reversed(columns)], lineterminator="\n\n"
        ).rstrip("\n"),
        to_csv(billing[90:120], quoting=csv.QUOTE_ALL),
        to_csv(billing[:5], columns[1:]),
        "\n".join(["", header, *edge_cases]),
        f"{header},date\n{line},2030-01-01",
        f'"{header}\n{line}',
        header,
        *[None, None, "", "\r\n\n", "\r\n\n"],
    ]
    return [
        {
            "file_id": 100 - index,
            "file_name": f"upload-{index % 4}.csv",
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def _make_catalogue(rng: random.Random, resources: list[dict]) -> list[dict]:
    entries = resources[5:] + rng.sample(resources, 30)
    entries += [_make_resource(rng, index) for index in range(100, 130)]
    return [
        _inject_noise(rng, resource)
        | {
            "resource_id": resource["resource_id"],
            "created_at": rng.choice(
                [None, day(-400), day(0), day(90), day(DAYS), day(999)]
            ),
        }
        for resource in entries
    ]


def _make_instance_rates() -> list[dict]:
    rates = [
        ("Stratus", "m.small", 1, 2, 0.05, True),
        ("Stratus", "m.large", 2, 4, 0.1, True),
        ("Stratus", "m.huge", 4, 9, 0.2, False),
        ("Stratus", "b.mid", 2, 5, 0.15, False),
        ("Stratus", "a.mid", 2, 5, 0.15, False),
        (" STRATUS ", "m.large", 2, 4, 0.09, False),
        ("Cumulus", "m.large", 2, 8, 0.11, False),
    ]
    return [dict(zip(schemas.INSTANCE_RATES, rate)) for rate in rates]


def _make_region_rates() -> list[dict]:
    rates = [
        ("Stratus", "North", "North", 1.05, True),
        ("Stratus", "north", "North again", 1.01, False),
        ("Cumulus", " South", "South", 0.9, False),
    ]
    return [dict(zip(schemas.REGION_RATES, rate)) for rate in rates]

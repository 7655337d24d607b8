"""Small synthetic retail tables with a high proportion of edge-case values."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

CATEGORIES = [
    "Tea",
    "tea",
    "Tea ",
    "",
    "nan",
    None,
    "NA",
    "007",
    'a "b", c.d',
    "two\nlines",
    "back`tick\\",
    "Café",
    "Café",
    "～",
    "\U0001f375",
]
NON_FINITE_VALUES = [None, math.nan, math.inf]
INVALID_MONTHS = [
    None,
    "",
    "2021-13",
    "2021-0",
    " 2021-03",
    "2021-03\n",
    "2021/03",
    "2021-03-01",
    "２０２１-03",
]
NUMBER_STRINGS = [
    "1",
    " 2 ",
    "+3.",
    "-.5",
    "1e3",
    "1E-2",
    "0",
    "007",
    "12",
    "4.25",
    "inf",
    "-Infinity",
    "1e",
    "1234567890123456789",
    "12d",
    "3f",
    "0x1A",
    "1,204.50",
    "１２",
    "NaN",
    "NA",
    "",
    ".",
    "\t4",
    "5\n",
]
DATE_STRINGS = [
    "2021-03-04",
    " 2021-3-4 ",
    "2021-3",
    "2021/3/4",
    "2021/12",
    "3/4/2021",
    "25/03/2021",
    "3/25/2021",
    "2020-02-29",
    "2021-02-29",
    "2021-03-04T23:59:59",
    "2021-03-04 1:2:3",
    "2021-03-04 24:00:00",
    "2021-03-04 10:15",
    "1582-10-10",
    "0000-01-01",
    "31/31/2022",
    "2021-03-04x",
    "4 Mar 2021",
    "",
]
HEADERS = [
    "Date,Category,Sales",
    "Sales,Qty,Cat,Segment,YearMonth,Date",
    '"Order Date","Segment","Qty","a,""b"""',
    ",Date,Category,Sales,Sales",
    "Ticket,Booked,Category,sales",
    "Booked,Category,Units,Paid,Spare",
    "date,category,Sales",
    "Date,Category,Revenue",
    "Paid,Category,Sales",
    'Date,"Category,Sales',
    "",
    None,
]
FEATURES = [
    "cal_year",
    "cal_month",
    "lag_1",
    "lag_2",
    "roll_3",
    "roll_6",
    "lag_12",
    "category_lighting",
]
MISSING_FEATURES = ["category_camping", "LAG_1", "footfall"]


def write(output_dir: Path) -> str:
    """Write all tables to ``output_dir`` as Parquet and return the directory path."""
    rng = random.Random(7)
    tables = {
        "order_ledger": _generate_ledger(rng),
        "manual_entries": _generate_entries(rng),
        "scoring_rows": _generate_scoring_rows(rng),
        "forecast_log": _generate_forecast_log(rng),
        **_generate_uploads(rng),
        **_generate_models(rng),
    }
    type_overrides = dict.fromkeys(["cal_year", "cal_month", "n_classes"], pa.int32())
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        schema = pa.schema(
            [(f.name, type_overrides.get(f.name, f.type)) for f in table.schema]
        )
        pq.write_table(table.cast(schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def _month(month_index: int) -> date:
    return date(2020 + month_index // 12, month_index % 12 + 1, 1)


def _maybe_inject_edge_case(rng: random.Random, value, *edge_cases):
    return value if rng.random() < 0.92 else rng.choice(edge_cases)


def _generate_ledger(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(4000):
        store_id = rng.choices([1, 2, 3, 4, 5, None], [60, 25, 3, 0.2, 4, 3])[0]
        category = rng.choice(CATEGORIES[:2] if store_id == 5 else CATEGORIES)
        month_index = rng.randrange(33, 38) if store_id == 5 else rng.randrange(38)
        if category == "tea" and month_index in (5, 6, 20):
            continue
        month = _month(month_index)
        price = 5 + 20 * CATEGORIES.index(category)
        amount = round(rng.choice([price, price, rng.expovariate(1 / price)]), 2)
        close_time = datetime.combine(
            _month(month_index + 1), datetime.min.time()
        ) + timedelta(days=5)
        month_strings = [f"{month:%Y-%m}", f"{month.year}-{month.month}"]
        edge_case_amounts = [*NON_FINITE_VALUES, -amount, 0.0, 9e4]
        rows.append(
            {
                "line_id": rng.randrange(3000),
                "order_ref": _maybe_inject_edge_case(
                    rng, f"QX-2021-{rng.randrange(900)}", None, ""
                ),
                "year_month": _maybe_inject_edge_case(
                    rng, rng.choice(month_strings), *INVALID_MONTHS
                ),
                "store_id": store_id,
                "product_id": _maybe_inject_edge_case(
                    rng, int(rng.paretovariate(0.7)), None
                ),
                "category": category,
                "sales_amount": _maybe_inject_edge_case(
                    rng, amount, *edge_case_amounts
                ),
                "quantity": [1, 2, 5, -1, 3, 1, None][len(rows) % 7],
                "received_at": close_time
                + timedelta(days=rng.choice([-30, -20, -1e-9, 0, 0, 400])),
            }
        )
    return rows + rows[:200]


def _generate_entries(rng: random.Random) -> list[dict]:
    return [
        {
            "entry_id": entry_id,
            "store_id": rng.choice([1, 2, None]),
            "order_date": rng.choice([*DATE_STRINGS, None]),
            "segment": rng.choice(CATEGORIES),
            "qty": rng.choice([*NUMBER_STRINGS, None]),
        }
        for entry_id in range(600)
    ]


def _generate_uploads(rng: random.Random) -> dict[str, list[dict]]:
    column_values = {
        "Ticket": ["QX-2021-7"],
        "Paid": ["True", "false", "N/A"],
        "Spare": ["", "null"],
    }

    def generate_field(column: str) -> str:
        if column in ("Category", "category", "Cat", "Segment"):
            text = rng.choice(CATEGORIES) or ""
        elif column in ("Sales", "sales", "Qty", "Units", "Revenue"):
            text = rng.choice(NUMBER_STRINGS[: rng.choice([2, 10, 25])])
        else:
            text = rng.choice(column_values.get(column, DATE_STRINGS))
        needs_quotes = any(char in text for char in ',"\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    files = []
    lines = [{"file_id": -1, "line_no": 1, "line_text": "2021-03,Tea,1"}]
    for file_id, header in enumerate(HEADERS * 4):
        day_first = rng.choice([True, False, None])
        file = {"file_id": file_id, "file_name": "sales.csv", "header_line": header}
        files.append(file | {"day_first": day_first})
        columns = (
            (header or "Date").replace('"a,""b"""', "Spare").replace('"', "").split(",")
        )
        for line_no in range(1, rng.choice([1, 3, 40, 40])):
            valid_line = ",".join(map(generate_field, columns))
            long_line = '2021-03,"' + 'x""' * 20_000 + '",1'
            bad_lines = [
                "",
                valid_line + ",extra",
                valid_line + '"',
                generate_field(columns[0]),
                header or "",
                long_line,
            ]
            text = _maybe_inject_edge_case(rng, valid_line, *bad_lines)
            lines.append({"file_id": file_id, "line_no": line_no, "line_text": text})
    return {"upload_files": files, "upload_lines": lines}


def _generate_scoring_rows(rng: random.Random) -> list[dict]:
    def generate_number() -> float | None:
        return _maybe_inject_edge_case(
            rng, float(rng.randrange(0, 400, 50)), *NON_FINITE_VALUES
        )

    rows = []
    for request_id in rng.sample(range(10_000), 300):
        month = _month(rng.randrange(38))
        rows.append(
            {
                "request_id": request_id,
                "category": rng.choice([*CATEGORIES, "never sold"]),
                "period_start": _maybe_inject_edge_case(
                    rng, month, None, month.replace(day=15)
                ),
                "sales_amount": generate_number(),
                "cal_year": month.year,
                "cal_month": _maybe_inject_edge_case(rng, month.month, None),
                **{
                    name: generate_number()
                    for name in ("roll_6", "roll_3", "lag_1", "lag_2", "lag_3")
                },
                "lag_12": 1.0 if month >= _month(36) else math.nan,
                "category_cookware": rng.random() < 0.5,
                "category_lighting": _maybe_inject_edge_case(
                    rng, rng.random() < 0.5, None
                ),
                "footfall": _maybe_inject_edge_case(rng, "12", *NUMBER_STRINGS),
                "planner_note": rng.choice([None, 'says "soon",\nor later']),
            }
        )
    return rows


def _generate_forecast_log(rng: random.Random) -> list[dict]:
    rows = []
    for forecast_id in range(1500):
        month_index = rng.randrange(30, 41)
        month = _month(month_index)
        issue_month = _month(month_index - rng.choice([-1, 0, 1, 1, 3, 30]))
        rows.append(
            {
                "forecast_id": forecast_id,
                "forecaster": (
                    rng.choice(["office", "Office", ""]) if forecast_id else "idle"
                ),
                "store_id": rng.choice([1, 1, 2, 3, 99, None]) if forecast_id else None,
                "category": rng.choice(CATEGORIES[:7]),
                "period_start": _maybe_inject_edge_case(
                    rng, month, None, month.replace(day=9)
                ),
                "y_pred": _maybe_inject_edge_case(
                    rng, round(rng.uniform(-5, 200), 2), *NON_FINITE_VALUES
                ),
                "issued_at": datetime(
                    issue_month.year, issue_month.month, rng.choice([1, 28])
                ),
            }
        )
    return rows + rows[:300]


def _generate_models(rng: random.Random) -> dict[str, list[dict]]:
    def build_subtree(model_id: int, tree_no: int, node_no: int) -> list[dict]:
        node = {"model_id": model_id, "tree_no": tree_no, "node_no": node_no}
        node["missing_left"] = rng.random() < 0.5
        if node_no >= 16 or rng.random() < 0.15:
            return [
                node
                | {"feature_name": None, "node_value": rng.randrange(-160, 160) / 8}
            ]
        feature = rng.choice(FEATURES + MISSING_FEATURES)
        threshold = rng.choice([0.0, 1.0, 6.0, 50.0, 200.0, 200.0, 2021.0])
        descendants = build_subtree(model_id, tree_no, 2 * node_no) + build_subtree(
            model_id, tree_no, 2 * node_no + 1
        )
        return [node | {"feature_name": feature, "node_value": threshold}, *descendants]

    models, nodes = [], []
    model_specs = [(0, 0), (0, 5), (2, 6), (3, 0), (0, 12), (4, 7)]
    for model_id, (n_classes, n_trees) in enumerate(model_specs, start=1):
        models.append(
            {
                "model_id": model_id,
                "n_classes": n_classes,
                "base_score": 900.0 if n_classes else 150.0,
                "feature_names": [*FEATURES, *MISSING_FEATURES, "lag_1"],
            }
        )
        for tree_no in rng.sample(range(20), n_trees):
            nodes += [
                node
                for node in build_subtree(model_id, tree_no, 1)
                if rng.random() < 0.93
            ]
    return {"saved_models": models, "model_nodes": nodes}

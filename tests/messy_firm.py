"""Synthetic tables for a small firm, with as many data quality issues as key constraints allow.

Values are sampled from small pools of boundary cases, so ties, overlaps and duplicates are common.
The edge-case strings and malformed CSV lines are synthetic test data.
"""

from datetime import date, datetime, time
from pathlib import Path
from random import Random

from hourmart.sources.schemas import SCHEMAS
from tests.helpers import write_source

PROJECT_IDS = [-3, 0, *range(1, 28), 2**40]
EMPLOYEE_IDS = [-1, 0, *range(1, 13), 2**41]
CLIENT_IDS = list(range(14))
OFFICE_IDS = [0, 1, 2, 3]

DAYS = [date.fromisoformat(day) for day in """
    2014-05-05 2019-12-31 2020-01-01 2022-12-31 2023-01-01 2023-01-02 2023-01-31 2023-02-28
    2023-10-14 2024-01-30 2024-02-29 2024-03-10 2024-06-30 2024-07-01 2024-08-31 2024-09-01
    2024-09-30 2024-10-01 2024-10-02 2024-10-07 2024-10-08 2024-10-15 2024-10-16 2024-10-30
    2024-10-31 2024-11-01 2024-11-03 2024-12-31 2025-01-01 2025-03-31 2025-04-01 2025-05-16
    2025-06-02 2025-06-23 2025-06-27 2025-06-30 2025-07-01 2030-12-31 2031-01-01 2042-10-15
    """.split()]
# 02:30 on 2024-03-10 falls in the DST gap in the session time zone.
TIMES = [
    time(0),
    time(2, 30),
    time(3),
    time(3, 30, 0, 1),
    time(12),
    time(23, 59, 59, 999999),
]
TEXTS = [
    "Plain",
    "plain",
    " padded ",
    "",
    'say "yes", twice',
    "two\nlines",
    "cr\r\nlf\r",
    'back\\slash\\"',
    "Ünï 移行 🙂",
    "null",
    '""',
    "long " * 600,
]

POOLS = {
    "hours": [
        "0",
        "0.01",
        "0.25",
        "1.5",
        "4",
        "8",
        "8",
        "12",
        "12",
        "24",
        "-8",
        "80.07",
    ],
    "rate": ["0", "33.33", "100", "100", "100.01", "300", "300.01", "1000", "-50"],
    "budget": [
        "0",
        "0.05",
        "100",
        "1000.01",
        "-250.55",
        "15000",
        "120000",
        "9876543210.98",
    ],
    "status": [
        "Active",
        "Active",
        "OnHold",
        "Closed",
        "Closed",
        "Closed",
        "Cancelled",
        "active ",
    ],
    "group": ["Lead", "Lead", "lead", "Analyst", "Analyst", ""],
}

RAW_FIELD_VALUES = [
    *(
        "",
        " ",
        '""',
        '"',
        '" "',
        "x",
        "007",
        "+7",
        "-7",
        "1e3",
        "7.",
        ".5",
        "7.123",
        "-0",
        "٧",
    ),
    *(
        "1" * 18,
        "1" * 19,
        "1234567.89",
        "12345678",
        "TRUE",
        "f",
        "yes",
        "falſe",
        "1\n",
        "\t1",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2024-1-5",
        '"7,5"',
    ),
    *(
        "2024-03-10 02:30:00",
        "2024-03-10 24:00:00",
        "2024-03-10 23:59:60",
        "2024-03-10T01:00:00",
    ),
]


class MessyFirmGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        entries = self.keyed("src_timesheet_entries", range(1500))
        entries += [
            {**row, "entry_id": 2**33 + n} for n, row in enumerate(entries[:60] * 2)
        ]
        return {
            "projects": self.keyed("projects", PROJECT_IDS[1:]),
            "employees": self.keyed("employees", EMPLOYEE_IDS[1:]),
            "timesheet_entries": self.redelivered(
                [self.operational(row) for row in entries[20:]]
            ),
            "src_projects": self.redelivered(
                self.keyed("src_projects", PROJECT_IDS[:-3])
            ),
            "src_employees": self.redelivered(self.keyed("src_employees", range(70))),
            "src_timesheet_entries": self.redelivered(entries),
            "src_clients": self.keyed("src_clients", CLIENT_IDS[:-2]),
            "src_offices": self.keyed("src_offices", [*OFFICE_IDS[:-1], 9]),
            "src_budget_allocations": self.keyed("src_budget_allocations", range(400)),
            "entry_changes": self.redelivered(self.keyed("entry_changes", range(600))),
            "project_changes": self.redelivered(
                self.keyed("project_changes", range(60))
            ),
            "entry_file_lines": [self.file_line(line_id) for line_id in range(1500)],
            "employee_copies": self.redelivered(
                [self.copy_row(row_id) for row_id in range(900)]
            ),
        }

    def keyed(self, table: str, keys) -> list[dict]:
        key_column, *value_columns = SCHEMAS[table]
        return [
            {
                key_column: key,
                **{column: self.value(table, column) for column in value_columns},
            }
            for key in keys
        ]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def value(self, table: str, column: str):
        is_required = column in ("change_type", "changed_at", "entry_id") or (
            (table, column) == ("project_changes", "project_id")
        )
        is_sparse = column in (
            "valid_to",
            "termination_date",
            "actual_end_date",
            "updated_at",
        )
        if not is_required and self.random.random() < (0.5 if is_sparse else 0.08):
            return None
        return self.random.choice(self.pool(column, SCHEMAS[table][column]))

    def pool(self, column: str, data_type: str) -> list:
        pools_by_column = {
            "entry_id": range(1380, 1530),
            "change_type": ["insert", "insert", "update", "update", "delete", "DELETE"],
            "project_id projectid": PROJECT_IDS,
            "employee_id employeeid pmuserid project_manager_id": EMPLOYEE_IDS,
            "client_id clientid parent_client_id": CLIENT_IDS,
            "office_id officeid": OFFICE_IDS,
            "hours": POOLS["hours"],
            "status": POOLS["status"],
            "department role team_code teamcode industry region_name": POOLS["group"],
        }
        pools_by_type = {
            "decimal(9,2)": POOLS["rate"],
            "decimal(18,2)": POOLS["budget"],
            "boolean": [True, True, True, False],
            "int": [1, 1, 1, 0, 2, -1],
            "string": TEXTS,
            "date": DAYS,
            "timestamp_ntz": [
                datetime.combine(day, self.random.choice(TIMES)) for day in DAYS
            ],
        }
        matches = [
            pool
            for columns, pool in pools_by_column.items()
            if column in columns.split()
        ]
        return matches[0] if matches else pools_by_type[data_type]

    def operational(self, entry: dict) -> dict:
        def to_int_flag(value: bool | None) -> int | None:
            return self.random.choice([None, 2, -1]) if value is None else int(value)

        return {
            "projectid": entry["project_id"],
            "employeeid": entry["employee_id"],
            "entrydate": entry["entry_date"],
            "hours": entry["hours"],
            "hourlyrate": entry["hourly_rate_usd"],
            "isbillable": to_int_flag(entry["is_billable"]),
            "isapproved": to_int_flag(entry["is_approved"]),
        }

    def copy_row(self, row_id: int) -> dict:
        return {
            "copy_row_id": row_id,
            "copy_date": self.random.choice(DAYS),
            "employeeid": self.random.choice(EMPLOYEE_IDS),
            "role": self.random.choice(["Lead"] * 9 + ["lead", "", None]),
            "isactive": self.random.choice([1] * 9 + [0, None]),
        }

    def file_line(self, line_id: int) -> dict:
        fields = f"{line_id},7,8,2024-10-01,7.5,t,120,1,2024-10-02 09:00:00,".split(",")
        fields[self.random.randrange(10)] = self.random.choice(RAW_FIELD_VALUES)
        field_formats = ["{}", "{}", "{}", '"{}"', "  {} ", ' "{}"  ']
        line = ",".join(
            self.random.choice(field_formats).format(field) for field in fields
        )
        malformed_lines = [
            "",
            " ",
            "entry_id,project_id",
            " entry_id,",
            line[:20],
            line + ",",
        ]
        text = (
            self.random.choice(malformed_lines) if self.random.random() < 0.1 else line
        )
        return {
            "line_id": line_id,
            "file_name": f"extract {line_id % 4}.csv",
            "line_text": text,
        }


def tables(seed: int = 1) -> dict[str, list[dict]]:
    return MessyFirmGenerator(seed).tables()


def write(output_dir: Path, seed: int = 1) -> str:
    return write_source(output_dir, **tables(seed))

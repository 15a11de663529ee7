"""Generate a small synthetic catalogue dominated by edge-case values."""

import csv
import io
import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from puzzleshelf.operators import filters
from puzzleshelf.plans.specs import CATEGORY_TABLES
from puzzleshelf.sources import layout
from puzzleshelf.sources.tables import table_path
from tests.helpers import EXTRA_TITLE, HEADER, arrow_table, at, payload, sheet_row

TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "a, b",
    '"q"',
    "x\r\ny",
    "\\",
    "%_",
    "é",
    "😀",
    "ｚ",
    "NULL",
]
TEXTS.append("e\N{COMBINING ACUTE ACCENT}")
CATEGORIES = ["Sudoku"] * 4 + [
    "Pencil Puzzles",
    "Pencil Puzzles",
    "Crossword",
    "sudoku",
    "",
]
TYPES = ["Mosswalk", "Mosswalk", "Pocket Sudoku", ""]
HOSTS = ["Brannoc", "Velmira", "Quillon", "quillon ", ""]
SUBTYPES = ["Lantern Lines", "Pebble Loops", "LANTERN lines", *TEXTS[:6]]
SETTERS = ["Korv", "korv", *TEXTS]
VIDEO_IDS = [
    "",
    " ",
    "A",
    "a",
    "A#t=5",
    "😀",
    "ｚ",
    *(f"v{number}" for number in range(25)),
]
DAYS = [
    date(2019, 12, 31),
    date(2021, 1, 1),
    date(2023, 3, 1),
    date(2024, 3, 31),
    date(2025, 1, 1),
]
DATE_STRINGS = ["1-Jan-2021", "31-mar-2024", "01-MAR-2023"] * 3 + [
    "30-Feb-2024",
    "1-Jan-21",
    " ",
    "",
]
NUMBERS = [
    "0",
    "1",
    "007",
    "7",
    "12",
    "3600",
    "9" * 18,
    "9" * 19,
    "-1",
    "1.0",
    " 1",
    "",
]
OFFSETS = [None, "", "5", "5s", "1m", "1h2m3s", "3s2m", "PL1"]
OPERATORS = [
    *filters.PRESENCE_PREDICATES,
    *filters.COMPARISONS,
    *filters.TEXT_PREDICATES,
    *filters.ARRAY_PREDICATES,
    *("in", "not_in", "on_date", "matches", None),
]
OPERANDS = {
    "puzzle_title": TEXTS,
    "source_name": TEXTS,
    "length_seconds": ["3600", "0,61", "-1", "long"],
    "gas_date": ["2021-01-01", "2021-01-01,2025-01-01", "2021-02-30"],
    "host": HOSTS,
}


def _generate_base_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice

    def make_child_rows(parent_ids, values, max_children: int) -> list[tuple]:
        return [
            (p, value)
            for p in parent_ids
            for value in rng.sample(values, rng.randint(0, max_children))
        ]

    def make_video(video_id: str) -> tuple:
        title = choice(["Tonight's show", choice(TEXTS)])
        length = choice([None, -61, 0, 61, 1141, 3600, 3601, 90061])
        return (
            video_id,
            title,
            choice(TYPES),
            choice(CATEGORIES),
            choice(DAYS),
            length,
            f"v={video_id}",
        )

    def make_puzzle(puzzle_id: int) -> tuple:
        puzzle_fields = choice(TEXTS), choice(TYPES), choice(CATEGORIES)
        video_fields = choice(["A", choice(VIDEO_IDS), choice(VIDEO_IDS)]), choice(
            OFFSETS
        )
        source_fields = choice([None, *TEXTS]), choice([None, "", "Pack"])
        return (
            puzzle_id,
            *puzzle_fields,
            *video_fields,
            *source_fields,
            choice([None, choice(DAYS)]),
            choice([None, *NUMBERS]),
        )

    puzzle_ids = range(-5, 300)
    setter_rows = make_child_rows(puzzle_ids, SETTERS, 3)
    return {
        "video": [make_video(video_id) for video_id in VIDEO_IDS[:-2]],
        "video_host": make_child_rows(VIDEO_IDS, HOSTS, 4),
        "puzzle": [make_puzzle(puzzle_id) for puzzle_id in puzzle_ids[:-5]],
        "puzzle_subtype": make_child_rows(puzzle_ids, SUBTYPES, 6),
        "puzzle_setter": [
            (*row, choice([None, ""] * 30 + [choice(SETTERS)])) for row in setter_rows
        ],
    }


def _generate_sheet_row(rng: random.Random) -> dict:
    choice = rng.choice
    video_link = f"v={choice(VIDEO_IDS)}{choice(['', '&t=5s', '&list=P&t=1', '&t='])}"
    row = sheet_row(
        choice([rng.randrange(400)] * 4 + [choice(NUMBERS)]),
        choice([video_link] * 12 + ["/shorts/x", "", None]),
        choice([EXTRA_TITLE, choice([None, *TEXTS])]),
        video_date=choice(DATE_STRINGS),
        length_seconds=choice(NUMBERS),
        super_category=choice(CATEGORIES),
        puzzle_title=choice(TEXTS),
        gas_date=choice(DATE_STRINGS),
        gas_num=choice(NUMBERS),
    )
    for slots in (
        layout.HOST_SLOTS,
        layout.SUBTYPE_SLOTS,
        layout.SETTER_SLOTS,
        layout.AKA_SLOTS,
    ):
        row |= {slot: choice([None, *TEXTS]) for slot in rng.sample(slots, 2)}
    truncate_at = rng.randrange(52) if rng.random() < 0.05 else 52
    return row | dict.fromkeys(layout.SHEET_COLUMNS[truncate_at:])


def _generate_sheet_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice
    rows = [
        [],
        *(
            [cell or "" for cell in _generate_sheet_row(rng).values()]
            for _ in range(15)
        ),
    ]

    def maybe_corrupt(text: str) -> str | None:
        return choice([text] * 10 + [text[:-2], text + '"', "", None])

    def make_fetch_payload() -> str:
        header = choice(
            [HEADER] * 6 + [HEADER[1:], [*HEADER, "Date"], [*HEADER[:-1], "Serial"]]
        )
        return payload(*rng.choices(rows, k=rng.randrange(4)), header=header)

    def make_csv_download() -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerows([[], HEADER, *rng.choices(rows, k=3)])
        return buffer.getvalue()

    def make_json_array() -> str:
        elements = rng.choices([*TEXTS, 1], k=rng.randrange(4))
        return json.dumps(elements, ensure_ascii=choice([True, False]))

    return {
        "sheet_rows": [
            {"row_no": n, **_generate_sheet_row(rng)}
            for n in rng.sample(range(999), 300)
        ],
        "sheet_fetches": [
            (i, i % 9, at(i % 4), maybe_corrupt(make_fetch_payload()))
            for i in range(80)
        ],
        "sheet_downloads": [(i, maybe_corrupt(make_csv_download())) for i in range(20)],
        "display_cells": [
            (i, choice("ab"), "", maybe_corrupt(make_json_array())) for i in range(100)
        ],
    }


def _generate_log_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice

    def make_edit(edit_id: int) -> tuple:
        kind = choice(["set"] * 4 + ["delete", "SET"])
        column = choice(["super_category", "gas_num", "source_name", "video_id", None])
        minutes = 15 * rng.randrange(150)
        cell_change = (
            choice([1, rng.randrange(280, 300)]),
            kind,
            column,
            choice([None, "", " ", "Sudoku"]),
        )
        return (
            edit_id,
            *cell_change,
            choice([1, 1, 2, None]),
            at(minutes),
            at(minutes + choice([0, 60, 61])),
        )

    def make_request(request_id: int) -> tuple:
        options = [("Solver", choice(HOSTS)), ("Constraints", choice(SUBTYPES))] * 4
        options += [("Setter", choice(SETTERS)), ("Type", "Mosswalk")]
        options += [(None, ""), ("Type", None), None]
        selections = choice(
            [None] + [rng.choices(options, k=size) for size in range(5)]
        )
        return (
            request_id,
            at(720 * rng.randrange(20)),
            choice([*CATEGORY_TABLES, None]),
            selections,
        )

    edits = list(map(make_edit, range(200)))
    requests = list(map(make_request, range(150)))
    conditions = [
        (column, op, choice(values))
        for column, values in OPERANDS.items()
        for op in OPERATORS
    ]
    return {
        "cell_edits": edits + edits[::5],
        "browse_requests": requests + requests[::5],
        "saved_filters": [
            (i % 100, *condition) for i, condition in enumerate(conditions)
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    for name, rows in {
        **_generate_base_tables(rng),
        **_generate_sheet_tables(rng),
        **_generate_log_tables(rng),
    }.items():
        pq.write_table(arrow_table(name, rows), table_path(str(output_dir), name))

"""Definitions of the catalogue's keys, category tables, facets and column headings."""

from dataclasses import KW_ONLY, dataclass
from typing import NamedTuple

from puzzleshelf.operators.facets import DEFAULT_FACET_SIZE, Facet
from puzzleshelf.operators.paging import Sort

SUDOKU = "Sudoku"
CROSSWORD = "Crossword"
PENCIL = "Pencil Puzzles"
LISTED_CATEGORIES = (SUDOKU, CROSSWORD, PENCIL)

WIDE_VIEW = "all_puzzles"
BUILD_STAMP = "db_metadata"
MANIFEST = "manifest"

KEY = "puzzle_id"

PRIMARY_KEYS = {
    "video": ("video_id",),
    "video_host": ("video_id", "host"),
    "puzzle": ("puzzle_id",),
    "puzzle_subtype": ("puzzle_id", "subtype"),
    "puzzle_setter": ("puzzle_id", "setter"),
}


class ForeignKey(NamedTuple):
    """A foreign key from a child table to its parent.

    ``child_value`` is the column that distinguishes child rows with the same parent, and ``label``
    is the parent's display column.
    """

    child: str
    child_value: str
    column: str
    parent: str
    label: str


_HOSTS_FK = ForeignKey("video_host", "host", "video_id", "video", "video_title")
_PUZZLES_FK = ForeignKey("puzzle", "puzzle_id", "video_id", "video", "video_title")
_SUBTYPES_FK = ForeignKey(
    "puzzle_subtype", "subtype", "puzzle_id", "puzzle", "puzzle_title"
)
_SETTERS_FK = ForeignKey(
    "puzzle_setter", "setter", "puzzle_id", "puzzle", "puzzle_title"
)
FOREIGN_KEYS = (_HOSTS_FK, _PUZZLES_FK, _SUBTYPES_FK, _SETTERS_FK)

# The wide view's columns, in order, mapped to their export headings.
HEADINGS = {
    "puzzle_id": "Id",
    "puzzle_type": "Type",
    "super_category": "Super Category",
    "video_date": "Date",
    "gas_date": "GAS Date",
    "gas_num": "GAS #",
    "solvers": "Solver",
    "puzzle_title": "Puzzle Title",
    "setters": "Setter",
    "subtypes": "Constraints",
    "video": "Video",
    "video_length": "Video Length",
    "video_minutes": "Video Length (Minutes)",
}
LIST_COLUMNS = ("solvers", "setters", "subtypes")

# video_minutes is for sorting and filtering; pages and CSV files show the formatted video_length.
HIDDEN_COLUMNS = ("video_minutes",)
UNITS = {"video_minutes": "minute"}

TYPE = Facet("Type", "puzzle_type")
SOLVER = Facet("Solver", "solvers")
SETTER = Facet("Setter", "setters")
CONSTRAINTS = Facet("Constraints", "subtypes")
LIST_FACETS = (SOLVER, SETTER, CONSTRAINTS)
ALL_FACETS = (TYPE, *LIST_FACETS)
FACET_SOURCES = {
    SOLVER.name: _HOSTS_FK,
    SETTER.name: _SETTERS_FK,
    CONSTRAINTS.name: _SUBTYPES_FK,
}
FACET_SIZE = 1200


@dataclass(frozen=True)
class TableSpec:
    """A table's browse configuration: its key, default sort and facets."""

    name: str
    _: KW_ONLY
    key: tuple[str, ...] = (KEY,)
    sort: Sort = Sort(KEY, descending=True)
    facets: tuple[Facet, ...] = ()
    facet_size: int = DEFAULT_FACET_SIZE


@dataclass(frozen=True)
class CategorySpec(TableSpec):
    """A table of the puzzles in one category, optionally filtered to GAS or non-GAS puzzles."""

    category: str
    columns: tuple[str, ...]
    _: KW_ONLY
    has_gas_date: bool | None = None
    facets: tuple[Facet, ...] = LIST_FACETS
    facet_size: int = FACET_SIZE


_LEADING_COLUMNS = ("puzzle_id", "puzzle_title", "video_date")
_TRAILING_COLUMNS = ("setters", "subtypes", "video", "video_length", "video_minutes")
_STANDARD_COLUMNS = (*_LEADING_COLUMNS, "solvers", *_TRAILING_COLUMNS)
_GAS_COLUMNS = (*_LEADING_COLUMNS, "gas_date", "gas_num", "solvers", *_TRAILING_COLUMNS)
_PENCIL_COLUMNS = (*_LEADING_COLUMNS, "solvers", "puzzle_type", *_TRAILING_COLUMNS)

SUDOKU_PUZZLES = CategorySpec("sudoku_puzzles", SUDOKU, _STANDARD_COLUMNS)
GAS_PUZZLES = CategorySpec("gas_puzzles", SUDOKU, _GAS_COLUMNS, has_gas_date=True)
NOT_GAS_PUZZLES = CategorySpec(
    "not_gas_puzzles", SUDOKU, _STANDARD_COLUMNS, has_gas_date=False
)
PENCIL_PUZZLES = CategorySpec(
    "pencil_puzzles", PENCIL, _PENCIL_COLUMNS, facets=ALL_FACETS
)
CROSSWORD_PUZZLES = CategorySpec("crossword_puzzles", CROSSWORD, _STANDARD_COLUMNS)

CATEGORY_TABLES = {
    spec.name: spec
    for spec in (
        SUDOKU_PUZZLES,
        GAS_PUZZLES,
        NOT_GAS_PUZZLES,
        PENCIL_PUZZLES,
        CROSSWORD_PUZZLES,
    )
}

TABLE_SPECS: dict[str, TableSpec] = {
    **CATEGORY_TABLES,
    WIDE_VIEW: TableSpec(WIDE_VIEW),
    **{
        name: TableSpec(name, key=key, sort=Sort(key[0]))
        for name, key in PRIMARY_KEYS.items()
    },
}

# Each category table, and the wide view, expressed as a union of disjoint category tables.
SUBTABLES = {name: (name,) for name in CATEGORY_TABLES} | {
    SUDOKU_PUZZLES.name: (GAS_PUZZLES.name, NOT_GAS_PUZZLES.name),
    WIDE_VIEW: tuple(name for name in CATEGORY_TABLES if name != SUDOKU_PUZZLES.name),
}

# The record key column (puzzle or video id) of each of the ten stored tables.
RECORD_KEYS = {
    name: TABLE_SPECS[name].key[0] for name in (*PRIMARY_KEYS, *CATEGORY_TABLES)
}

# The lookup columns of each stored table. Listing a column twice doubles its clustering weight.
LOOKUP_COLUMNS = {
    "video": ("video_id", "video_date", "video_type", "super_category"),
    "video_host": ("video_id", "host"),
    "puzzle": (KEY, "puzzle_type", "source_name", "collection_name", "super_category"),
    "puzzle_subtype": (KEY, "subtype"),
    "puzzle_setter": (KEY, "setter"),
    **{name: (KEY,) for name in CATEGORY_TABLES},
    PENCIL_PUZZLES.name: (KEY, "puzzle_type", KEY),
}

"""Layout of the manually maintained sheet: one row per puzzle, 52 cells per row."""

# Row 0 is a banner.
HEADER_ROW, FIRST_DATA_ROW = 1, 2

# In a video title, this marks an additional puzzle for a video described by another row.
EXTRA_MARKER = "[extra puzzle]"

# The sheet has two columns with the header "Count"; the second is identified by its position.
SECOND_COUNT_CELL = 33
SECOND_COUNT_HEADER = "Count"
SECOND_COUNT_NAME = "Constraint Count"


def _slot_names(prefix: str, count: int) -> tuple[str, ...]:
    return tuple(f"{prefix}_{number}" for number in range(1, count + 1))


def _slot_headers(
    slots: tuple[str, ...], prefix: str, start: int = 1
) -> dict[str, str]:
    return {slot: f"{prefix}{number}" for number, slot in enumerate(slots, start)}


HOST_SLOTS = _slot_names("host", 3)
SUBTYPE_SLOTS = _slot_names("subtype", 12)
SETTER_SLOTS = _slot_names("setter", 5)
AKA_SLOTS = _slot_names("aka", 5)

# Maps each column name to its sheet header, in sheet order.
HEADERS = {
    "puzzle_count": "Count",
    "video_title": "Video Title",
    "video_link": "Link YT",
    "link_label": "Link",
    "video_date": "Date",
    "year_num": "Year",
    "month_name": "Month",
    "month_num": "Month (num)",
    "date_num": "Datenum",
    "length_clock": "Length",
    "length_text": "Video length",
    "inc": "inc",
    "length_seconds": "Time (s)",
    "length_minutes": "Time (m)",
    "host_list": "Host/Solver",
    **_slot_headers(HOST_SLOTS, "Host "),
    "video_type": "Video Type",
    "super_category": "Supercat",
    "subtype_list": "Puzzle Sub-Type / Constraints",
    "subtype_1": "Constraint 1",
    **_slot_headers(SUBTYPE_SLOTS[1:], "", start=2),
    "subtype_count": SECOND_COUNT_NAME,
    "puzzle_title": "Puzzle Title",
    "setter_list": "Setter",
    **_slot_headers(SETTER_SLOTS, "Setter "),
    "aka_list": "AKA",
    **_slot_headers(AKA_SLOTS, "AKA "),
    "source_name": "Source",
    "collection_name": "Collection",
    "gas_num": "GAS #",
    "gas_date": "GAS/GAPP Date",
    "serial_no": "Sr. No.",
}

# These columns are computed by sheet formulas. They are unreliable and are never loaded.
HELPER_COLUMNS = (
    "puzzle_count",
    "link_label",
    "year_num",
    "month_name",
    "month_num",
    "date_num",
    "length_clock",
    "length_text",
    "inc",
    "length_minutes",
    "host_list",
    "subtype_list",
    "subtype_count",
    "setter_list",
    "aka_list",
)

SHEET_COLUMNS = tuple(HEADERS)
LOADED_COLUMNS = tuple(name for name in SHEET_COLUMNS if name not in HELPER_COLUMNS)
SHEET_SCHEMA = ", ".join(f"{name} string" for name in SHEET_COLUMNS)

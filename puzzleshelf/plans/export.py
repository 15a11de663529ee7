"""Export the rows matching a browse request in any of the supported formats."""

from dataclasses import replace

from puzzleshelf.operators import paging
from puzzleshelf.plans.audits import join_parent
from puzzleshelf.plans.browse import BrowseRequest, get_matching_rows
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.specs import FOREIGN_KEYS, HEADINGS, TABLE_SPECS
from puzzleshelf.sources import exports
from puzzleshelf.sources.tables import BASE_TABLES

_LINE_WRITERS = {"csv": exports.write_csv, "ndjson": exports.write_ndjson}
EXPORT_FORMATS = (*_LINE_WRITERS, *exports.JSON_SHAPES)


def export_table(
    catalogue: Catalogue,
    table: str,
    request: BrowseRequest,
    path: str,
    export_format: str = "csv",
    *,
    one_page: bool = False,
    with_labels: bool = False,
) -> None:
    """Write all matching rows, or only the requested page, to the new folder ``path``.

    Every format preserves the requested sort order across files; the JSON shapes write one
    document per page. ``with_labels`` adds the title of each row's parent. Facet selections use
    the index, as they do when browsing.
    """
    spec = TABLE_SPECS[table]
    sort = request.sort or spec.sort
    df = get_matching_rows(
        catalogue.candidates(table, request), spec, replace(request, exclude=())
    )
    if one_page:
        page = paging.page(df, sort, spec.key, request.page_size, request.after)
        df = page.select(*df.columns)
    for foreign_key in FOREIGN_KEYS:
        if with_labels and foreign_key.child == table:
            df = join_parent(df, catalogue.base, foreign_key).select(
                *df.columns, "parent_label"
            )

    headings = {} if table in BASE_TABLES else HEADINGS
    if export_format in _LINE_WRITERS:
        sorted_df = df.orderBy(*paging.sort_order(sort, spec.key)).drop(
            *request.exclude
        )
        _LINE_WRITERS[export_format](sorted_df.withColumnsRenamed(headings), path)
    else:
        documents = exports.build_json_documents(
            df.withColumnsRenamed(headings),
            [headings.get(name, name) for name in spec.key],
            [export_format],
            request.page_size,
            sort._replace(column=headings.get(sort.column, sort.column)),
            [headings.get(name, name) for name in request.exclude],
        )
        exports.write_json_documents(documents.orderBy("page_no"), path)

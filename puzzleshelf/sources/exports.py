"""Export full tables as CSV and JSON. Each task writes its own part of the output."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    from_json,
    inline,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from puzzleshelf.functions import quoted
from puzzleshelf.functions.csv_text import LINE_END, encode_csv_line
from puzzleshelf.functions.json_text import encode_json_value, to_json
from puzzleshelf.operators.ordering import with_position
from puzzleshelf.operators.paging import (
    DEFAULT_PAGE_SIZE,
    Sort,
    page_number,
    sort_order,
)
from puzzleshelf.operators.reshape import explode_entries, record
from puzzleshelf.sources.files import list_names, get_total_bytes, write_text_file

JSON_SHAPES = ("default", "array", "object")

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def _quoted_column(name: str) -> Column:
    """Reference a column whose name may contain spaces or punctuation."""
    return col(quoted(name))


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | StructType)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write RFC 4180 files, each with a header. Arrays and structs are serialized as JSON.

    Lines are encoded here because Spark's CSV writer, given a CRLF line separator, also rewrites
    line breaks inside cells. Empty input produces a single header-only file.
    """
    cells = [
        (
            to_json(_quoted_column(field.name))
            if _is_nested(field)
            else _quoted_column(field.name).cast("string")
        )
        for field in rows.schema
    ]
    is_first_in_partition = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    header = encode_csv_line([lit(name) for name in rows.columns])
    lines = rows.select(
        concat_ws(LINE_END, when(is_first_in_partition, header), encode_csv_line(cells))
    )
    lines.write.option("maxRecordsPerFile", 0).text(path, lineSep=LINE_END)
    spark = rows.sparkSession
    if get_total_bytes(spark, path) == 0:
        part_files = [
            name for name in list_names(spark, path) if name.startswith("part-")
        ]
        header_text = spark.sql("VALUES (1)").select(header).first()[0]
        empty_file = min(part_files, default="part-00000.txt")
        write_text_file(spark, f"{path}/{empty_file}", header_text + LINE_END)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output. Empty strings and nulls are indistinguishable and read as null."""
    flat_schema = StructType(
        [StructField(f.name, StringType()) if _is_nested(f) else f for f in schema]
    )
    rows = spark.read.csv(
        path,
        schema=flat_schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep=LINE_END,
        escape='"',
        mode="FAILFAST",
    )
    return rows.withColumns(
        {
            f.name: from_json(_quoted_column(f.name), f.dataType)
            for f in schema
            if _is_nested(f)
        }
    )


def write_ndjson(rows: DataFrame, path: str) -> None:
    """Write one JSON object per line, including null fields."""
    rows.write.json(path, ignoreNullFields=False)


def read_ndjson(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_ndjson`` output, adding the number of keys on each line as ``n_keys``."""
    parsed = from_json("value", schema, {"mode": "FAILFAST"})
    n_keys = size(json_object_keys("value"))
    return spark.read.text(path).select(inline(array(parsed)), n_keys.alias("n_keys"))


def build_json_documents(
    rows: DataFrame,
    key: Sequence[str],
    shapes: Sequence[str] = JSON_SHAPES,
    page_size: int = DEFAULT_PAGE_SIZE,
    sort: Sort | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Paginate the table, ordered by ``sort`` or its key, into a JSON document per page and shape.

    ``default`` has the column names and one array per row, ``array`` is a list of row objects,
    and ``object`` maps each row's id to its row object. The id is the key as a string, or as JSON
    for a composite key. Columns in ``exclude`` can be sorted on but are omitted from the output.
    """
    output_columns = [name for name in rows.columns if name not in exclude]

    def join_and_wrap(prefix: str, elements: Column, suffix: str) -> Column:
        return concat(lit(prefix), array_join(elements, ","), lit(suffix))

    def encode_row_id(row: Column) -> Column:
        if len(key) == 1:
            return row[key[0]].cast("string")
        return to_json(record(**{name: row[name] for name in key}))

    def encode_row_array(row: Column) -> Column:
        return join_and_wrap(
            "[", array(*(encode_json_value(row[name]) for name in output_columns)), "]"
        )

    def encode_row_object(row: Column) -> Column:
        return to_json(record(**{name: row[name] for name in output_columns}))

    def encode_keyed_row(row: Column) -> Column:
        return concat(
            encode_json_value(encode_row_id(row)), lit(":"), encode_row_object(row)
        )

    page = col("page")
    default_prefix = f'{{"columns":{json.dumps(output_columns)},"rows":['
    json_by_shape = {
        "default": join_and_wrap(
            default_prefix, transform(page, encode_row_array), "]}"
        ),
        "array": join_and_wrap("[", transform(page, encode_row_object), "]"),
        "object": join_and_wrap("{", transform(page, encode_keyed_row), "}"),
    }
    page_metadata = {
        "n_rows": size(page),
        "first_id": encode_row_id(page[0]),
        "last_id": encode_row_id(element_at(page, -1)),
    }
    indexed_row = record(
        position="_position", row=struct(*map(_quoted_column, rows.columns))
    )
    documents = explode_entries(
        {shape: json_by_shape[shape] for shape in shapes}
    ).alias("shape", "json_text")
    return (
        with_position(rows, sort_order(sort or Sort(key[0]), key), "_position")
        .groupBy(page_number("_position", page_size).alias("page_no"))
        .agg(sort_array(collect_list(indexed_row))["row"].alias("page"))
        .withColumns(page_metadata)
        .select("page_no", *page_metadata, documents)
        .select("shape", "page_no", *page_metadata, "json_text")
    )


def write_json_documents(documents: DataFrame, path: str) -> None:
    """Write one document per line, partitioned by shape."""
    # Sort by shape first, or the writer would add its own sort and lose the page order.
    sorted_documents = documents.sortWithinPartitions("shape", "page_no")
    sorted_documents.select("shape", "json_text").write.partitionBy("shape").text(path)

"""Strict parser for externally produced CSV files.

Spark's built-in reader tolerates stray quotes, trims numbers, accepts many date formats and cannot
handle a different column order in each file. Here a record either matches the grammar or is flagged
with a rejection reason. All parsing runs in the JVM.

Small files are parsed whole, without a shuffle. Large files cannot simply be split on newlines,
because quoted fields may contain them. Each chunk of lines is therefore evaluated for both starting
states, outside and inside quotes, and the two results per chunk determine the safe split points.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartmill.operators.frames import materialize, union_all
from cartmill.operators.screening import REASON_COLUMN
from cartmill.schema import ID, INT, PRICE, TEXT, TIME, Field, Table
from cartmill.sources.files import HadoopFileSystem
from cartmill.sources.store import get_input_files

# Possessive quantifiers avoid slow backtracking and stack overflows on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_VALID_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")[^,]*+)'
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
_ENDS_IN_QUOTES = (
    rf'\A(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,\n]*+[,\n])*+"{_INSIDE_QUOTES}\z'
)

MAX_WHOLE_FILE_BYTES = 32 << 20
CHUNK_LINES = 10_000

_TYPE_PATTERNS = {
    ID: r"-?[0-9]+",
    INT: r"-?[0-9]+",
    PRICE: r"-?[0-9]+(\.[0-9]{1,2})?",
    TIME: r"(?!0000)[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}(\.[0-9]{1,6})?",
}


def list_files(spark: SparkSession, path: str) -> list[str]:
    return (
        get_input_files(spark.read.format("binaryFile").load(path))
        if HadoopFileSystem(spark).exists(path)
        else []
    )


def _fields(record: Column) -> Column:
    def parse_field(raw: Column) -> Column:
        unquoted = F.replace(
            F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(raw.startswith('"'), unquoted).when(raw != "", raw)

    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.transform(fields, parse_field)


def _evaluate_once(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression at every reference."""
    return F.explode(F.array(expr))


def _cast_field(field: Field, text: Column) -> Column:
    if field.type == TEXT:
        return text
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[field.type]}\z"), text.try_cast(field.type)
    )


def _split_records(content: Column) -> Column:
    records = F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD)), "")
    return _evaluate_once(records).alias("records")


def _concat_in_order(order_by: str, text: Column) -> Column:
    parts = F.sort_array(F.collect_list(F.struct(order_by, text.alias("text"))))
    return F.array_join(parts["text"], "").alias("content")


def _read_whole_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Return each file's ``path``, ``header``, ``records`` and record offset (``before``)."""
    content = F.regexp_replace(F.col("content").cast(TEXT), r"\A\x{FEFF}", "")
    records_df = (
        spark.read.format("binaryFile")
        .load(files)
        .select("path", _split_records(content))
    )
    return records_df.withColumns(
        {"header": F.get("records", 0), "before": F.lit(0).cast(ID)}
    )


def _read_chunked_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Like :func:`_read_whole_files`, but return one row per file split."""
    uri = F.regexp_replace(
        F.regexp_replace("_metadata.file_path", ":///", ":/"), r"\+", "%2B"
    )
    lines = spark.read.text(files, lineSep="\n").select(
        F.url_decode(uri).alias("path"),
        *("_metadata.file_size", "_metadata.file_block_start", "value"),
        F.monotonically_increasing_id().alias("line"),
    )
    chunk_key = F.struct(
        "file_block_start", F.floor(F.col("line") / CHUNK_LINES)
    ).alias("place")
    text = _concat_in_order("line", F.concat("value", F.lit("\n")))
    chunks = materialize(
        lines.groupBy("path", "file_size", chunk_key).agg(text), "chunks"
    )

    # Each chunk either sets, toggles or preserves the quote state that the next chunk starts in.
    file_window = Window.partitionBy("path")
    content = F.col("content")
    ordered_window = file_window.orderBy("place")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    flips = F.col("flips")
    base_state = F.last(
        F.when(from_outside == from_inside, from_outside.cast(ID) + flips),
        ignorenulls=True,
    )
    # The text reader strips the three-byte BOM, and a newline was appended to every line above.
    lacks_final_newline = (F.sum("bytes").over(file_window) - F.col("file_size")).isin(
        1, -2
    )
    split_plan = (
        chunks.withColumn("from_outside", content.rlike(_ENDS_IN_QUOTES))
        .withColumn("from_inside", F.concat(F.lit('"'), content).rlike(_ENDS_IN_QUOTES))
        .withColumn("bytes", F.octet_length(content))
        .withColumn(
            "flips", F.count_if(from_outside & ~from_inside).over(ordered_window)
        )
        .withColumn(
            "closed", (F.zeroifnull(base_state.over(ordered_window)) + flips) % 2 == 0
        )
        .withColumn("piece", F.count_if("closed").over(preceding_window))
        .withColumn(
            "surplus",
            lacks_final_newline & F.isnull(F.lead("place").over(ordered_window)),
        )
        .select("path", "place", "piece", "surplus")
    )

    original_content = F.substring(
        content, 1, F.length(content) - F.col("surplus").cast(INT)
    )
    splits = chunks.join(split_plan, ["path", "place"]).groupBy("path", "piece")
    splits = splits.agg(
        _concat_in_order("place", original_content), F.min("place").alias("place")
    )
    splits = materialize(
        splits.select("path", "place", _split_records(content)), "records"
    )
    header = (
        F.first(F.get("records", 0), ignorenulls=True)
        .over(ordered_window)
        .alias("header")
    )
    record_offset = F.zeroifnull(F.sum(F.size("records")).over(preceding_window)).alias(
        "before"
    )
    return splits.join(
        splits.select("path", "place", header, record_offset), ["path", "place"]
    )


def parse_files(
    spark: SparkSession, table: Table, base_dir: str, files: Sequence[str]
) -> DataFrame:
    """Parse every record after the header into the table's columns, with a ``reason`` if invalid.

    Each row also has its ``file`` (relative to ``base_dir``), its 1-based ``record_no`` in that file
    and its raw ``text``. A byte-order mark and empty records are skipped. The header may list the
    columns in any order. An empty field is null unless it is quoted, and values are not trimmed.
    """
    get_size = HadoopFileSystem(spark).size
    files_by_reader = defaultdict(list)
    for file in files:
        files_by_reader[
            (
                _read_whole_files
                if get_size(file) <= MAX_WHOLE_FILE_BYTES
                else _read_chunked_files
            )
        ].append(file)
    header = F.col("header")
    records_df = (
        union_all(
            reader(spark, paths).drop("place")
            for reader, paths in files_by_reader.items()
        )
        .withColumn("file", F.substr("path", F.lit(len(base_dir) + 2)))
        .withColumn(
            "names",
            _evaluate_once(F.when(header.rlike(_VALID_RECORD), _fields(header))),
        )
        .select(
            "file", "names", "before", F.posexplode("records").alias("position", "text")
        )
        .withColumn("record_no", F.col("before") + F.col("position"))
        .filter(F.col("record_no") > 0)
        .withColumn("values", _evaluate_once(_fields(F.col("text"))))
    )

    header_matches = F.sort_array("names").eqNullSafe(F.lit(sorted(table.columns)))
    reason = (
        F.when(~header_matches, "the header does not name the table's columns")
        .when(
            ~F.col("text").rlike(_VALID_RECORD),
            "a quote is not closed, or text follows it",
        )
        .when(
            F.size("values") != len(table.fields),
            f"there are not {len(table.fields)} fields",
        )
    )
    typed_columns = []
    for field in table.fields:
        text = F.get("values", (F.array_position("names", field.name) - 1).cast(INT))
        typed_columns.append(_cast_field(field, text).alias(field.name))
        reason = reason.when(
            text.isNotNull() & typed_columns[-1].isNull(), f"{field.name} does not fit"
        )
    return records_df.select(
        "file", "record_no", "text", *typed_columns, reason.alias(REASON_COLUMN)
    )

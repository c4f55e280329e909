"""Readers for match, goal and country CSV files, stored on disk or delivered as table rows.

A file may mix CRLF and LF. Empty lines are skipped, missing fields are null, extra fields are ignored and
values are not trimmed. Columns resolved by name are matched case-insensitively against each file's own header:
missing columns are null, unknown columns are ignored, and the first occurrence of a duplicate name is used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    create_map,
    from_csv,
    get,
    inline,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_substr,
    split,
    struct,
    transform,
    when,
)

from fanpulse.functions.ordering import natural_sort_key
from fanpulse.operators.ranking import with_row_number
from fanpulse.operators.skew import skew_join
from fanpulse.schemas import NUMBER, RESULT_SCHEMAS, to_string_schema
from fanpulse.scratch import materialize, materialize_with_metrics

# Quotes are escaped by doubling. multiLine is disabled because it loses rows in files with mixed line endings.
CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"', "multiLine": "false"}
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Maps CSV header names to schema column names where they differ.
HEADER_ALIASES = {"date": "match_date", "time": "goal_time", "group": "group_name"}


def cast_numeric_columns(df: DataFrame, kind: str) -> DataFrame:
    """Cast the numeric columns of the `kind` schema from string to long. Non-integer values become null."""
    numeric_columns = [
        field.name for field in RESULT_SCHEMAS[kind] if field.dataType == NUMBER
    ]
    return df.withColumns(
        {
            name: regexp_substr(name, lit(INTEGER_PATTERN)).try_cast(NUMBER)
            for name in numeric_columns
        }
    )


def read_csv_strings(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read CSV files of kind `matches`, `goals` or `countries` as strings, resolving columns by name.

    A file whose header contains none of the expected columns is read by position.
    """
    return _parse_by_header(
        *_read_file_lines(spark, path), kind, else_by_position=True
    ).drop("file_id", "line_no")


def read_csv_typed(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read CSV files of kind `matches`, `goals` or `countries` with the declared types."""
    return cast_numeric_columns(read_csv_strings(spark, path, kind), kind)


def read_csv_revisions(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Like `read_csv_typed`, adding `file_id` (in natural file name order) and `line_no` (increasing within a file)."""
    lines, headers = _read_file_lines(spark, path)
    ranked_headers = with_row_number(
        materialize(headers), [natural_sort_key("file_id"), "file_id"]
    )
    parsed_df = _parse_by_header(lines, ranked_headers, kind, else_by_position=True)
    return cast_numeric_columns(
        parsed_df.withColumn("file_id", col("place")).drop("place"), kind
    )


def parse_delivery_revisions(files: DataFrame, kind: str) -> DataFrame:
    """Like `parse_delivery_typed`, but resolve columns by header name."""
    return cast_numeric_columns(
        _parse_by_header(
            *_extract_delivery_lines(files, kind), kind, else_by_position=False
        ),
        kind,
    )


def parse_delivery_strings(files: DataFrame, kind: str) -> DataFrame:
    """Parse all delivered files of one kind by position into string columns, with `file_id` and `line_no`."""
    data_lines, _ = _extract_delivery_lines(files, kind)
    fields = from_csv(
        "line", to_string_schema(RESULT_SCHEMAS[kind]).simpleString(), CSV_OPTIONS
    )
    return data_lines.select("file_id", "line_no", inline(array(fields)))


def parse_delivery_typed(files: DataFrame, kind: str) -> DataFrame:
    """Like `parse_delivery_strings`, but cast columns to the declared types."""
    return cast_numeric_columns(parse_delivery_strings(files, kind), kind)


def _extract_delivery_lines(files: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Split delivered files into data lines (`file_id`, `line_no`, `line`) and headers (`file_id`, `header`)."""
    files = files.filter(col("kind") == kind)
    non_empty_lines = array_remove(split("csv_text", r"\r?\n"), "")
    lines = files.select(
        "file_id", posexplode(non_empty_lines).alias("line_no", "line")
    )
    # Each file arrives as a single value regardless of size, so repartition its lines to parse them in parallel.
    data_lines = lines.filter(col("line_no") > 0).repartition("file_id", "line_no")
    return data_lines, files.select("file_id", get(non_empty_lines, 0).alias("header"))


def _read_file_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Like `_extract_delivery_lines` for files on disk, with the path as `file_id`. Large files stay splittable."""
    line_position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    scan = (
        spark.read.text(path)
        .select("_metadata.file_path", line_position, "value")
        .toDF("file_id", "line_no", "line")
    )
    lines = materialize(scan.filter(col("line") != ""))
    first_line = F.min(
        struct(col("line_no").alias("header_no"), col("line").alias("header"))
    ).alias("first")
    return lines, lines.filter("line_no.file_block_start = 0").groupBy("file_id").agg(
        first_line
    ).select("file_id", "first.*")


def _parse_by_header(
    lines: DataFrame, headers: DataFrame, kind: str, else_by_position: bool
) -> DataFrame:
    """Return the source metadata columns of `lines` and `headers`, followed by the `kind` columns parsed as strings."""
    columns = RESULT_SCHEMAS[kind].names
    headers, metrics = materialize_with_metrics(
        headers, commas=F.max(regexp_count("header", lit(",")))
    )
    field_names = [
        f"field_{index}"
        for index in range(max((metrics["commas"] or 0) + 1, len(columns)))
    ]

    def with_fields(df: DataFrame, csv_line: Column) -> DataFrame:
        parsed = from_csv(
            csv_line,
            ", ".join(f"{field_name} string" for field_name in field_names),
            CSV_OPTIONS,
        )
        return df.select("*", inline(array(parsed))).select(
            *df.columns, array(*field_names).alias("fields")
        )

    alias_map = create_map(
        *(lit(name) for pair in HEADER_ALIASES.items() for name in pair)
    )
    parsed_headers = with_fields(headers, lower(ltrim("header", lit("\ufeff"))))
    parsed_headers = parsed_headers.withColumn(
        "fields", transform("fields", lambda name: coalesce(alias_map[name], name))
    )
    field_indices = transform(
        lit(columns), lambda column: array_position("fields", column).cast("int") - 1
    )
    if else_by_position:
        field_indices = when(array_max(field_indices) >= 0, field_indices).otherwise(
            lit(list(range(len(columns))))
        )
    joined_df = skew_join(
        lines,
        parsed_headers.withColumn("places", field_indices).drop("header", "fields"),
        ["file_id"],
    )
    if "header_no" in joined_df.columns:
        joined_df = joined_df.filter(col("line_no") != col("header_no")).drop(
            "header_no"
        )
    values = (
        get("fields", col("places")[index]).alias(name)
        for index, name in enumerate(columns)
    )
    return with_fields(joined_df, col("line")).select(
        *joined_df.drop("line", "places").columns, *values
    )

"""Parse raw feed lines into clean tweets. Every step is a projection or a filter, so nothing is shuffled."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    rlike,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from fanpulse.functions.ordering import natural_sort_key
from fanpulse.functions.tags import hashtag_texts
from fanpulse.functions.times import format_utc_date, parse_created_at
from fanpulse.schemas import FEED_NOTICE, NUMBER, RAW_TWEET, TEXT, TWEET

# Languages ingested into the store.
INGEST_LANGUAGES = ("en", "fr", "pt")

# Source paths of the columns that are nested or named differently in a raw tweet.
RAW_FIELD_PATHS = {
    "tweet_id": "id_str",
    "user_handle": "user.screen_name",
    "followers": "user.followers_count",
    "user_location": "user.location",
    "is_retweet_id": "retweeted_status.id_str",
}

FEED_COLUMNS = [name for name in TWEET.names if name not in ("created_ts", "date_only")]
LINEAGE_COLUMNS = ("line_id", "file_name")
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}


def is_input_file(path: Column | str) -> Column:
    """Check whether a path within the feed folder is an input file: a non-hidden, top-level `.json` file."""
    return rlike(path, lit(r"^[^./][^/]*\.json\z"))


def file_sort_keys() -> list[Column]:
    """Return sort keys on `file_name` that put files in capture order."""
    return [natural_sort_key("file_name"), col("file_name")]


def filter_input_lines(lines: DataFrame) -> DataFrame:
    """Keep only the lines from input files."""
    return lines.filter(is_input_file("file_name"))


def rebase_line_ids(lines: DataFrame) -> DataFrame:
    """Shift line ids to start at 0, which the store requires in order to number tweets by them."""
    return lines.withColumn(
        "line_id", col("line_id") - lines.agg(F.min("line_id")).scalar()
    )


def parse_lines(lines: DataFrame, schema: StructType = RAW_TWEET) -> DataFrame:
    """Parse each `raw_line` into the schema's fields and add `is_object`, true if it is exactly one JSON object.

    Other lines yield all-null fields. A field with a type mismatch becomes null without affecting other fields.
    """
    # from_json ignores trailing content after the first value. Wrapping the line in an envelope makes that an error.
    # The envelope includes the line's hash as a checksum, which the line itself cannot forge.
    checksum = xxhash64("raw_line")
    envelope_json = concat(
        lit('{"values":['),
        "raw_line",
        lit('],"seal":'),
        checksum.cast("string"),
        lit("}"),
    )

    def parse_envelope(text: Column, payload_type: DataType) -> Column:
        envelope_schema = (
            StructType()
            .add("values", ArrayType(payload_type))
            .add("seal", NUMBER)
            .add("doubtful", TEXT)
        )
        return from_json(text, envelope_schema, STRICT_JSON_OPTIONS)

    def extract_payload(envelope: Column) -> Column:
        is_valid = (
            envelope["doubtful"].isNull()
            & (envelope["seal"] == checksum)
            & (array_size(envelope["values"]) == 1)
        )
        return when(is_valid, get(envelope["values"], 0))

    # A generator blocks predicate pushdown, which would otherwise make Spark parse the line once per filter.
    parsed = lines.withColumn(
        "envelope", explode(array(parse_envelope(envelope_json, schema)))
    )
    # from_json flags both syntax errors and type mismatches as corrupt. Reparse those few lines level by level.
    corrupt_record = col("envelope.doubtful")
    reparsed = _parse_nested_json(
        _let(parse_envelope(corrupt_record, TEXT), extract_payload), schema
    )
    needs_reparse = corrupt_record.isNotNull() & col("raw_line").rlike(r"^\s*\{")
    payload = when(needs_reparse, reparsed).otherwise(extract_payload(col("envelope")))
    validated = parsed.withColumn("object", explode(array(payload)))
    return validated.select(
        *lines.columns, col("object").isNotNull().alias("is_object"), "object.*"
    )


def _parse_nested_json(json: Column, schema: StructType | ArrayType) -> Column:
    """Recursively parse an object or array of objects, reading nested values as strings first to isolate errors."""
    if isinstance(schema, ArrayType):
        return transform(
            from_json(json, ArrayType(TEXT)),
            lambda item: _parse_nested_json(item, schema.elementType),
        )
    nested_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, StructType | ArrayType)
    }
    shallow_schema = StructType(
        [
            StructField(field.name, TEXT) if field.name in nested_types else field
            for field in schema
        ]
    )

    def parse_nested_fields(record: Column) -> Column:
        fields = {
            name: _parse_nested_json(record[name], data_type)
            for name, data_type in nested_types.items()
        }
        return struct(
            *(fields.get(name, record[name]).alias(name) for name in schema.names)
        )

    parsed = from_json(json, shallow_schema)
    return when(
        json.startswith("{"),
        _let(parsed, parse_nested_fields) if nested_types else parsed,
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return get(transform(array(value), func), 0)


def flatten_tweets(raw_tweets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten nested raw tweets into the `keep` columns followed by the thirteen fields that reports need."""
    extracted_cols = {column: col(path) for column, path in RAW_FIELD_PATHS.items()}
    flattened = raw_tweets.withColumns(
        {**extracted_cols, "hashtags": hashtag_texts(col("entities"))}
    )
    return flattened.select(*keep, *FEED_COLUMNS)


def with_time_columns(tweets: DataFrame) -> DataFrame:
    """Add `created_ts` and its UTC date `date_only`. Rows with an unparseable timestamp are kept, with nulls."""
    timestamped = tweets.withColumn("created_ts", parse_created_at("created_at"))
    return timestamped.withColumn("date_only", format_utc_date("created_ts"))


def drop_null_text(tweets: DataFrame) -> DataFrame:
    """Drop rows with null text. Empty strings are kept."""
    return tweets.filter(col("text").isNotNull())


def filter_ingest_languages(
    tweets: DataFrame, langs: Sequence[str] = INGEST_LANGUAGES
) -> DataFrame:
    """Keep the rows whose language is exactly one of `langs`."""
    return tweets.filter(col("lang").isin(*langs))


def clean_tweets(
    raw_tweets: DataFrame,
    langs: Sequence[str] = INGEST_LANGUAGES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten and filter raw tweets, returning the `keep` columns followed by the fifteen tweet columns."""
    return with_time_columns(
        filter_ingest_languages(drop_null_text(flatten_tweets(raw_tweets, keep)), langs)
    )


def parse_tweets(lines: DataFrame) -> DataFrame:
    """Parse feed lines into clean tweets, each with its `line_id` and `file_name`."""
    return clean_tweets(parse_lines(filter_input_lines(lines)), keep=LINEAGE_COLUMNS)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the input lines that `parse_tweets` drops, each with the first `reason` that applies."""
    parsed = parse_lines(
        filter_input_lines(lines), StructType([*RAW_TWEET, *FEED_NOTICE])
    )
    no_text = col("text").isNull()
    reason = (
        when(btrim("raw_line", lit(" \t")) == "", "blank")
        .when(~col("is_object"), "malformed")
        .when(
            no_text & (col("limit").isNotNull() | col("delete").isNotNull()), "notice"
        )
        .when(no_text, "no_text")
        .when(col("lang").isNull() | ~col("lang").isin(*INGEST_LANGUAGES), "language")
    )
    return parsed.select(*LINEAGE_COLUMNS, reason.alias("reason"), "raw_line").filter(
        col("reason").isNotNull()
    )


def extract_deleted_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct `tweet_id` values referenced by delete notices in the feed lines."""
    # Only parse the few lines that could contain the key `delete`, either literally or with Unicode escapes.
    line = col("raw_line")
    candidates = filter_input_lines(lines).filter(
        line.contains("delete") | line.contains(r"\u006") | line.contains(r"\u007")
    )
    deleted_id = col("delete.status.id_str")
    notices = parse_lines(candidates, FEED_NOTICE).filter(
        schema_of_variant(deleted_id) == "STRING"
    )
    return notices.select(deleted_id.cast("string").alias("tweet_id")).distinct()

"""Jobs that load, merge and upsert football results."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, struct
from pyspark.sql.types import StructField, StructType

from fanpulse.operators.matches import enrich_matches
from fanpulse.operators.quality import profile_columns
from fanpulse.operators.selection import filter_not_null, get_latest_per_key
from fanpulse.operators.skew import SkewedKeys, skew_join
from fanpulse.schemas import MATCH, MATCH_KEY, NUMBER, RESULT_SCHEMAS, RESULT_TABLES
from fanpulse.scratch import materialize
from fanpulse.sources.datasets import table_path
from fanpulse.sources.result_files import (
    parse_delivery_revisions,
    parse_delivery_strings,
    parse_delivery_typed,
    read_csv_revisions,
    read_csv_strings,
)
from fanpulse.sources.table import LoadId, Table, partition_by_month

DELIVERED_MATCH_SCHEMA = StructType(
    [StructField("file_id", NUMBER), StructField("line_no", NUMBER), *MATCH]
)


def open_results(spark: SparkSession, data_dir: str, kind: str) -> Table:
    """Open a dataset's typed `matches`, `goals` or `countries` table."""
    schema = RESULT_SCHEMAS[kind]
    partition = (
        partition_by_month("match_date") if "match_date" in schema.names else None
    )
    return Table(
        spark,
        table_path(data_dir, RESULT_TABLES[kind]),
        schema,
        partition,
        spread_by=schema.names,
    )


def load_results(typed_dfs: Mapping[str, DataFrame], data_dir: str) -> DataFrame:
    """Overwrite the table for each given kind and return column profiles of the written data."""
    profiles = []
    for kind, df in typed_dfs.items():
        table = open_results(df.sparkSession, data_dir, kind)
        table.replace(df)
        profiles.append(
            profile_columns(table.read()).select(lit(kind).alias("kind"), "*")
        )
    return reduce(DataFrame.union, profiles)


def load_deliveries(files: DataFrame, data_dir: str) -> DataFrame:
    """Run `load_results` on a table of delivered CSV files. Files of unknown kinds are ignored."""
    return load_results(
        {kind: parse_delivery_typed(files, kind) for kind in RESULT_SCHEMAS}, data_dir
    )


def merge_csv_files(
    spark: SparkSession, matches_path: str, goals_path: str, countries_path: str
) -> DataFrame:
    """Build enriched matches from three CSV paths, keeping every value as its raw string."""
    paths = {"matches": matches_path, "goals": goals_path, "countries": countries_path}
    return enrich_matches(
        **{kind: read_csv_strings(spark, path, kind) for kind, path in paths.items()}
    )


def merge_deliveries(files: DataFrame) -> DataFrame:
    """Build enriched matches like `merge_csv_files`, from a table of delivered CSV files."""
    matches, goals, countries = (
        parse_delivery_strings(files, kind).drop("file_id", "line_no")
        for kind in RESULT_SCHEMAS
    )
    return enrich_matches(materialize(matches), goals, countries)


def publish_matches(
    matches: DataFrame, goals: DataFrame, countries: DataFrame, output_path: str
) -> Table:
    """Overwrite the table at `output_path` with one enriched row per match. Inputs must have `file_id` and `line_no`.

    Tournaments can be redelivered, so inputs are deduplicated: each match or country keeps its last line in the latest file
    containing it, and each match keeps all its goals from the latest file that has any. `file_id` is the match's source file.
    """

    def deduplicate(df: DataFrame, keys: list[str]) -> DataFrame:
        value_columns = df.drop(*keys, "line_no").columns
        return materialize(
            get_latest_per_key(
                filter_not_null(df, *keys),
                keys,
                struct("file_id", "line_no"),
                value_columns,
            )
        )

    goals = materialize(filter_not_null(goals, *MATCH_KEY))
    latest_files = goals.groupBy(*MATCH_KEY).agg(F.max("file_id").alias("file_id"))
    goals = skew_join(goals, latest_files, [*MATCH_KEY, "file_id"], "left_semi")
    enriched = enrich_matches(
        deduplicate(matches, MATCH_KEY), goals, deduplicate(countries, ["country"])
    )
    output_df = enriched.select(*enriched.drop("file_id").columns, "file_id")
    table = Table(
        output_df.sparkSession,
        output_path,
        output_df.schema,
        partition_by_month("match_date"),
        spread_by=MATCH_KEY,
    )
    table.replace(output_df)
    return table


def publish_csv_files(
    spark: SparkSession,
    matches_path: str,
    goals_path: str,
    countries_path: str,
    output_path: str,
) -> Table:
    """Run `publish_matches` on three CSV paths. Within each kind, natural sort order of file names determines recency."""
    paths = {"matches": matches_path, "goals": goals_path, "countries": countries_path}
    return publish_matches(
        *(read_csv_revisions(spark, paths[kind], kind) for kind in RESULT_SCHEMAS),
        output_path,
    )


def publish_deliveries(files: DataFrame, output_path: str) -> Table:
    """Run `publish_matches` on a table of delivered CSV files."""
    return publish_matches(
        *(parse_delivery_revisions(files, kind) for kind in RESULT_SCHEMAS), output_path
    )


def open_match_quarantine(matches: Table) -> Table:
    """Open the quarantine table for rows that `upsert_matches` rejects because their match key is incomplete."""
    return Table(matches.spark, f"{matches.path}/without_key", DELIVERED_MATCH_SCHEMA)


def upsert_matches(files: DataFrame, matches: Table, load_id: LoadId) -> DataFrame:
    """Upsert delivered match files into the match table. A match's latest incoming row replaces all its existing rows.

    Returns the table's rows with their `outcome`: inserted, updated or kept.
    """
    existing = matches.read()
    incoming = materialize(parse_delivery_typed(files, "matches"))
    open_match_quarantine(matches).append(
        incoming.filter(concat(*MATCH_KEY).isNull()), load_id
    )

    valid_incoming = filter_not_null(incoming, *MATCH_KEY)
    incoming_keys = valid_incoming.select(*MATCH_KEY).distinct()
    value_columns = [name for name in MATCH.names if name not in MATCH_KEY]
    affected_months = matches.partitions_of(valid_incoming)
    hot_keys = SkewedKeys(existing, MATCH_KEY)
    unchanged = skew_join(
        matches.read(affected_months), incoming_keys, MATCH_KEY, "left_anti", hot_keys
    )
    latest_incoming = get_latest_per_key(
        valid_incoming, MATCH_KEY, struct("file_id", "line_no"), value_columns
    )
    matches.rewrite(affected_months, unchanged.unionByName(latest_incoming), load_id)

    existing_keys = existing.select(
        *MATCH_KEY, lit("updated").alias("outcome")
    ).distinct()
    outcomes = incoming_keys.join(existing_keys, MATCH_KEY, "left").fillna(
        {"outcome": "inserted"}
    )
    merged = skew_join(matches.read(), outcomes, MATCH_KEY, "left", hot_keys)
    return merged.fillna({"outcome": "kept"}).select(*MATCH.names, "outcome")

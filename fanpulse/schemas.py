"""Explicit schemas. Schema inference is not used, so missing fields are read as null instead of raising an error."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
NUMBER = LongType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return _struct(**dict.fromkeys(schema.names, TEXT))


RAW_TWEET = _struct(
    id_str=TEXT,
    created_at=TEXT,
    timestamp_ms=TEXT,
    text=TEXT,
    lang=TEXT,
    source=TEXT,
    retweet_count=NUMBER,
    favorite_count=NUMBER,
    user=_struct(screen_name=TEXT, followers_count=NUMBER, location=TEXT),
    entities=_struct(hashtags=ArrayType(_struct(text=TEXT))),
    retweeted_status=_struct(id_str=TEXT),
)

# A retweet, with the embedded fields of the original tweet.
RAW_RETWEET = _struct(
    id_str=TEXT,
    created_at=TEXT,
    text=TEXT,
    lang=TEXT,
    retweeted_status=_struct(
        id_str=TEXT, text=TEXT, retweet_count=NUMBER, user=_struct(screen_name=TEXT)
    ),
)

# Limit and delete notices. The ID is a variant to preserve its JSON type, since only strings are valid tweet IDs.
FEED_NOTICE = _struct(
    limit=_struct(track=TEXT), delete=_struct(status=_struct(id_str=VariantType()))
)

TWEET = _struct(
    tweet_id=TEXT,
    created_at=TEXT,
    user_handle=TEXT,
    followers=NUMBER,
    user_location=TEXT,
    text=TEXT,
    lang=TEXT,
    source=TEXT,
    hashtags=ArrayType(TEXT),
    retweet_count=NUMBER,
    favorite_count=NUMBER,
    is_retweet_id=TEXT,
    timestamp_ms=TEXT,
    created_ts=TimestampType(),
    date_only=TEXT,
)

# store_id is a unique surrogate key that increases in arrival order; a redelivered tweet gets a new one.
STORED_TWEET = StructType([StructField("store_id", NUMBER), *TWEET])

SIDES = ("home", "away")
SIDE_STATS = (
    "shots",
    "shots_on_target",
    "possession",
    "fouls",
    "yellow",
    "red",
    "offsides",
    "corners",
)
MATCH_KEY = ["match_date", "home", "away"]

MATCH = _struct(
    match_date=TEXT,
    stage=TEXT,
    home=TEXT,
    away=TEXT,
    home_goals=NUMBER,
    away_goals=NUMBER,
    **{f"{side}_{stat}": NUMBER for side in SIDES for stat in SIDE_STATS},
    extra_time=TEXT,
    home_extra_goals=NUMBER,
    away_extra_goals=NUMBER,
    penalties=TEXT,
    home_pk_taken=NUMBER,
    home_pk_made=NUMBER,
    away_pk_taken=NUMBER,
    away_pk_made=NUMBER,
)

GOAL = _struct(
    match_date=TEXT,
    stage=TEXT,
    home=TEXT,
    away=TEXT,
    team_scored=TEXT,
    player_scored=TEXT,
    goal_time=TEXT,
    own_goal=TEXT,
    penalty=TEXT,
)

COUNTRY = _struct(
    country=TEXT,
    world_ranking=NUMBER,
    tournament_ranking=NUMBER,
    group_name=TEXT,
    group_score=NUMBER,
    group_ranking=NUMBER,
    last16=TEXT,
    qfinals=TEXT,
    sfinals=TEXT,
    finals=TEXT,
    winner=TEXT,
)

RESULT_SCHEMAS = {"matches": MATCH, "goals": GOAL, "countries": COUNTRY}
RESULT_TABLES = {
    "matches": "match_results",
    "goals": "match_goals",
    "countries": "countries",
}

DATASET_TABLES = {
    "stored_tweets": STORED_TWEET,
    "tweet_lines": _struct(line_id=NUMBER, file_name=TEXT, raw_line=TEXT),
    "match_results": MATCH,
    "match_goals": GOAL,
    "countries": COUNTRY,
    "result_files": _struct(file_id=NUMBER, file_name=TEXT, kind=TEXT, csv_text=TEXT),
    "sentiment_labels": _struct(tweet_id=TEXT, sentiment=TEXT, fold=TEXT),
    "account_labels": _struct(user_handle=TEXT, is_bot=BooleanType(), fold=TEXT),
    "rumour_labels": _struct(tweet_id=TEXT, is_rumour=BooleanType(), fold=TEXT),
    "host_cities": _struct(city=TEXT, stadium=TEXT),
}

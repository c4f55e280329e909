"""Join tweets with match results to measure mentions of matches, teams and scorers. Duplicate deliveries count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fanpulse.functions.labels import total
from fanpulse.functions.ordering import top_label_by_score
from fanpulse.functions.tags import distinct_tags, team_tag
from fanpulse.functions.text import lower_text, word_tokens
from fanpulse.functions.times import parse_iso_date, utc_date
from fanpulse.operators.figures import kpi_agg, sums
from fanpulse.operators.football import filter_scored_matches, unpivot_team_games
from fanpulse.operators.selection import filter_not_null
from fanpulse.operators.skew import SkewedKeys, skew_join
from fanpulse.schemas import MATCH_KEY, SIDES
from fanpulse.scratch import materialize, materialize_with_metrics

TEAM_DAY_KEYS = ["match_date", "tag"]
# The Bloom filter of scorer names is broadcast. Each of its rows is one 64-bit word.
BLOOM_BITS_PER_NAME = 32
MAX_BLOOM_WORDS = 1 << 23
PREFIX_BUCKETS = 1_000_000


def compute_match_buzz(matches: DataFrame, tweets: DataFrame) -> DataFrame:
    """For each match, count the tweets and users that tagged either team on match day.

    Counts are aggregated once per team and day. Each match then sums its two teams and subtracts their overlap
    (inclusion-exclusion), which avoids replicating a popular team's tweets for each of its matches.
    """
    match_tags = matches.select(
        *MATCH_KEY, *(team_tag(side).alias(f"{side}_tag") for side in SIDES)
    )
    team_days = match_tags.select(
        "match_date", explode(array("home_tag", "away_tag")).alias("tag")
    ).distinct()
    tags = explode_outer(distinct_tags("hashtags")).alias("tag")
    dated_tweets = filter_not_null(tweets, "date_only")
    mentions = dated_tweets.select(
        col("date_only").alias("match_date"), "store_id", "user_handle", tags
    )
    mentions = materialize(
        skew_join(
            filter_not_null(mentions, "tag"), team_days, TEAM_DAY_KEYS, "left_semi"
        )
    )

    totals = mentions.groupBy(*TEAM_DAY_KEYS).agg(kpi_agg("tweets"), kpi_agg("users"))
    fixtures = match_tags.distinct()
    for side in SIDES:
        join_keys = ["match_date", f"{side}_tag"]
        side_totals = totals.toDF(*join_keys, f"{side}_tweets", f"{side}_users")
        fixtures = skew_join(
            fixtures, side_totals, join_keys, "left", SkewedKeys(match_tags, join_keys)
        )
    fixtures = materialize(fixtures)

    def union_count(metric: str) -> Column:
        return (
            col(f"home_{metric}") + col(f"away_{metric}") - col(f"shared_{metric}")
        ).alias(metric)

    match_counts = fixtures.join(
        _count_audience_overlap(mentions, fixtures), MATCH_KEY, "left"
    ).fillna(0)
    return match_counts.select(
        *MATCH_KEY,
        union_count("tweets"),
        "home_tweets",
        "away_tweets",
        union_count("users"),
    )


def _count_audience_overlap(mentions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """For each match, count the tweets and users that tagged both teams, joining from the team with fewer tweets."""
    home_is_smaller = col("home_tweets") <= col("away_tweets")
    tag_pairs = filter_not_null(fixtures, "home_tweets", "away_tweets").select(
        *MATCH_KEY,
        when(home_is_smaller, col("home_tag")).otherwise(col("away_tag")).alias("tag"),
        when(home_is_smaller, col("away_tag"))
        .otherwise(col("home_tag"))
        .alias("rival"),
    )
    rival_mentions = mentions.withColumnRenamed("tag", "rival")
    rival_tweets = rival_mentions.select(
        "rival", "store_id", lit(True).alias("tags_rival")
    )
    rival_users = rival_mentions.groupBy("match_date", "rival", "user_handle").count()
    return (
        skew_join(mentions, tag_pairs, TEAM_DAY_KEYS)
        .join(rival_tweets, ["rival", "store_id"], "left")
        .groupBy(*MATCH_KEY, "rival", "user_handle")
        .agg(count("tags_rival").alias("with_both"))
        .join(rival_users, ["match_date", "rival", "user_handle"], "left")
        .groupBy(*MATCH_KEY)
        .agg(
            F.sum("with_both").alias("shared_tweets"),
            count("count").alias("shared_users"),
        )
    )


def compute_buzz_after_match(matches: DataFrame, tweets: DataFrame) -> DataFrame:
    """Count team mentions by the `outcome` of the team's latest game and the days since it was played.

    Each team's games are collected into a small array with one entry per date, so a mention joins to one row per team.
    """
    games = (
        unpivot_team_games(filter_scored_matches(matches))
        .groupBy("team", "match_date")
        .agg(F.max("margin").alias("margin"))
    )
    team_histories = (
        filter_not_null(
            games.withColumn("played", parse_iso_date("match_date")), "played"
        )
        .groupBy("team")
        .agg(
            sort_array(collect_list(struct("played", "margin")), asc=False).alias(
                "latest_first"
            )
        )
        .withColumn("tag", team_tag("team"))
    )
    mentions = filter_not_null(tweets, "created_ts").select(
        "store_id",
        "user_handle",
        utc_date("created_ts").alias("day"),
        explode(distinct_tags("hashtags")).alias("tag"),
    )
    games_to_date = F.filter("latest_first", lambda game: game["played"] <= col("day"))
    outcome = (
        when(col("margin") > 0, "win")
        .when(col("margin") == 0, "draw")
        .otherwise("loss")
    )
    return (
        skew_join(mentions, team_histories, ["tag"])
        .select("team", "user_handle", "day", inline(F.slice(games_to_date, 1, 1)))
        .withColumns(
            {"outcome": outcome, "days_after": datediff("day", "played").cast("long")}
        )
        .groupBy("outcome", "days_after")
        .agg(
            count("*").alias("mentions"),
            count_distinct("team").alias("teams"),
            kpi_agg("users"),
        )
    )


def compute_fan_bases(countries: DataFrame, tweets: DataFrame) -> DataFrame:
    """For each team, count its `fans`, the fans who tag no other team, and the fans' tweets that tag it.

    A user is a fan of the team they tag most often, with ties broken by the first tag in code point order.
    Teams without fans are omitted.
    """
    teams = countries.groupBy(team_tag("country").alias("tag")).agg(
        F.min("country").alias("country")
    )
    user_tags = filter_not_null(tweets, "user_handle").select(
        "user_handle", explode(distinct_tags("hashtags")).alias("tag")
    )
    fans = (
        skew_join(
            user_tags.groupBy("user_handle", "tag").count(),
            teams,
            ["tag"],
            "left_semi",
            SkewedKeys(user_tags, ["tag"]),
        )
        .groupBy("user_handle")
        .agg(
            top_label_by_score("tag", "count").alias("tag"),
            count("*").alias("teams"),
            F.max("count").alias("fan_tweets"),
        )
    )
    devoted_fans = count_if(col("teams") == 1).alias("devoted_fans")
    fan_counts = fans.groupBy("tag").agg(
        count("*").alias("fans"), devoted_fans, *sums("fan_tweets")
    )
    return teams.join(fan_counts, "tag").drop("tag")


def count_scorer_mentions(goals: DataFrame, tweets: DataFrame) -> DataFrame:
    """For each date and scorer, count the tweets and users that mention the scorer's full name on that date.

    N-grams from the tweet text are equi-joined with the names. Two bounded lookup tables prefilter that join:
    a prefix index maps the hash of a date and first word to the range of possible name lengths, and a Bloom filter
    sized for all the names sets one bit per name. Hash collisions only cause false positives, which the join drops.
    """
    join_keys = ["match_date", "phrase"]
    scorers, metrics = materialize_with_metrics(
        filter_not_null(goals, "player_scored")
        .groupBy("match_date", "player_scored")
        .agg(count("*").alias("goals"))
        .withColumn("words", word_tokens(lower_text("player_scored")))
        .withColumn("phrase", array_join("words", " "))
        .filter(col("phrase") != ""),
        names=count("*"),
    )

    def prefix_bucket(first_word: Column | str) -> Column:
        return pmod(xxhash64("match_date", first_word), lit(PREFIX_BUCKETS)).alias(
            "bucket"
        )

    num_bloom_words = min(
        metrics["names"] * BLOOM_BITS_PER_NAME // 64 + 1, MAX_BLOOM_WORDS
    )
    bloom_word_index = pmod(xxhash64(*join_keys), lit(num_bloom_words)).alias(
        "sieve_word"
    )
    bit_mask = expr("shiftleft(1L, pmod(hash(phrase), 64))")
    bloom_filter = scorers.groupBy(bloom_word_index).agg(bit_or(bit_mask).alias("bits"))
    length_bounds = F.min(size("words")).alias("shortest"), F.max(size("words")).alias(
        "longest"
    )
    prefix_index = scorers.groupBy(prefix_bucket(get("words", 0))).agg(*length_bounds)
    tokenized = filter_not_null(tweets, "date_only").withColumns(
        {"match_date": col("date_only"), "words": word_tokens(lower_text("text"))}
    )
    candidate_phrases = materialize(
        tokenized.select("*", posexplode_outer("words").alias("index", "word"))
        .select("*", prefix_bucket("word"))
        .join(broadcast(prefix_index), "bucket")
        .withColumn("length", explode(sequence("shortest", "longest")))
        .withColumn(
            "phrase", array_join(F.slice("words", col("index") + 1, col("length")), " ")
        )
        .select(*join_keys, "user_handle", "store_id", bloom_word_index)
        .join(broadcast(bloom_filter), "sieve_word")
        .filter(col("bits").bitwiseAND(bit_mask) != 0)
        .drop("sieve_word", "bits")
    )
    mention_counts = (
        skew_join(
            candidate_phrases,
            scorers.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys, "user_handle")
        .agg(count_distinct("store_id").alias("tweets"))
        .groupBy(*join_keys)
        .agg(total("tweets").alias("tweets"), count("user_handle").alias("users"))
    )
    return scorers.join(mention_counts, join_keys).select(
        "match_date", "player_scored", "goals", "tweets", "users"
    )

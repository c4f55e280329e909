"""Hashtag extraction and join keys for matching tweets to teams and towns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    lit,
    lower,
    replace,
    substring_index,
    transform,
    trim,
)


def hashtag_texts(entities: Column) -> Column:
    """Extract hashtag texts from a raw tweet's `entities`, preserving order, duplicates and nulls."""
    return entities.getField("hashtags").getField("text")


def distinct_tags(hashtags: Column | str) -> Column:
    """Lowercase and deduplicate a tweet's hashtags, dropping nulls."""
    return array_distinct(
        transform(array_compact(hashtags), lambda hashtag: lower(hashtag))
    )


def team_tag(team: Column | str) -> Column:
    """Convert a team name to its hashtag: `North Velia` becomes `northvelia`."""
    return lower(replace(team, lit(" ")))


def town_key(location: Column | str) -> Column:
    """Extract the town join key from a free-text location: the part before the first comma, trimmed and lowercased."""
    return lower(trim(substring_index(location, ",", 1)))

"""SQL expressions and CTEs shared by the DuckDB versions of the queries."""

from fanpulse.schemas import NUMBER, RESULT_SCHEMAS, TWEET


def lower(text: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB's `lower` lacks the rules for dotted I and final sigma."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def words(text: str) -> str:
    """Build SQL that tokenizes text into lowercase runs of word characters."""
    return rf"regexp_extract_all({lower(text)}, '[\pL\pN_]+')"


def parse_iso_date(text: str) -> str:
    """Build SQL that parses a strict `yyyy-MM-dd` date, returning null for anything else."""
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS DATE) END"


def parse_created_ts(text: str) -> str:
    """Build SQL that parses a string like `Mon Jun 02 15:04:05 -0300 2025` into a UTC timestamp."""
    return rf"""CASE WHEN regexp_full_match(
            {text}, '[A-Za-z]{{3}} [A-Z][a-z]{{2}} \d\d \d\d:\d\d:\d\d [+-]\d{{4}} \d{{4}}')
        THEN make_timestamp(epoch_us(try_strptime({text}[5:], '%b %d %H:%M:%S %z %Y'))) END"""


def team_tag(team: str) -> str:
    """Build SQL that normalizes a team name to its hashtag: lowercase, without spaces."""
    return lower(f"replace({team}, ' ', '')")


TWEET_COLUMNS = ", ".join(TWEET.names)
SPLIT_TOKENS_EXPR = rf"list_filter(regexp_split_to_array({lower('text')}, '[\pZ\x09-\x0D\x1C-\x1F\x85]+'), lambda p: p <> '')"
SPLIT_KEYWORDS_EXPR = f"""[trim(p, '.,!?:;') FOR p IN {SPLIT_TOKENS_EXPR}
    IF length(p) > 3 AND p[1] NOT IN ('#', '@') AND p NOT IN ('with', 'http', 'https', 'this', 'that')]"""
WORD_KEYWORDS_EXPR = rf"""[w FOR w IN {words('text')} IF length(w) > 3 AND NOT regexp_full_match(w, '\p{{Nd}}+')
    AND w NOT IN ('with', 'http', 'https', 'this', 'that', 'have', 'your', 'here', 'will', 'from')]"""
CLIENT_EXPR = r"""CASE WHEN source IS NULL THEN 'Unknown'
    WHEN regexp_matches(source, '>[^\n]*</a>') THEN regexp_extract(source, '>([^\n]*?)</a>', 1) ELSE source END"""

# `stored` has all rows, with created_ts as a naive UTC timestamp; `tweets` keeps the latest record per tweet_id;
# `tagged` has one row per stored row and distinct lowercase hashtag.
STORED_CTE = f"""
stored AS (SELECT * REPLACE (make_timestamp(epoch_us(created_ts)) AS created_ts) FROM stored_tweets),
tweets AS (FROM stored WHERE tweet_id IS NOT NULL QUALIFY store_id = max(store_id) OVER (PARTITION BY tweet_id)),
tagged AS (
    SELECT DISTINCT store_id, user_handle, created_ts, date_only, {lower('hashtag')} AS tag
    FROM (SELECT *, unnest(hashtags) AS hashtag FROM stored) WHERE hashtag IS NOT NULL)"""

LINKS_CTE = f"""{STORED_CTE},
links AS (
    SELECT r.user_handle AS retweeter, o.user_handle AS author, r.created_ts
    FROM tweets r JOIN tweets o ON r.is_retweet_id = o.tweet_id WHERE r.user_handle <> o.user_handle)"""


def _json_bigint(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '{path}' AS BIGINT) END"


# `lines` has the input file lines, with `doc` set for JSON objects; `flat` extracts their fields into columns;
# `loaded` has the tweets that pass the ingestion filters.
LOADED_CTE = f"""
lines AS (
    SELECT *, CASE WHEN json_valid(raw_line)
        THEN CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line::JSON END END AS doc
    FROM tweet_lines WHERE file_name LIKE '%.json' AND file_name NOT LIKE '%/%' AND file_name NOT LIKE '.%'),
flat AS (
    SELECT line_id, file_name, doc, doc ->> '$.id_str' AS tweet_id, doc ->> '$.created_at' AS created_at,
        doc ->> '$.user.screen_name' AS user_handle, {_json_bigint('$.user.followers_count')} AS followers,
        doc ->> '$.user.location' AS user_location, doc ->> '$.text' AS text, doc ->> '$.lang' AS lang,
        doc ->> '$.source' AS source,
        [h ->> '$.text' FOR h IN from_json(doc -> '$.entities.hashtags', '["JSON"]')] AS hashtags,
        {_json_bigint('$.retweet_count')} AS retweet_count, {_json_bigint('$.favorite_count')} AS favorite_count,
        doc ->> '$.retweeted_status.id_str' AS is_retweet_id, doc ->> '$.timestamp_ms' AS timestamp_ms
    FROM lines),
loaded AS (
    SELECT *, {parse_created_ts('created_at')} AS created_ts, strftime(created_ts, '%Y-%m-%d') AS date_only
    FROM flat WHERE text IS NOT NULL AND lang IN ('en', 'fr', 'pt'))"""

# Subquery for the tweet IDs referenced by delete notices. Requires `LOADED_CTE`.
DELETED_IDS_SUBQUERY = """(
    SELECT doc ->> '$.delete.status.id_str' AS tweet_id
    FROM lines WHERE json_type(doc, '$.delete.status.id_str') = 'VARCHAR')"""


def _csv_fields(line: str) -> str:
    return f"""[trim(f, '"') FOR f IN regexp_extract_all({line} || ',', '("[^"]*"|[^,]*),', 1)]"""


def delivered_rows_sql(kind: str, typed: bool, by_header: bool = False) -> str:
    """Build a subquery that parses all delivered CSV files of one kind, including `file_id` and `line_no`."""
    columns = []
    for position, field in enumerate(RESULT_SCHEMAS[kind], start=1):
        field_index = f"list_position(names, '{field.name}')" if by_header else position
        value = f"nullif(fields[{field_index}], '')"
        if typed and field.dataType == NUMBER:
            value = f"CASE WHEN regexp_full_match({value}, '[+-]?[0-9]+') THEN try_cast({value} AS BIGINT) END"
        columns.append(f"{value} AS {field.name}")
    return rf"""(
        SELECT file_id, line_no, {', '.join(columns)}
        FROM (SELECT *, {_csv_fields('line')} AS fields,
                [CASE n WHEN 'date' THEN 'match_date' WHEN 'time' THEN 'goal_time' WHEN 'group' THEN 'group_name'
                    ELSE n END FOR n IN {_csv_fields('lower(header)')}] AS names
            FROM (SELECT file_id, lines[1] AS header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
                FROM (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS lines
                    FROM result_files WHERE kind = '{kind}'))
            WHERE line_no > 1 AND line <> ''))"""

"""A small synthetic dataset of edge cases, including deliberately malformed lines.

Values are sampled from short lists, so that ties, duplicates and boundary values are common. The first value of a
list is sampled for at least a third of the rows, which makes it a hot key.
"""

import json
import random
from pathlib import Path

from fanpulse.schemas import NUMBER, RESULT_SCHEMAS
from tests.support import at, write_dataset

USERS = ["wire", "Wire", "ana", "bia", "cid", "dov", "éva", "zoé", "😀", "ｚ", "", None]
TEAMS = [
    "North Velia",
    "NorthVelia",
    "Ostia",
    "OSTIA",
    " Ostia",
    "Érida",
    "Pelmar",
    "Quell",
    "Rovia",
]
HASHTAGS = [
    "NorthVelia",
    "northvelia",
    "Ostia",
    "ÉRIDA",
    "Pelmar",
    "Cup",
    "cup",
    "CUP",
    "ΟΔΟΣ",
    "İz",
    "",
    " ",
    None,
]
PLAYERS = ["Ada Bo", "ada-bo", "Bo", "Bo, Ada", "Ada Bo Cé", "Ada", "???", None]
LOCATIONS = [
    "Bamo",
    " bamo , North",
    "BAMO,",
    "São Vel",
    "Sao Vel",
    "\tBamo",
    "",
    " ",
    ",Bamo",
    None,
]
SOURCES = [
    '<a href="u">Phone</a>',
    "web",
    "<a></a>",
    "<a>Two\nLines</a>",
    "x>a\n<b>c\r</a>d</a>",
    "Unknown",
    "",
    None,
]
WORDS = [
    "goal",
    "GOAL!",
    "this",
    "this,",
    "....",
    "the,",
    "from",
    "#Cup",
    "@ana_fr",
    "2025",
    "٢٠٢٥",
    "équipe",
    "Ada",
]
WORDS += [
    "Ada Bo",
    "bo",
    "Cé",
    "e\u0301quipe",
    "https://z.example/abcd",
    "😀😀😀",
    "𝐠𝐨𝐚𝐥",
    "reportedly?",
]
SPACES = [" ", "  ", "\t", "\n", "\u00a0", "\u2003", "\x85", "\x1c"]
DAYS = [
    "2025-06-02",
    "2025-06-01",
    "2025-06-03",
    "2025-06-06",
    "2025-05-31",
    "02/06/2025",
    "2025-6-2",
    "2025-06-31",
]
GOAL_TIMES = [
    "45",
    "45+2",
    "45+10",
    "46",
    "9",
    "100",
    "045",
    "45+0",
    "90+",
    "?",
    "1234",
    "9" * 25,
    "45+123",
    None,
]
CREATED_AT = [
    "Mon Jun 02 15:04:05 +0000 2025",
    "Mon Jun 02 23:30:00 -0300 2025",
    "Sun Jun 03 00:10:00 +0530 2025",
    "Sat Jul 05 10:00:00 +0000 2025",
    "Tue Jun 31 10:00:00 +0000 2025",
    "Mon Jun 02 25:10:00 +0000 2025",
    "Mon Jun 2 15:04:05 +0000 2025",
    "2025-06-02T12:00:00Z",
    "",
    None,
]
FILE_NAMES = [
    "p2.json",
    "p10.json",
    "P2.json",
    "p02.json",
    "p.json",
    "7 a+b%[c]é.json",
    "_p3.json",
]
FILE_NAMES += [f"p{'9' * 22}.json", ".p4.json", "p5.JSON", "p6.json.tmp", "old/p7.json"]
MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "4096",
    "connection reset",
    "{}",
    '[{"text":"in a list","lang":"en"}]',
    '{"text":"cut","lang":"en","user":{"screen_name":"an',
    '{"text":"tail","lang":"en"} and more',
    '{"text":"one","lang":"en"}{"text":"two","lang":"en"}',
    '{"text":"bad token","lang":"en","user":{"followers_count":tru},"x":1}',
    "{'text':'quotes','lang':'en'}",
    '{"limit":{"track":3}}',
    '{"limit":7}',
    '{"delete":{"status":{"id_str":"1"}}}',
    '{"delete":{"status":{"id_str":"12"}}}',
    '{"d\\u0065lete":{"status":{"id_str":"15"}}}',
    '{"delete":{"status":{"id_str":13}}}',
    '{"delete":{"status":{"id_str":"14"}}',
]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def tweet_id(self) -> str | None:
        return self.pick(
            [
                "1",
                None,
                *map(str, range(2, 400)),
                *(str(number << 47) for number in range(1, 5)),
            ]
        )

    def retweeted_id(self) -> str | None:
        return (
            self.pick(["2", "", "gone", *map(str, range(1, 60))])
            if self.random.random() < 0.4
            else None
        )

    def count(self) -> int | None:
        return self.pick([0, 1, 10, 1_234, 1_234_567, None])

    def text(self) -> str:
        words = (
            self.pick(WORDS) + self.pick(SPACES)
            for _ in range(self.random.randrange(8))
        )
        return self.pick(["Ada Bo scores", "", *["".join(words)] * 6])

    def hashtags(self) -> list | None:
        tags = [self.pick(HASHTAGS) for _ in range(self.random.randrange(5))]
        return self.random.choice([None, *[tags] * 9])

    def stored_tweet(self, store_id: int) -> dict:
        seconds = (
            self.pick([0, 1, 2, 4, -1, 12]) * 86_400
            + self.pick([*range(14), 72, 71]) * 600
        )
        created_ts = at(seconds + self.pick([0, 0, 0, 1, -1, 0.5]))
        millis = int((created_ts - at(0)).total_seconds() * 1000) + 1_748_865_600_000
        return {
            "store_id": store_id,
            "tweet_id": self.tweet_id(),
            "created_at": self.pick(CREATED_AT),
            "user_handle": self.pick(USERS),
            "followers": self.count(),
            "user_location": self.pick(LOCATIONS),
            "text": self.text(),
            "lang": self.pick(["en", "fr", "fr", "pt", "pt", "EN"]),
            "source": self.pick(SOURCES),
            "hashtags": self.hashtags(),
            "retweet_count": self.count(),
            "favorite_count": self.count(),
            "is_retweet_id": self.retweeted_id(),
            "timestamp_ms": self.pick(
                [
                    str(millis),
                    str(millis + 999),
                    str(millis // 1000),
                    "9" * 19,
                    "-5",
                    "",
                    None,
                ]
            ),
            "created_ts": self.random.choice([None, *[created_ts] * 12]),
            "date_only": self.random.choice(
                [None, "", "a/b", *[created_ts.date().isoformat()] * 20]
            ),
        }

    def raw_line(self) -> str:
        if self.random.random() < 0.3:
            return self.random.choice(MALFORMED_LINES)
        tags = self.hashtags()
        tweet = {
            "id_str": self.tweet_id(),
            "created_at": self.pick(CREATED_AT),
            "text": self.random.choice([None, *[self.text()] * 9]),
            "lang": self.pick(["en", "fr", "pt", "fr", "de", "EN", " en", None]),
            "source": self.pick(SOURCES),
            "user": {
                "followers_count": self.pick([7, 8, "100+", 1.5, None]),
                "screen_name": self.pick(USERS),
                "location": self.pick(LOCATIONS),
                "lang": "en",
            },
            "entities": {
                "hashtags": tags and [{"text": tag, "indices": [0, 1]} for tag in tags]
            },
            "retweet_count": self.pick([3, 0, "100+", "12", 2**70, None]),
            "favorite_count": self.count(),
            "retweeted_status": {
                "id_str": self.retweeted_id(),
                "text": "inner",
                "retweet_count": 99,
            },
            "timestamp_ms": "1748865600000",
        }
        sampled_fields = {
            name: value for name, value in tweet.items() if self.random.random() < 0.93
        }
        return json.dumps(sampled_fields, ensure_ascii=self.random.random() < 0.5)

    def result_row(self, kind: str) -> dict:
        choices = {
            "match_date": DAYS,
            "stage": ["Group-1", "Group-2", "group-3", "Final", None],
            "home": TEAMS,
            "away": TEAMS[::-1],
            "country": [*TEAMS[:-2], "Nowhere"],
            "team_scored": [*TEAMS, None],
            "player_scored": PLAYERS,
            "goal_time": GOAL_TIMES,
            "world_ranking": [1, 5, 11, 21, 40, None],
        }
        return {
            field.name: self.pick(
                choices.get(
                    field.name,
                    (
                        [1, 0, 2, None]
                        if field.dataType == NUMBER
                        else ["N", "Y", "y", None]
                    ),
                )
            )
            for field in RESULT_SCHEMAS[kind]
        }

    def result_rows(self, kind: str, count: int) -> list[dict]:
        rows = [self.result_row(kind) for _ in range(count)]
        return rows + rows[: count // 5]

    def csv_text(self, kind: str, count: int) -> str:
        lines = [",".join(name.title() for name in RESULT_SCHEMAS[kind].names)]
        for row in self.result_rows(kind, count):
            texts = ["" if value is None else str(value) for value in row.values()]
            fields = [f'"{text}"' if "," in text else text for text in texts]
            fields[self.random.randrange(len(fields))] = self.pick(
                ["n/a", " 4", "1.0", "-3", '""', "a\\b", "#"]
            )
            lines.append(
                ",".join(
                    self.pick(
                        [
                            fields,
                            fields,
                            fields[:3],
                            fields[:-2],
                            [*fields, "extra"],
                            [],
                        ]
                    )
                )
            )
        return (
            "".join(line + self.pick(["\r\n", "\n"]) for line in lines[:-1]) + lines[-1]
        )

    def tables(self) -> dict[str, list[dict]]:
        tweets = [
            self.stored_tweet(store_id)
            for store_id in self.random.sample(range(10**12), 600)
        ]
        lines = [
            {"file_name": self.pick(FILE_NAMES), "raw_line": self.raw_line()}
            for _ in range(300)
        ]
        lines += [
            {"file_name": "broken.json", "raw_line": line} for line in MALFORMED_LINES
        ]
        lines += [{"file_name": "blank.json", "raw_line": ""}]
        file_specs = [("matches", 20), ("goals", 40), ("countries", 4)] * 2
        files = [
            {"kind": kind, "csv_text": self.csv_text(kind, count)}
            for kind, count in file_specs
        ]
        files += [
            {"kind": "referees", "csv_text": "Name\nAda"},
            {"kind": "goals", "csv_text": ""},
        ]
        folds = ["train", "train", "test"]
        sentiments = ["positive", "negative", "mixed"]
        return {
            "stored_tweets": tweets,
            "tweet_lines": [
                {"line_id": 7 * index - 50, **line} for index, line in enumerate(lines)
            ],
            "match_results": self.result_rows("matches", 80),
            "match_goals": self.result_rows("goals", 200),
            "countries": self.result_rows("countries", 12),
            "result_files": [
                {"file_id": 9 - n, "file_name": "sent.csv", **file}
                for n, file in enumerate(files)
            ],
            "sentiment_labels": [
                {
                    "tweet_id": str(n),
                    "sentiment": self.pick(sentiments),
                    "fold": self.pick(folds),
                }
                for n in range(150)
            ],
            "account_labels": [
                {"user_handle": user, "is_bot": n % 2 == 0, "fold": folds[n % 3]}
                for n, user in enumerate(USERS[:-1])
            ],
            "host_cities": [
                {"city": city, "stadium": "Arena"}
                for city in ("Bamo", "BAMO", "São Vel", "Quiet")
            ],
        }


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    """Write the dataset and return its path."""
    return write_dataset(folder, **EdgeCaseGenerator(seed).tables())

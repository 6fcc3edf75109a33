"""Generate small tables of edge cases that still satisfy their key constraints.

All data is synthetic, and many response bodies are intentionally corrupted. Floating-point values are
multiples of 1/8, so their sums do not depend on the order of addition.
"""

import json
import random

from matchlytics.rules import POSITIONS
from tests.builders import at, make_match_document, epoch_millis, response, write_tables

EDGE_CASE_IDS = [
    *("", " ", "007", "7", "1e3", "null", "2024-03-04", "Abc", "abc", "abc "),
    *("a/b", "a=b", "100%", "..", "_hidden", "__HIVE_DEFAULT_PARTITION__", "x" * 300),
    *("한글", "￮", "😀", "é", "é", 'say "hi"\\', "two\nlines"),
]
VERSIONS = [
    "3.9.1",
    "3.9.2",
    "3.10",
    "3.10.7.7",
    "03.9.1",
    "3.1",
    "3",
    "3.x.1",
    "3.10\n",
    "1234567890.1",
    "",
    None,
]
PERKS = [
    '{"styles":[{"selections":[{"perk":101},{"perk":5}]}]}',
    '{ "other": 1, "styles": [ {"selections": [ {"perk": 102} ]} ] }',
    '{"styles":[{"selections":[{"perk":103}]}]',
    '{"styles":[{"selections":[{"perk":104}]}]} and more',
    "{'styles':[{'selections':[{'perk':105}]}]}",
    '[{"styles":[{"selections":[{"perk":106}]}]}]',
    *(
        '{"styles":[]}',
        '{"styles":[null]}',
        '{"styles":[{"selections":[]}]}',
        "{}",
        "",
        None,
    ),
]
UNKNOWN_FIELDS = {
    "with.dot": [1, 2.5, None],
    "with space": ["text", 3],
    "back`tick": [True, False],
    "slot": [4],
    "alwaysNull": [None],
    "nested": [{"deeper": 1}, [1, 2]],
    "digits": ["12"],
    "한글": [0.125, -3],
}


def write_edge_case_tables(folder, seed=1):
    return write_tables(folder, **EdgeCaseTableGenerator(seed).all())


class EdgeCaseTableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.players = EDGE_CASE_IDS + [f"p{i}" for i in range(400)]
        self.summoners = EDGE_CASE_IDS + [f"s{i}" for i in range(60)]
        self.stored_matches = EDGE_CASE_IDS + [f"m{i}" for i in range(400)]
        self.landed_matches = self.stored_matches[:70] + [f"new{i}" for i in range(70)]

    def all(self):
        participants = [
            row for match_id in self.stored_matches for row in self.match_rows(match_id)
        ]
        return {
            "summoners": self.ladder(),
            "summoners_puuid": [
                self.profile_row(puuid) for puuid in self.players if self.chance(0.85)
            ],
            "match_result": self.headers(participants),
            "match_by_summoners": participants,
            "ladder_responses": self.feed(40, self.ladder_answer),
            "profile_responses": self.feed(300, self.profile_answer),
            "match_list_responses": self.feed(400, self.match_list_answer),
            "match_responses": self.feed(350, self.match_answer),
        }

    def chance(self, probability):
        return self.random.random() < probability

    def pick(self, *values):
        return self.random.choice(values)

    def maybe(self, value):
        return None if self.chance(0.06) else value

    def popular(self, values):
        """Sample from ``values`` with skew, returning the first value at least a third of the time."""
        return (
            values[0]
            if self.chance(1 / 3)
            else values[int(len(values) * self.random.random() ** 3)]
        )

    def moment(self):
        """Return a timestamp that often ties with others or falls on a day, hour or DST boundary."""
        day = self.pick(0, 1, 2, 4, 5, 6, 7, 9)
        hour = self.pick(0, 2, 3, 23)
        return at(days=day, hours=hour, microseconds=self.pick(0, 0, 1, -1, 1000))

    def line_up(self, size):
        players = {}
        while len(players) < size:
            players[self.popular(self.players)] = True
        return list(players)

    def ladder_entry(self):
        return {
            "summonerId": self.popular(self.summoners),
            "summonerName": self.maybe(
                self.pick("Ann", "Ann", "Ann", "ann", "Ann ", "", "😀")
            ),
            "leaguePoints": self.maybe(self.random.randint(-2, 8)),
            "wins": self.maybe(2**40),
        }

    def ladder(self):
        rows = [{**self.ladder_entry(), "regDate": self.moment()} for _ in range(900)]
        return list({(row["summonerId"], row["regDate"]): row for row in rows}.values())

    def profile(self, puuid):
        return {
            "puuid": puuid,
            "name": self.maybe(self.pick(*EDGE_CASE_IDS)),
            "summonerLevel": self.pick(1, 2, None),
        }

    def profile_row(self, puuid):
        summoner_id = self.maybe(self.popular(self.summoners))
        return {
            **self.profile(puuid),
            "summonerId": summoner_id,
            "regDate": self.maybe(self.moment()),
        }

    def match_rows(self, match_id):
        num_players = 10 if self.chance(0.8) else self.pick(0, 1, 4, 9, 11, 14, 60)
        maybe_null = self.maybe if self.chance(0.4) else lambda value: value
        first_team_wins = self.chance(0.5)
        for slot, puuid in enumerate(self.line_up(num_players)):
            champion_id = self.pick(1, 2, 3, 3) + 2 * (slot % 5)
            position = (
                POSITIONS[slot % 5]
                if self.chance(0.9)
                else self.pick("", "top", "TOP ", "TOP", None)
            )
            yield {
                "matchId": match_id,
                "puuid": puuid,
                "teamId": maybe_null(
                    300 if self.chance(0.01) else 100 if 2 * slot < num_players else 200
                ),
                "championId": maybe_null(champion_id),
                "championName": maybe_null(
                    f"C{champion_id}"
                    if self.chance(0.97)
                    else self.pick("C1", f"c{champion_id}")
                ),
                "teamPosition": position,
                "individualPosition": self.pick(position, "Invalid", None),
                "lane": self.pick("NONE", "", None),
                "win": maybe_null((2 * slot < num_players) == first_team_wins),
                "perks": self.pick(*PERKS),
                "bansChampionId": maybe_null(self.pick(-1, 0, 1, 1, 2, 3, 5, 8, 9, 77)),
                "gameLength": self.pick(180.0, 299.875, 300.0, 1800.5, None),
                "playedChampSelectPosition": self.pick(0, 1, None),
                **{
                    name: maybe_null(self.chance(0.1))
                    for name in ("firstBloodKill", "firstDragon", "firstBaron")
                },
                **{
                    name: maybe_null(self.random.randint(0, 3))
                    for name in (
                        "turretKills",
                        "soloKills",
                        "totalDamageTaken",
                        "totalDamageDealtToChampions",
                    )
                },
                **{
                    name: maybe_null(self.random.randint(-2, 60) / 8)
                    for name in (
                        "kda",
                        "damagePerMinute",
                        "goldPerMinute",
                        "visionScorePerMinute",
                    )
                },
            }

    def headers(self, participants):
        players_by_match = {match_id: [] for match_id in self.stored_matches}
        for row in participants:
            players_by_match[row["matchId"]].append(row["puuid"])
        chain = [self.players[1], *(f"link{i}" for i in range(8))]
        players_by_match |= {f"chain{i}": chain[i : i + 2] for i in range(8)}
        players_by_match |= {
            "island": ["alone", "BOT", "apart"],
            "computers": ["BOT", "BOT"],
        }
        return [
            self.header(*match)
            for match in players_by_match.items()
            if match[0].startswith("c") or self.chance(0.93)
        ]

    def header(self, match_id, players):
        puuids = (
            players
            if self.chance(0.9) or len(players) < 4
            else [*players[1:], "", "BOT", players[1]]
        )
        day = self.pick(-30, -8, -1, 0, 1, 2, 5, 6, 7, 9)
        hour = self.pick(0, 1, 2, 3, 23)
        return {
            "matchId": match_id,
            "participants": (
                ",".join(puuids) if len(players) < 4 else self.maybe(",".join(puuids))
            ),
            "gameStartTimestamp": self.maybe(
                epoch_millis(days=day, hours=hour, milliseconds=self.pick(0, 0, 1, -1))
            ),
            "gameDuration": self.maybe(self.random.randint(0, 3000)),
            "gameId": 2**62 + 1,
            "gameName": self.pick("", " padded ", None),
            "gameVersion": self.popular(VERSIONS),
            "platformId": self.pick("A", "a", "", None),
            "queueId": self.maybe(420 if self.chance(0.9) else 450),
        }

    def feed(self, count, make_payload):
        rows = []
        for response_id in self.random.sample(range(10 * count), count):
            key, body = make_payload()
            status = 200 if self.chance(0.8) else self.pick(429, 429, 204, 500, None)
            rows.append(
                response(response_id, key, self.as_text(body), status, self.moment())
            )
        duplicates = [self.popular(rows) for _ in range(count // 4)]
        return self.random.sample(rows + duplicates, len(rows) + len(duplicates))

    def as_text(self, body):
        text = json.dumps(
            body, ensure_ascii=self.chance(0.5), indent=self.pick(None, None, 1)
        )
        if self.chance(0.85):
            return text
        truncated = text[: self.random.randrange(len(text))]
        edge_case_bodies = [
            None,
            "",
            " ",
            "null",
            "3",
            '"text"',
            "{}",
            "<html>",
            truncated,
            text[:-1],
            f" {text}\n",
        ]
        return self.pick(
            *edge_case_bodies,
            text + " more",
            text + text[-1],
            f"{text},{text}",
            text.replace('"', "'"),
        )

    def ladder_answer(self):
        entries = [self.ladder_entry() for _ in range(self.pick(0, 5, 30))]
        entries += self.pick([], [None], [{"leaguePoints": 3}])
        return self.pick("north", "south"), {
            "tier": "SUMMIT",
            "entries": self.maybe(entries),
        }

    def profile_answer(self):
        return self.popular(self.summoners), self.profile(
            self.maybe(self.popular(self.players))
        )

    def match_list_answer(self):
        match_ids = [
            self.maybe(self.pick(*self.landed_matches))
            for _ in range(self.pick(0, 3, 5, 5, 5, 9))
        ]
        return self.popular(self.players), match_ids

    def match_answer(self):
        match_id = self.pick(*self.landed_matches)
        num_players = 10 if self.chance(0.85) else self.pick(0, 9, 11)
        document = make_match_document(
            self.maybe(match_id),
            self.line_up(num_players),
            self.maybe(self.pick(420, 420, 420, 450)),
        )
        for player in document["info"]["participants"]:
            self.vary_player(player)
        document["metadata"]["gameMode"] = "FROM_METADATA"
        document["info"]["gameMode"] = self.pick("FROM_INFO", None)
        info = document["info"]
        for node, probability in (
            (info["participants"], 0.4),
            (info["teams"], 0.3),
            (document, 0.15),
        ):
            if self.chance(probability):
                self.spoil(node)
        return (
            match_id if self.chance(0.95) else self.pick(*self.landed_matches)
        ), document

    def vary_player(self, player):
        for fields in (player, player["challenges"]):
            fields.update(
                {
                    name: self.pick(*values)
                    for name, values in UNKNOWN_FIELDS.items()
                    if self.chance(0.1)
                }
            )
            if self.chance(0.2):
                fields.update(
                    turretKills=self.pick(7, 8, None), kda=self.pick(2, 0.5, None)
                )
            if self.chance(0.03):
                fields["puuid"] = self.players[0]

    def spoil(self, node):
        """Null out or delete one random field or element of ``node`` in place, at any depth."""
        while node:
            key = self.pick(*(node if isinstance(node, dict) else range(len(node))))
            if (
                isinstance(node[key], (dict, list))
                and key != "perks"
                and self.chance(0.85)
            ):
                node = node[key]
                continue
            if self.chance(0.5):
                node[key] = None
            else:
                del node[key]
            return

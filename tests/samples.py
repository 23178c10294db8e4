"""Builders for sample match documents and table rows. All teams, people and results are fictional."""

import datetime
import hashlib
import json
import os


def ball(
    runs=1, batter="Ann", bowler="Cat", non_striker="Bea", extras=None, **overrides
):
    extra_runs = sum((extras or {}).values())
    run_breakdown = {"batter": runs, "extras": extra_runs, "total": runs + extra_runs}
    delivery = {
        "batter": batter,
        "bowler": bowler,
        "non_striker": non_striker,
        "runs": run_breakdown,
    }
    return delivery | ({"extras": extras} if extras is not None else {}) | overrides


def innings(team, *overs):
    return {
        "team": team,
        "overs": [
            {"over": number, "deliveries": balls} for number, balls in enumerate(overs)
        ],
    }


def document(number, teams=("Larks", "Wrens"), played=None, revision=1, **info):
    """Build a complete match document. Unless ``played`` overrides the innings, the first team wins by 8 runs to 4."""

    def build_delivery(batting_team, bowling_team, runs, **overrides):
        return ball(
            runs,
            f"{batting_team} 1",
            f"{bowling_team} 2",
            f"{batting_team} 2",
            **overrides,
        )

    team_a, team_b = teams
    if played is None:
        wickets = [{"player_out": f"{team_b} 1", "kind": "bowled"}]
        played = [
            innings(
                team_a,
                [
                    build_delivery(team_a, team_b, 6),
                    build_delivery(team_a, team_b, 1, extras={"noballs": 1}),
                ],
            ),
            innings(
                team_b,
                [build_delivery(team_b, team_a, 4)],
                [build_delivery(team_b, team_a, 0, wickets=wickets)],
            ),
        ]
    defaults = {
        "match_type_number": number,
        "match_type": "T20",
        "overs": 20,
        "city": "Exton",
        "venue": "The Meadow",
        "dates": ["2020-03-01"],
        "teams": list(teams),
        "toss": {"winner": team_a, "decision": "bat"},
        "outcome": {"winner": team_a},
        "players": {team: [f"{team} 1", f"{team} 2"] for team in teams},
        "officials": {"match_referees": ["Rae"], "umpires": ["Uma", "Ulf"]},
    }
    meta = {"data_version": "1.0.0", "created": "2020-03-02", "revision": revision}
    return {"meta": meta, "info": defaults | info, "innings": played}


def arrival_timestamp(day):
    return datetime.datetime(2020, 1, 1) + datetime.timedelta(days=day)


def as_json(content):
    """Serialise ``content`` to JSON, returning strings unchanged."""
    return content if isinstance(content, str) else json.dumps(content)


def landing_row(name, content, day=0):
    """Build a landing table row."""
    load_path = name.partition("/")[0]
    return {
        "file_name": name,
        "load_path": load_path,
        "modified_ts": arrival_timestamp(day),
        "file_text": as_json(content),
    }


def write_landing_file(landing_dir, name, content, day=0):
    """Write a landing file atomically via a hidden temporary file, so loaders never read a partial file."""
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_bytes(
        content if isinstance(content, bytes) else as_json(content).encode()
    )
    mtime = arrival_timestamp(day).replace(tzinfo=datetime.UTC).timestamp()
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(path)


def lineage(name="a.json", day=0):
    return {
        "stg_file_name": name,
        "stg_file_row_number": 1,
        "stg_file_hashkey": hashlib.sha256(name.encode()).hexdigest(),
        "stg_modified_ts": arrival_timestamp(day),
    }


def raw_row(content, name="a.json", day=0):
    return lineage(name, day) | {
        key: as_json(content[key]) for key in ("meta", "info", "innings")
    }


def header_row(number, name=None, day=0, **columns):
    defaults = {
        "match_type_number": number,
        "match_stage": "NA",
        "event_date": datetime.date(2020, 3, 1),
        "match_type": "T20",
        "overs": "20",
        "city": "Exton",
        "venue": "The Meadow",
        "first_team": "Larks",
        "second_team": "Wrens",
        "match_result": "Result Declared",
        "winner": "Larks",
        "toss_winner": "Larks",
        "toss_decision": "Bat",
        "match_referee": "Rae",
    }
    return defaults | lineage(name or f"{number}.json", day) | columns


def squad_rows(number, team, *players):
    base_row = {"match_type_number": number, "country": team} | lineage(
        f"{number}.json"
    )
    return [base_row | {"player_name": player} for player in players]


def delivery_row(number, delivery_no=1, name=None, day=0, **columns):
    defaults = {
        "match_type_number": number,
        "team_name": "Larks",
        "innings_no": 1,
        "over_no": 1,
        "delivery_no": delivery_no,
        "bowler": "Cat",
        "batter": "Ann",
        "non_striker": "Bea",
        "runs": 1,
        "extras": 0,
        "total": 1,
    }
    return defaults | lineage(name or f"{number}.json", day) | columns


def match_fact_row(match_id, team_a_id=1, team_b_id=2, **columns):
    dimension_keys = dict.fromkeys(
        ("date_id", "referee_id", "match_type_id", "venue_id"), 1
    )
    team_keys = dict.fromkeys(
        ("team_a_id", "toss_winner_team_id", "winner_team_id"), team_a_id
    )
    labels = {"toss_decision": "Bat", "match_result": "Result Declared"}
    return (
        {"match_id": match_id, "team_b_id": team_b_id}
        | dimension_keys
        | team_keys
        | labels
        | columns
    )


def delivery_fact_row(match_id, **columns):
    foreign_keys = {
        "match_id": match_id,
        "team_id": 1,
        "bowler_id": 3,
        "batter_id": 1,
        "non_striker_id": 2,
    }
    labels = dict.fromkeys(("extra_type", "player_out", "player_out_kind"), "None")
    return foreign_keys | {"over_no": 1, "runs": 1, "extra_runs": 0} | labels | columns

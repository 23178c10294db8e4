"""Build a copy of the test tables with every kind of dirty data that the jobs must handle.

The edge-case rows and corrupted texts below are synthetic test data.
"""

import datetime
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.samples import (
    ball,
    delivery_fact_row,
    delivery_row,
    document,
    header_row,
    innings,
    landing_row,
    match_fact_row,
    raw_row,
    squad_rows,
)
from tests.support import PLAIN_TABLES, arrow_table

# Tables that get duplicate rows, mapped to the columns in which random values are then set to null.
COLUMNS_TO_NULL = {
    "match_raw": (),
    "match_details": (),
    "match_players": (),
    "deliveries": (
        "non_striker",
        "runs",
        "extras",
        "total",
        "extra_type",
        "extra_runs",
        "player_out_kind",
    ),
    "stored_delivery_facts": ("runs",),
}

TWO_WICKETS = [
    {
        "player_out": "Ann",
        "kind": "caught",
        "fielders": [{"substitute": True, "name": "Zoë"}],
    },
    {"player_out": "Bea", "kind": "run out"},
]

EDGE_CASE_DOCUMENTS = [
    document(
        "9001",
        season=2020,
        city="\\n",
        event={"name": "null", "match_number": "", "stage": "Final"},
        toss={"winner": "Larks", "decision": "BAT first"},
        players={
            "Larks": ["Ann", "Bea", "Ann", None, ""],
            "Wrens": ["Cat", "Ann"],
            "St. Mary's": "nobody",
        },
        played=[
            innings(
                "Larks", [ball(extras={"noballs": 1, "byes": 2}, wickets=TWO_WICKETS)]
            ),
            innings(
                "Wrens",
                [ball() | {"runs": {"batter": "4", "extras": "n/a", "total": 4.5}}],
                [],
            ),
            innings("Larks", [ball(extras={}, wickets=[]), ball(bowler=None)]),
            innings(None, [ball()]),
        ],
    ),
    document(
        9002,
        played=[
            None,
            7,
            {"team": "Larks", "overs": {"over": 0}},
            {
                "team": "Larks",
                "overs": [
                    {"deliveries": [ball()]},
                    {"over": "1", "deliveries": [ball(), None, "dot"]},
                ],
            },
            innings(
                "Wrens",
                [ball() | {"runs": 4, "extras": [1], "wickets": {"kind": "bowled"}}],
            ),
            innings("Wrens", [ball() | {"extras": {"wides": None}, "wickets": [None]}]),
        ],
    ),
    document(
        9003, dates=["2020-02-30"], outcome={"winner": None, "result": "tie"}, played=[]
    ),
    document(
        9004,
        outcome={"result": "draw"},
        officials={"match_referees": [None, "Second"], "umpires": "Uma"},
    ),
    document(
        9005, played=[innings("Larks", [ball(4, "Larks 1", "Wrens 2", "Larks 2")])]
    ),
    document("unknown"),
    {"meta": {}, "info": {}, "innings": []},
]

EDGE_CASE_FILES = [
    *EDGE_CASE_DOCUMENTS,
    "",
    " \n",
    "null",
    "[]",
    json.dumps(document(9010))[:-9],
    json.dumps(document(9011)) + " and more",
    json.dumps(document(9012)) * 2,
    "\n" + json.dumps([document(9013), document(9014)], indent=2),
    [document(9015), 1, None, "text", [document(9016)], {"meta": {}}],
    document(9017) | {"meta": "{}"},
    document(9018) | {"innings": "[]"},
    document(9019) | {"info": None},
    EDGE_CASE_DOCUMENTS[0],
]

EDGE_CASE_RAW_DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    document(9005, revision=None, venue="Elsewhere"),
    document(9020) | {"innings": '[{"team": "Larks"'},
    document(9021) | {"innings": {"team": "Larks"}, "meta": "not json"},
    document(9022) | {"info": "[1, 2]"},
]

EDGE_CASE_ROWS = {
    "match_files": [
        landing_row(f"{('stage', 'bucket')[i % 2]}/odd-{i}.json", content, day=i * 90)
        for i, content in enumerate(EDGE_CASE_FILES)
    ],
    "match_raw": [
        raw_row(content, f"odd-{i}.json")
        for i, content in enumerate(EDGE_CASE_RAW_DOCUMENTS)
    ],
    "match_details": [
        header_row(9001),
        header_row(9001, "9001-corrected.json", day=1, winner="Wrens", city=None),
        header_row(9002, second_team="Larks", venue=" the MEADOW , Exton", overs="0"),
        header_row(
            9003, city="NA", event_date=datetime.date(2014, 12, 31), overs="twenty"
        ),
        header_row(
            9004,
            first_team=None,
            venue=None,
            event_date=None,
            match_result=None,
            winner="NA",
        ),
        header_row(None),
    ],
    "match_players": [
        *squad_rows(9001, "Larks", "Ann", "Bea", "Ann"),
        *squad_rows(9001, "Wrens", "Cat", "Ann"),
        *squad_rows(9099, "No Such Team", "Ann", "Dot"),
    ],
    "deliveries": [
        delivery_row(
            9001,
            1,
            runs=4,
            player_out="Ann",
            player_out_kind="caught",
            player_out_fielders='[{"name"',
        ),
        delivery_row(
            9001,
            1,
            runs=6,
            player_out="Ann",
            player_out_kind="run out",
            bowler="Ann",
            team_name="Wrens",
        ),
        delivery_row(
            9001,
            2,
            player_out="Dot",
            player_out_fielders='[{"name": ""}, 3, {"name": "Cat"}]',
        ),
        delivery_row(9001, 2, non_striker="Ann"),
        delivery_row(
            9001,
            3,
            runs=-2000,
            extra_type="overthrows",
            extra_runs=5,
            player_out_fielders='{"name": "Cat"}',
        ),
        delivery_row(9001, 1, "9001-corrected.json", day=1, runs=2),
        delivery_row(9002, runs=None, extras=None, total=None, non_striker=None),
        delivery_row(9003),
        delivery_row(9003, 1, "9003-early.json", day=-1, over_no=100),
    ],
    "stored_match_facts": [
        match_fact_row(9001, 9001, 9001),
        match_fact_row(9002, 9001, 9002, winner_team_id=9003, date_id=0),
    ],
    "stored_delivery_facts": [
        delivery_fact_row(9001, batter_id=99_999, non_striker_id=99_999, runs=6),
        delivery_fact_row(
            9099, extra_type="wides", extra_runs=1, runs=None, bowler_id=99_998
        ),
    ],
}


def write_dirty_copy(source_dir, target_dir):
    rng = np.random.default_rng(7)
    for name, spec in PLAIN_TABLES.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in COLUMNS_TO_NULL:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.03)]
            )
        for column in COLUMNS_TO_NULL.get(name, ()):
            values_with_nulls = pc.if_else(
                rng.random(len(table)) < 0.02, None, table[column]
            )
            table = table.set_column(
                table.schema.get_field_index(column), column, values_with_nulls
            )
        edge_cases = (
            arrow_table(spec.columns, EDGE_CASE_ROWS.get(name, []))
            .select(table.column_names)
            .cast(table.schema)
        )
        table = pa.concat_tables([table, edge_cases])
        pq.write_table(
            table.take(rng.permutation(len(table))),
            target_dir / f"{name}.parquet",
            row_group_size=20_000,
        )
    return str(target_dir)

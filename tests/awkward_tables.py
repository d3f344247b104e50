"""A small edge-case dataset for tests. All rows are synthetic, including the malformed lines.

The tables contain nulls, duplicates and exact ties throughout. They are also skewed: one source, position, file and
vertex each account for about a third of their table.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catchment.sources.tables import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")
MAX_VERTEX_ID = 2**63 - 1
START_TIME = datetime(2025, 3, 3, 22, tzinfo=UTC)

EDGE_CASE_POINT_LINES = [
    " +1.5 , -2.5e0 ",
    "3,4,",
    '.5,5.,"extra',
    "-0.0,0",
    "1E1,1e-1,x,y",
]
INVALID_POINT_LINES = [
    None,
    "",
    "  ",
    "x,y",
    "7",
    "1;2",
    "1,,2",
    "NaN,1",
    "1e999,2",
    "1,\t2",
    "0x1p3,1",
    "1d,2",
    "1,٢",
]
EDGE_CASE_GRAPH_LINES = [
    "5",
    "6,7,,,",
    "007,0008",
    f"{MAX_VERTEX_ID},0",
    f"0,{MAX_VERTEX_ID},0",
    "9,500,500",
]
INVALID_GRAPH_LINES = [
    None,
    "",
    ",",
    "# note",
    "1,,2",
    "1, 2",
    "1,-2",
    "1,+2",
    "1,2.0",
    f"1,{MAX_VERTEX_ID + 1}",
    "1,2 ",
]


def write_tables(output_dir: Path, empty: bool = False) -> Path:
    """Write all tables as Parquet. With `empty`, only the static centroid and root tables are populated."""
    rng = random.Random(7)
    fact_tables = {
        "point_lines": _make_point_lines(rng),
        "graph_lines": _make_graph_lines(rng),
        "point_feed": _make_point_feed(rng),
        "graph_vertices": _make_vertices(rng),
        "graph_edges": _make_edges(rng),
        "embeddings": _make_embeddings(rng),
    }
    fact_tables["edge_changes"] = _changes(rng, fact_tables["graph_edges"])
    fact_tables["field_points"] = [
        (row[0], *row[2:4]) for row in fact_tables["point_feed"]
    ]
    fact_tables["shifting_feed"] = [
        (row[0], *row[2:4], row[5]) for row in fact_tables["point_feed"]
    ]
    tables = {name: [] if empty else rows for name, rows in fact_tables.items()} | {
        "centroid_lines": _make_centroid_lines(rng),
        "start_centroids": _make_start_centroids(rng),
        "fine_centroids": [(3 * cid + 1, *_random_position(rng)) for cid in range(60)]
        + [(0, 2.0, 1.0), (2, 2.0, 1.0)],
        "graph_roots": _make_roots(),
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row)) for row in rng.sample(rows, len(rows))]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            output_dir / f"{name}.parquet",
            row_group_size=64,
        )
    return output_dir


def _random_position(rng: random.Random) -> tuple[float, float]:
    """Return random coordinates rounded to multiples of 1/1024, so floating-point sums are exact in any order."""
    x, y = rng.choice([(0, 0), (6, 1), (3, 7), (-4, 5), (9, 9)])
    return (
        round(rng.gauss(x, 0.9) * 1024) / 1024,
        round(rng.gauss(y, 0.6) * 1024) / 1024,
    )


def _distribute_lines_to_files(
    rng: random.Random, lines: list[str | None], file_names: list[str]
) -> list[tuple]:
    files = {name: [] for name in file_names}
    for line in rng.sample(lines, len(lines)):
        files[rng.choice(file_names)].append(line)
    return [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines)
    ]


def _make_point_lines(rng: random.Random) -> list[tuple]:
    lines = ["{},{}".format(*_random_position(rng)) for _ in range(200)] + ["0,0"] * 100
    return _distribute_lines_to_files(
        rng,
        lines + EDGE_CASE_POINT_LINES + INVALID_POINT_LINES,
        ["a b.txt", "_hidden", "007", "7", "x=1%2F"],
    )


def _make_centroid_lines(rng: random.Random) -> list[tuple]:
    lines = [
        "2,1",
        "x,y",
        "-2,1",
        "2.0,1.00",
        None,
        "900,900",
        "-0.0,9",
        "0,9",
        *EDGE_CASE_POINT_LINES[:3],
    ]
    grid_rows = [("grid.txt", 2 * i + 1, line) for i, line in enumerate(lines)]
    rough_rows = [("rough.txt", i, line) for i, line in enumerate(lines[:8])]
    return (
        grid_rows
        + rough_rows
        + _distribute_lines_to_files(rng, INVALID_POINT_LINES, ["broken.txt"])
    )


def _make_graph_lines(rng: random.Random) -> list[tuple]:
    adjacency_lists = [
        [rng.randrange(120), *rng.choices(range(130), k=rng.randrange(3))]
        for _ in range(110)
    ]
    adjacency_lists += [
        [3, *rng.choices(range(30), k=60)],
        *([vertex, vertex + 1] for vertex in range(119, 140)),
    ]
    lines = (
        [",".join(map(str, ids)) for ids in adjacency_lists]
        + EDGE_CASE_GRAPH_LINES
        + INVALID_GRAPH_LINES
    )
    return _distribute_lines_to_files(rng, lines, ["1", "01"]) + [
        ("2", 0, "3,4"),
        ("2", 1, None),
        ("2", 2, "3"),
    ]


def _make_point_feed(rng: random.Random) -> list[tuple]:
    edge_cases = [
        (None, 1.0),
        (NAN, 2.0),
        (1.0, -INFINITY),
        (None, None),
        (-0.0, 0.0),
        (4096.0, -512.5),
        (0.0, 3.25),
    ]
    rows = []
    for point_id, (x, y) in enumerate(
        [_random_position(rng) for _ in range(400)] + [(0.0, 0.0)] * 200 + edge_cases
    ):
        arrived = START_TIME + timedelta(minutes=30 * rng.randrange(100))
        observed = arrived - timedelta(minutes=rng.choice([0, 0, 1, 60, 61, -90, 3000]))
        source = rng.choice(
            [1, 1, 1, 2, 3, None, rng.randrange(4, 60), rng.randrange(4, 60), 2**40]
        )
        category = rng.choice([None] * 12 + ["jade", "Jade", "jade ", "écru"])
        rows.append(
            (
                7919 * point_id % 1009,
                source,
                x,
                y,
                rng.choice([observed] * 20 + [None]),
                arrived,
                category,
            )
        )
    return rows + rng.sample(rows, 30) + [rows[-2]] * 15


def _make_start_centroids(rng: random.Random) -> list[tuple]:
    edge_cases = [(2.0, 1.0), (-2.0, 1.0), (2.0, 1.0), (-18000.0, 27000.0)]
    sizes = {"grid": 12, "rough": 3, "trial_16_a": 12, "trial_128_a": 20}
    centroids = {
        name: edge_cases + [_random_position(rng) for _ in range(size)]
        for name, size in sizes.items()
    }
    centroids["single"] = [(1.0, 1.0)]
    return [
        (name, 5 * i + 2, x, y)
        for name, positions in centroids.items()
        for i, (x, y) in enumerate(positions)
    ]


def _make_vertices(rng: random.Random) -> list[tuple]:
    ids = [vertex for vertex in range(170) if vertex % 17 != 16] + [MAX_VERTEX_ID]
    rows = [
        (vertex, rng.choice([None] * 15 + ["jade", "Jade", "écru"])) for vertex in ids
    ]
    return rows + rng.sample(rows, 20)


def _make_edges(rng: random.Random) -> list[tuple]:
    core = [(rng.randrange(100), rng.randrange(100)) for _ in range(170)]
    hubs = [(3, rng.randrange(12)) for _ in range(150)] + [
        (rng.randrange(100), 9) for _ in range(150)
    ]
    chain = [(0, 100), *((vertex, vertex + 1) for vertex in range(100, 122))]
    disconnected = [(vertex + 1, vertex) for vertex in range(125, 155)] + [
        (160, 160),
        (300, 301),
        (162, 161),
    ]
    return (
        core
        + hubs
        + chain
        + disconnected
        + [
            (None, 4),
            (163, None),
            (None, None),
            (5, MAX_VERTEX_ID),
            (MAX_VERTEX_ID, 164),
        ]
    )


def _make_roots() -> list[tuple]:
    roots = {
        "main": [0, 3, 3, 40, 77, 16, None, 999],
        "wide": [*range(0, 60, 3), MAX_VERTEX_ID],
        "stale": [16, None],
    }
    return [(name, vertex) for name, ids in roots.items() for vertex in ids]


def _changes(rng: random.Random, edges: list[tuple]) -> list[tuple]:
    changed_edges = (
        rng.sample(edges, 60)
        + [(rng.randrange(180), rng.randrange(180)) for _ in range(40)]
        + [(None, 1)]
    )
    rows = [
        (
            7919 * i % 1009,
            *rng.choice(changed_edges),
            rng.choice(["add"] * 8 + ["remove"] * 8 + ["ADD", "remove ", None]),
            rng.choice([START_TIME + timedelta(hours=rng.randrange(5))] * 20 + [None]),
            START_TIME + timedelta(hours=rng.randrange(50)),
        )
        for i in range(300)
    ]
    return rows + rng.sample(rows, 20)


def _make_embeddings(rng: random.Random) -> list[tuple]:
    valid = [[rng.gauss(i % 3, 1) for _ in range(64)] for i in range(60)]
    invalid = [
        None,
        [],
        [1.0] * 63,
        *(
            [0.0] * 30 + [value] + [0.0] * 33
            for value in (None, NAN, -INFINITY, INFINITY)
        ),
    ]
    return list(enumerate(invalid + valid[:2] + valid))

"""Builders for small input tables of edge-case rows. All values, including malformed text, are synthetic test data."""

import math
import random
from datetime import date, datetime, timedelta, timezone

from landloom.functions.spectral import BANDS, FEATURES
from landloom.settings import DEFAULTS
from landloom.sources import tables
from tests.support import INF, NAN, store

GRID = DEFAULTS.grid
START = datetime(2024, 4, 5, tzinfo=timezone.utc)
SIDE = 12


def cell_to_lon_lat(x, y):
    """Convert a position in grid cell units to (longitude, latitude)."""
    return GRID.west + x * GRID.cell_degrees, GRID.north - y * GRID.cell_degrees


def make_ring(*vertices):
    return [
        {"lon": float(lon), "lat": float(lat)} for lon, lat in (*vertices, vertices[0])
    ]


def make_rectangle(west, south, east, north):
    return make_ring((west, south), (east, south), (east, north), (west, north))


def random_star_ring(rng, x, y, radius, num_vertices):
    """Generate an irregular ring around grid position (x, y) with a random winding order."""
    angle_step = rng.choice((-1, 1)) * math.tau / num_vertices
    radii = [radius * rng.uniform(0.5, 1) for _ in range(num_vertices)]
    return make_ring(
        *(
            cell_to_lon_lat(
                x + r * math.cos(i * angle_step), y + r * math.sin(i * angle_step)
            )
            for i, r in enumerate(radii)
        )
    )


def tags(*pairs):
    return [{"key": key, "value": value} for key, value in pairs]


def make_polygon_feature(feature_id, geometry, *tag_pairs):
    return {
        "osm_way_id": feature_id,
        "feature_type": "multipolygons",
        "all_tags": tags(*tag_pairs),
        "geometry": geometry,
    }


def maybe_edge_case(rng, default, *edge_cases, share=0.08):
    return rng.choice(edge_cases) if rng.random() < share else default


def readings(rng):
    names = ["", " a", "a", "A", "é", "é", "<b>&'\"", "สถานี", "\U0001f30f", "￮", None]
    coords = [(rng.uniform(100.3, 100.7), rng.uniform(14.2, 14.6)) for _ in range(14)]
    coords += [
        coords[0],
        (179.99, -16.5),
        (-179.98, -16.52),
        (180.0, 0.01),
        (30.0, 89.97),
        (-150.0, 89.99),
    ]
    stations = list(zip(names + [f"station {n}" for n in range(len(coords))], coords))
    edge_values = [
        None,
        NAN,
        INF,
        -INF,
        -999.0,
        -0.001,
        0.0,
        0.125,
        2.675,
        12.0,
        35.4,
        55.4,
        150.4,
        250.4,
        250.41,
    ]
    rows = []
    for _ in range(3000):
        location, (lon, lat) = maybe_edge_case(
            rng, rng.choice(stations), stations[2], share=0.3
        )
        timestamp = START + timedelta(hours=rng.choice([*range(40), 64, 89, 90, 300]))
        timestamp += maybe_edge_case(
            rng, timedelta(), timedelta(microseconds=1), timedelta(seconds=1799.999999)
        )
        row = {
            "location": location,
            "city": maybe_edge_case(
                rng, f"city {round(lon * 40) % 13}", None, "", "a<b"
            ),
            "country": maybe_edge_case(rng, "TH", "XA", "th", "T'H", None, share=0.2),
            "pollutant": maybe_edge_case(
                rng, "pm25", "pm10", "PM25", "<o3>", None, share=0.3
            ),
            "value": maybe_edge_case(
                rng, round(rng.uniform(0, 170), 1), *edge_values, share=0.25
            ),
            "unit": maybe_edge_case(rng, "µg/m³", "ppm", None),
            "timestamp": maybe_edge_case(
                rng,
                timestamp,
                None,
                datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc),
            ),
            "latitude": maybe_edge_case(rng, lat, None, NAN, 0.0, lon, lat - 0.01),
            "longitude": maybe_edge_case(rng, lon, None, NAN, 0.0, INF),
            "source_name": rng.choice(["net", "Net", None]),
            "averaged_over_in_hours": maybe_edge_case(rng, 1.0, None, NAN),
        }
        rows += [row] * rng.choice((1, 1, 1, 2))
    return rows + [{"country": "unlocated", "location": "nowhere"}, {}]


def features(rng):
    tag_lists = [
        [("natural", "water"), ("building", "yes")],
        [("waterway", "")],
        [("building", "no"), ("landuse", "farmland")],
        [("building", None), ("building", "yes"), ("landuse", "orchard")],
        [("landuse", "forest"), ("landuse", "meadow")],
        [(None, "water"), ("natural", "wood")],
        [("Building", "yes"), ("landuse", "Forest ")],
        [],
    ]

    def random_polygon():
        x = rng.uniform(-4, SIDE + 4)
        y = rng.uniform(-4, SIDE + 4)
        radius = rng.choice((0.3, 2, 5, 90))
        shell = random_star_ring(rng, x, y, radius, rng.choice((5, 8, 150)))
        return (
            [shell, random_star_ring(rng, x, y, radius / 4, 5)]
            if rng.random() < 0.3
            else [shell]
        )

    square = make_rectangle(100.4502, 14.4495, 100.4506, 14.4498)
    geometries = [
        [random_polygon() for _ in range(rng.choice((1, 1, 2)))] for _ in range(90)
    ] + [
        [[square], [square]],
        [[make_rectangle(100.44, 14.45, 100.45, 14.46)]],
        [[make_rectangle(100.4, 14.3, 100.7, 14.30005)]],
        [[make_ring((100.4, 14.44), (100.46, 14.5), (100.4, 14.5))]],
        [[make_ring((100.5, 14.3), (100.5, 14.31), (100.5, 14.33))]],
        [[square[:-1]]],
        [[square[:2] + square[:1]]],
        [[square, []]],
        [[square, None]],
        [[square], []],
        [[square], None],
        [[[square[0], None, *square[1:]]]],
        [[[square[0], {"lon": None, "lat": 14.4}, *square[1:]]]],
        [[[square[0], {"lon": NAN, "lat": 14.4}, *square[1:]]]],
        [[make_rectangle(100.5, 14.3, 180.5, 14.4)]],
        [],
        None,
    ]
    rows = [
        make_polygon_feature(
            maybe_edge_case(rng, index, None, 7, -7),
            geometry,
            *tag_lists[index % len(tag_lists)],
        )
        | {
            "osm_id": maybe_edge_case(rng, None, 7, 2**62),
            "feature_type": maybe_edge_case(rng, "multipolygons", "lines"),
        }
        for index, geometry in enumerate(geometries + geometries[-17:])
    ]
    outer_ring = make_rectangle(100, 14, 101, 15)
    return [
        *rows,
        *rows[:10],
        make_polygon_feature(900, [[outer_ring]], ("boundary", "province")),
        make_polygon_feature(
            901,
            [[outer_ring, make_rectangle(100.4, 14.2, 100.7, 14.5)]],
            ("landuse", "forest"),
        ),
        make_polygon_feature(902, [[square]]) | {"all_tags": None},
        make_polygon_feature(903, [[square]])
        | {"all_tags": [None, *tags(("building", "yes"))]},
    ]


def scenes(rng):
    footprint = {"west": 100.0, "south": 14.0, "east": 101.0, "north": 15.0}
    overrides = [{}] * 14 + [
        {"acquired": date(2023, 1, 1)},
        {"acquired": date(2023, 1, 1), "west": 100.65},
        {"acquired": date(2023, 7, 1), "east": INF},
        {"acquired": date(2023, 12, 31)},
        {"acquired": date(2022, 12, 31)},
        {"acquired": None},
        {"cloud_pct": 20.0},
        {"cloud_pct": NAN},
        {"cloud_pct": None},
        {"east": NAN},
        {"north": None},
        {"west": 100.66},
    ]
    return [
        {
            "scene_id": n,
            "acquired": date(2023, 1, 1) + timedelta(rng.randrange(360)),
            "cloud_pct": 5.0,
            **footprint,
        }
        | override
        for n, override in enumerate(overrides)
    ]


def pixels(rng):
    cells = [(px, py) for px in range(-1, SIDE) for py in range(-1, SIDE)] + [
        (2225, 2225),
        (2226, 0),
        (-(2**31), 5),
    ]
    overrides = {
        (3, 3): {"b12": None},
        (4, 4): {"b4": 0, "b8": 0},
        (5, 5): {"qa60": 1024},
        (6, 6): {"b4": 9, "b8": 27},
    }
    return [
        {
            "scene_id": scene_id,
            "px": px,
            "py": py,
            "qa60": maybe_edge_case(rng, 0, None, 512, 1024, 2048, 3072, share=0.4),
        }
        | {
            band: maybe_edge_case(rng, rng.randrange(4000), None, -50, 0, 65535)
            for band in BANDS
        }
        | overrides.get((px, py), {})
        for scene_id in range(27)
        for px, py in cells
        if rng.random() < (0.15 if py == 1 else 0.8)
    ]


def points(rng):
    def random_point():
        lon, lat = cell_to_lon_lat(rng.uniform(-2, SIDE + 1), rng.uniform(-2, SIDE + 1))
        return {
            "point_id": maybe_edge_case(rng, rng.randrange(200), None, -(2**63)),
            "lon": maybe_edge_case(rng, lon, None, NAN, INF, 1e300),
            "lat": maybe_edge_case(rng, lat, None, NAN, -INF),
            "class_id": rng.choice((0, 1, 3, 4, 9)),
            "class_name": rng.choice(("one", "other")),
        }

    rows = [random_point() for _ in range(300)]
    return rows + rows[:20]


def spectra(rng):
    rows = [
        {
            "point_id": rng.randrange(-50, 200),
            "class_id": rng.choice((0, 1, 1, 2, 3)),
            "class_name": "any",
        }
        | {
            band: maybe_edge_case(
                rng, rng.randrange(9) / 20, None, NAN, INF, -0.01, share=0.04
            )
            for band in BANDS
        }
        for _ in range(300)
    ]
    return [
        *rows,
        *rows[:20],
        {
            "point_id": 1,
            "class_id": 4,
            "class_name": "lone",
            **dict.fromkeys(BANDS, 0.1),
        },
    ]


def random_forest_nodes(rng, version, tree_count, fault_rate=0.05):
    """Generate node rows for random trees, some with missing nodes, thresholds or classes, shared subtrees and cycles."""
    rows = []
    for tree in range(tree_count):
        root_id = rng.choice((0, 10, -5))
        num_splits = rng.choice((0, 3, 15))
        for node in range(2 * num_splits + 1):
            row = {
                "model_version": version,
                "tree_index": 3 * tree,
                "node_id": root_id + node,
            }
            if node < num_splits:
                row["feature"] = rng.choice(FEATURES)
                row["threshold"] = maybe_edge_case(
                    rng, rng.randrange(-1, 7) / 20, None, INF, share=fault_rate
                )
                for child_col, child in (
                    ("left_id", 2 * node + 1),
                    ("right_id", 2 * node + 2),
                ):
                    row[child_col] = maybe_edge_case(
                        rng,
                        root_id + child,
                        None,
                        999,
                        root_id,
                        root_id + 2,
                        share=fault_rate,
                    )
            else:
                row["class_id"] = maybe_edge_case(
                    rng, rng.randint(1, 4), None, 0, 5, share=fault_rate
                )
            rows.append(row)
    return rng.sample(rows, len(rows))


def forests(rng):
    unlabeled_leaf = {"model_version": "mute", "tree_index": 0, "node_id": 0}
    tree_counts = {
        "rf_v1": 12,
        "rf_v2": 4,
        "01": 2,
        "1": 1,
        "": 1,
        "RF_V1 ": 1,
        "ก/=%": 1,
    }
    return [
        unlabeled_leaf,
        *(
            row
            for version, count in tree_counts.items()
            for row in random_forest_nodes(rng, version, count)
        ),
    ]


def runs(rng):
    importance_payloads = [
        '{"b2": 1, "B2": 1.0, "a": -2.5e-1, "b2": 0.5}',
        ' {"\\u00e9\\n" : 0 ,\n"": 3} ',
        '{"b2": 0.5, "b3"',
        '{"b2": "0.5"}',
        '{"b2": null}',
        '{"b2": {"b3": 1}}',
        '{"b2": 1} trailing',
        "{'b2': 1}",
        '[{"b2": 1}]',
        "{}",
        "",
        None,
    ]
    single_run_rows = [
        {
            "model_version": f"v{index}",
            "trained_at": START,
            "variable_importance_json": payload,
        }
        for index, payload in enumerate(importance_payloads)
    ]
    return single_run_rows + [
        {
            "model_version": rng.choice(("rf_v1", "01", "1", "2", "3")),
            "trained_at": START + timedelta(days=rng.randrange(2)),
            "overall_accuracy": rng.choice((None, NAN, 0.5, 0.9)),
            "variable_importance_json": rng.choice(importance_payloads),
        }
        for _ in range(40)
    ]


def areas(rng):
    def random_bbox():
        x = rng.uniform(-4, SIDE)
        y = rng.uniform(-4, SIDE)
        size = rng.choice((0, 0.4, 3, 9, 400))
        return (*cell_to_lon_lat(x, y + size), *cell_to_lon_lat(x + size, y))

    bboxes = [random_bbox() for _ in range(40)] + [
        (100.45, 14.25, 100.65, 14.45),
        (*cell_to_lon_lat(2.5, 6.5), *cell_to_lon_lat(7.5, 6.5)),
        (100.4506, 14.4498, 100.46, 14.46),
        (-1e300, -1e300, 1e300, 1e300),
        (200.0, 0.0, 210.0, 1.0),
        (100.46, 14.4, 100.45, 14.5),
        (100.4, 14.4, NAN, 14.5),
        (-INF, 14.4, 100.5, 14.5),
        (100.4, None, 100.5, 14.5),
    ]
    bbox_columns = ("west", "south", "east", "north")
    return [
        {"area_id": n, **dict(zip(bbox_columns, bbox))}
        for n, bbox in enumerate(bboxes + bboxes[:5])
    ]


def zones(rng):
    def random_wkt_rings(radius):
        x, y = rng.uniform(0, SIDE), rng.uniform(0, SIDE)
        rings = (
            ", ".join(
                f"{v['lon']} {v['lat']}" for v in random_star_ring(rng, x, y, r, 9)
            )
            for r in (radius, radius / 3)
        )
        return "((" + "), (".join(rings) + "))"

    wkt_strings = [
        f"POLYGON {random_wkt_rings(radius)}" for radius in (0.2, 2, 4, 6, 100)
    ] + [
        f"MULTIPOLYGON({random_wkt_rings(6)},{random_wkt_rings(6)})",
        " \tmultiPolygon\n( ( ( 0 0,+1. 0 , .5e+1\t1E0,0 -0.0 ) ) ,((2 2,3 2,3 3,2 2) ) )\r\n",
        "POLYGON((" + "0 0, 1 0, 1 1, " * 4000 + "0 0))",
        "POLYGON((0 0, 1 0, 1 1, 0 1))",
        "POLYGON((0 0, 1 0, 0 0))",
        "POLYGON((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
        "POLYGON((0 0, 181 0, 1 1, 0 0))",
        "POLYGON((0 0, 1 1e2, 1 1, 0 0))",
        "POLYGON((0 0, 1,5 0, 1 1, 0 0))",
        "POLYGON((0 0, 1-1, 1 1, 0 0))",
        "POLYGON((0 0, NaN 0, 1 1, 0 0))",
        "POLYGON((0 0, 1 0, 1 1, 0 0));",
        "POLYGON((0 0, 1 0, 1 1, 0 0)",
        "POLYGON(((0 0, 1 0, 1 1, 0 0)))",
        "MULTIPOLYGON((0 0, 1 0, 1 1, 0 0))",
        "MULTI POLYGON(((0 0, 1 0, 1 1, 0 0)))",
        "POLYGON EMPTY",
        "POINT(1 2)",
        "",
        None,
    ]
    return [
        {"zone_id": n, "wkt": wkt}
        for n, wkt in enumerate(wkt_strings + wkt_strings[:3])
    ]


TABLE_BUILDERS = [
    (tables.AIR_READINGS, readings),
    (tables.MAP_FEATURES, features),
    (tables.SCENES, scenes),
    (tables.SCENE_PIXELS, pixels),
    (tables.SURVEY_POINTS, points),
    (tables.BAND_SAMPLES, spectra),
    (tables.FOREST_NODES, forests),
    (tables.MODEL_RUNS, runs),
    (tables.STUDY_AREAS, areas),
    (tables.ZONE_OUTLINES, zones),
]


def write_edge_case_tables(namespace, seed=1):
    for table, build_rows in TABLE_BUILDERS:
        store(namespace, table, build_rows(random.Random(seed)))


def write_empty_tables(namespace):
    """Write empty tables, except for FOREST_NODES and SURVEY_POINTS, which jobs require to be non-empty."""
    for table, build_rows in TABLE_BUILDERS:
        store(
            namespace,
            table,
            (
                build_rows(random.Random(1))
                if table in (tables.FOREST_NODES, tables.SURVEY_POINTS)
                else []
            ),
        )

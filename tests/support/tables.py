"""Small input tables covering edge cases. All names and text values are synthetic test data."""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from lakeward.plans.star.model import TABLES
from lakeward.sources import datasets

_DATASETS = [
    item for item in vars(datasets).values() if isinstance(item, datasets.Dataset)
]
SCHEMAS = {
    table.name: table.schema for table in [*_DATASETS, *(t.dataset for t in TABLES)]
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\t\r\n",
    "NA",
    "null",
    "\\N",
    "plain",
    "Plain",
    " padded ",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "line\nbreak",
    "line\r\nbreak",
    "lone\rreturn",
    "back\\slash",
    "ends in \\",
    '\\"',
    "#hash",
    "é",
    "é",
    "東京",
    "～",
    "\U0001f600" * 200,
    "x" * 255,
    "x" * 256,
]


def write(data_dir, rows_by_table):
    """Write every input table as Parquet under ``data_dir``; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def generate_edge_case_tables():
    rng = random.Random(7)
    return {
        **_generate_shop_tables(rng),
        **_generate_transaction_tables(rng),
        **_generate_star_tables(rng),
        **_generate_geo_tables(rng),
    }


def ring_wkt(points):
    return "(" + ", ".join(f"{x:.6f} {y:.6f}" for x, y in [*points, points[0]]) + ")"


def polygon_wkt(*rings):
    return f"POLYGON ({', '.join(map(ring_wkt, rings))})"


def multipolygon_wkt(*polygons):
    return (
        f"MULTIPOLYGON ({', '.join(wkt.removeprefix('POLYGON ') for wkt in polygons)})"
    )


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north)]


def wavy_circle(x, y, radius, points, waves=7, amplitude=0.2):
    angles = [math.tau * i / points for i in range(points)]
    radii = [radius * (1 + amplitude * math.sin(waves * angle)) for angle in angles]
    return [(x + r * math.cos(a), y + r * math.sin(a)) for r, a in zip(radii, angles)]


def generate_lattice_shape(rng, step):
    """Generate random multipolygon WKT on a small grid, so rings often touch, overlap and cross."""

    def generate_ring():
        if rng.random() < 0.3:
            vertices = box(0, 0, 5, 5)
        else:
            count = rng.choice([3, 3, 7])
            vertices = [(rng.randint(0, 5), rng.randint(0, 5)) for _ in range(count)]
        return [(2 + x * step, 46 + y * step) for x, y in vertices]

    ring_counts = rng.choice([[1], [1], [2], [2], [3], [1, 1], [2, 1]])
    return multipolygon_wkt(
        *(
            polygon_wkt(*(generate_ring() for _ in range(count)))
            for count in ring_counts
        )
    )


def _generate_shop_tables(rng):
    choice = rng.choice
    countries = ["FR", "FR", "fr", "NA", "DE", "", None]
    signup_times = [None, datetime(2022, 3, 4, 5, 6, 7, 890123), datetime(2024, 1, 1)]
    customers = [
        (
            customer_id,
            text,
            choice(EDGE_CASE_STRINGS),
            choice(EDGE_CASE_STRINGS),
            choice(countries),
            text,
            choice(signup_times),
        )
        for customer_id, text in enumerate(EDGE_CASE_STRINGS)
    ]
    categories = ["Toys", "TOYS", "Toys ", "", None, "Audio", "Garden", "No amounts"]
    products = [
        (product_id, "item", name, 5.0, 1) for product_id, name in enumerate(categories)
    ]
    amounts = [1.005, 2.675, -1.005, 0.004, 0.005, 10.0, 19.99, 1e9 + 0.25]
    amounts += [None, math.nan, math.inf]
    statuses = (
        ["COMPLETED"] * 5
        + ["CANCELLED"] * 2
        + ["cancelled", "COMPLETED ", "PENDING", None]
    )
    timestamps = [
        None,
        datetime(2023, 2, 1),
        datetime(2023, 12, 31, 23, 59, 59, 999999),
    ]
    timestamps += [datetime(2024, 1, 1), datetime(2024, 7, 1), datetime(2025, 1, 1)]
    orders = [
        (
            order_id,
            choice([0, choice([None, 999, *range(len(EDGE_CASE_STRINGS))])]),
            choice([0, choice([None, 999, *range(7)])]),
            choice([None, -1, 0, 1, 2, 10, 11]),
            choice([None, math.nan, 5.0, 10.0]),
            choice(amounts),
            choice(statuses),
            choice(timestamps),
        )
        for order_id in range(400)
    ]
    orders.append((400, 1, 7, 1, None, None, "COMPLETED", datetime(2022, 5, 5)))
    orders.append((401, 1, 1, 1, 5.0, 5.0, "CANCELLED", datetime(2024, 9, 9)))
    return {
        "shop_customers": customers,
        "shop_products": products,
        "shop_orders": orders,
    }


def _generate_transaction_tables(rng):
    choice = rng.choice
    dates = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 15), date(2024, 1, 16)]
    dates += [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 29), date(2024, 4, 2)]
    boundaries = [
        datetime(2024, 1, 1),
        datetime(2024, 2, 1),
        datetime(2024, 3, 31, 2, 30),
    ]
    timestamps = [
        None,
        *boundaries,
        *(ts - timedelta(microseconds=1) for ts in boundaries),
    ]
    rows = [
        (
            choice([None, 1, rng.randrange(150), rng.randrange(150)]),
            choice(timestamps),
            choice([None, 0.0, -12.5, 0.1, 99.99, 1e7]),
            choice([None, "", "FR", "FR", "FR ", "fr", "NA"]),
            choice([None, 1, rng.randrange(20)]),
            choice(dates),
        )
        for _ in range(500)
    ]
    rows.append((2**62, datetime(2020, 1, 1), None, "XX", None, date(2024, 1, 15)))
    rows.append((5, None, None, None, None, date(2024, 3, 3)))
    return {"raw_transactions": rows + rows[:25]}


def _generate_star_tables(rng):
    choice = rng.choice
    values = [None, "", " ", "a", "a", "a", "A", "x" * 256, "\U0001f600" * 200]

    def make_key(prefix, count):
        return choice(
            [f"{prefix}0", *(f"{prefix}{rng.randrange(count)}" for _ in range(3))]
        )

    def make_source_key(prefix, count):
        return (
            make_key(prefix, count)
            if rng.random() < 0.9
            else choice([None, "", f"{prefix}0 "])
        )

    extract = [
        (
            i * 3,
            choice([2, 5, 9]),
            *(make_source_key("d", 60), choice(values)),
            *(make_source_key("a", 12), choice(values), choice(values)),
            *(make_source_key("b", 8), choice(values), choice(values)),
            *(make_source_key("s", 4), choice(values)),
        )
        for i in range(200)
    ]
    extract.append((1000, 3, *[None] * 10))

    def make_dimension(prefix, count, num_attributes):
        rows = [
            (
                make_key(f"pk-{prefix}", 2 * count),
                make_key(prefix, count),
                *rng.choices(values, k=num_attributes),
            )
            for _ in range(count)
        ]
        return rows + rows[:2]

    facts = [
        (
            make_key("pk-d", 200),
            *(choice([None, make_key(f"pk-{p}", 12)]) for p in "abs"),
            make_key("d", 80),
            value,
        )
        for value in rng.choices(values, k=50)
    ]
    return {
        "star_source": extract,
        "dest1": facts + facts[:3],
        "dest2": make_dimension("a", 16, 2),
        "dest3": make_dimension("b", 10, 2),
        "dest4": make_dimension("s", 6, 1),
    }


def _generate_geo_tables(rng):
    hole = box(2.3, 46.3, 2.5, 46.5)
    islet = box(5.0, 44.0, 5.02, 44.02)
    regions = [
        (7, "Holed", "007", polygon_wkt(box(2, 46, 3, 47), hole)),
        (3, "Overlapping", "003", polygon_wkt(wavy_circle(3.1, 46.5, 0.3, 400))),
        (
            5,
            "Islands",
            "005",
            multipolygon_wkt(
                polygon_wkt(box(0, 45, 1, 46)), polygon_wkt(box(0, 48, 1, 49))
            ),
        ),
        (9, "Islet", "009", polygon_wkt(islet)),
        (4, "Bow-tie", "004", polygon_wkt([(6, 48), (7, 49), (7, 48), (6, 49)])),
        (1, "Unreadable", "001", "POLYGON ((2 46, 3 46"),
        (0, "Flat", "000", polygon_wkt([(2, 46), (3, 47), (2.5, 46.5)])),
    ]
    horseshoe = [
        (0, 0),
        (5, 0),
        (5, 2),
        (4, 2),
        (4, 1),
        (1, 1),
        (1, 4),
        (4, 4),
        (4, 2.5),
        (5, 2.5),
    ]
    horseshoe = [
        (0.5 + x / 100, 45.5 + y / 100) for x, y in [*horseshoe, (5, 5), (0, 5)]
    ]
    usable_wkts = [
        polygon_wkt(hole),
        polygon_wkt(islet),
        polygon_wkt(box(4.99, 43.99, 5.03, 44.03)),
        polygon_wkt(box(2.39, 46.39, 2.4, 46.4)),
        polygon_wkt(box(2.29, 46.39, 2.31, 46.4)),
        polygon_wkt([(2, 46), (2.02, 46.005), (2.005, 46.02)]),
        polygon_wkt(box(1.99, 45.99, 2, 46)),
        polygon_wkt(box(2.6, 46.6, 2.66, 46.66), box(2.61, 46.61, 2.65, 46.65)),
        polygon_wkt(box(2.612, 46.63, 2.613, 46.631)),
        polygon_wkt(box(2.63, 46.63, 2.631, 46.631)),
        polygon_wkt(horseshoe),
        polygon_wkt(wavy_circle(2.9, 46.5, 0.004, 700)),
        polygon_wkt([(2.2, 46.2), (2.204, 46.204), (2.204, 46.2), (2.2, 46.204)]),
        polygon_wkt([(-0.00005, 45.2), (0.002, 45.2), (0.002, 45.2), (0, 45.201)]),
        multipolygon_wkt(
            *(polygon_wkt(box(0.2, y, 0.201, y + 0.001)) for y in (45.2, 48.2))
        ),
        multipolygon_wkt(
            *(polygon_wkt(box(0.3, y, 0.301, y + 0.001)) for y in (45.2, 47.2))
        ),
        multipolygon_wkt(polygon_wkt(box(8, 50, 8.001, 50.001))).lower(),
        *[polygon_wkt(box(2.902, 46.502, 2.903, 46.503))] * 3,
        *(
            polygon_wkt(box(6.1 + i / 150, 48.5, 6.1 + i / 150 + 0.001, 48.501))
            for i in range(12)
        ),
        *(
            polygon_wkt(
                wavy_circle(
                    rng.uniform(2.87, 2.93), rng.uniform(46.47, 46.53), 0.001, 9
                )
            )
            for _ in range(25)
        ),
    ]
    # Synthetic geometries that are deliberately malformed, degenerate or out of bounds.
    bad_wkts = [
        "POLYGON ((2 46, 2.1 46, 2.1 46.1, 2 46.1))",
        "POLYGON EMPTY",
        "POINT (2 46)",
        polygon_wkt([(2.1, 46.1), (2.2, 46.3), (2.4, 46.7)]),
        polygon_wkt([(2.1, 46.1)] * 3),
        polygon_wkt([(3, 46.1), (3, 46.2), (3, 46.3)]),
        polygon_wkt(box(46.1, 2.1, 46.101, 2.101)),
    ]
    zone_types = [None, "farm", "farm", "town", "town"]
    zones = [
        (
            1,
            f"Z{i}",
            "first",
            rng.choice(zone_types),
            rng.choice([None, 0, 40, 900]),
            wkt,
        )
        for i, wkt in enumerate(usable_wkts)
    ]
    zones += [
        (1, None, "a", None, 1, usable_wkts[3]),
        (1, "", "b", None, 1, usable_wkts[3]),
    ]
    zones += [
        (1, "Z0", "c", None, 1, None),
        (1, "lonely", "d", "mine", None, usable_wkts[8]),
    ]
    zones += [
        (2, "Z3", "renamed", "mine", zones[3][4], usable_wkts[3].replace(" ", "  ")),
        (2, "Z4", "grown", None, 12345, usable_wkts[4]),
        (
            2,
            "Z8",
            "turned",
            None,
            zones[8][4],
            polygon_wkt(box(2.612, 46.63, 2.613, 46.631)[::-1]),
        ),
        (2, "z3", "new", None, 1, usable_wkts[3]),
        (3, "Z4", "twice", None, 1, usable_wkts[4]),
        (3, "Z4", "twice", None, 2, usable_wkts[4]),
        (3, " ", "blank code", None, 2, usable_wkts[4]),
        *((4, f"Z{i}", "broken", None, 7, wkt) for i, wkt in enumerate(bad_wkts)),
        (6, "Z9", "no geometry", None, 1, " \t"),
        (7, "Z9", "unreadable", None, 1, "to be measured"),
        (
            8,
            "speck",
            None,
            None,
            0,
            polygon_wkt([(2.35, 48.85), (2.350001, 48.85), (2.35, 48.850001)]),
        ),
    ]
    coords = [(rng.uniform(2.86, 2.94), rng.uniform(46.46, 46.54)) for _ in range(300)]
    coords += [(rng.uniform(-6, 11), rng.uniform(40, 53)) for _ in range(200)]
    coords += [(2.9025, 46.5025)] * 100 + hole + islet + [(2.62, 46.62), (2.612, 46.62)]
    coords += [
        (-5.5, 41.0),
        (10.0, 52.0),
        (0.0, 0.0),
        (180.0, 89.999),
        (-180.0, -89.999),
    ]
    coords += [
        (None, 46.0),
        (2.0, None),
        (math.nan, 46.0),
        (2.0, math.nan),
        (math.inf, 1.0),
    ]
    coords += [(0.0, 90.0), (0.0, -90.0), (180.1, 0.0), (46.5, 2.9)]
    return {
        "geo_regions": regions,
        "source_geo": [(row_seq, *zone) for row_seq, zone in enumerate(zones)],
        "geo_points": [
            (i % 500, rng.choice(EDGE_CASE_STRINGS[:9]), *xy)
            for i, xy in enumerate(coords)
        ],
    }

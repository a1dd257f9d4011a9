"""Validation, repair, simplification and buffering of highly degenerate shapes."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeward.functions.shapes import area
from lakeward.functions.validity import check_validity
from lakeward.functions.wkt import format_shape
from lakeward.operators.columns import with_columns_evaluated_once
from lakeward.operators.geo import arrays, repair
from lakeward.operators.stacking import create_local_dataframe
from lakeward.plans.zones import reading
from tests.support import geometry
from tests.support.shape_checks import assert_repaired_shape
from tests.support.tables import (
    box,
    generate_lattice_shape,
    multipolygon_wkt,
    polygon_wkt,
)

SQUARE = box(0, 0, 6, 6)
# name: (WKT, is valid, crossing count, polygon count after repair, hole count after repair)
CASES = {
    "square": (polygon_wkt(SQUARE), True, 0, 1, 0),
    "doubled points": (
        polygon_wkt([(0, 0), (0, 0), (6, 0), (6, 0), (6, 6), (0, 0)]),
        True,
        0,
        1,
        0,
    ),
    "bow-tie": (polygon_wkt([(0, 0), (1, 1), (1, 0), (0, 1)]), False, 1, 2, 0),
    "pentagram": (
        polygon_wkt([(0, 3), (6, 3), (1, 0), (3, 5), (5, 0)]),
        False,
        5,
        5,
        0,
    ),
    "spike": (polygon_wkt([(0, 0), (6, 0), (9, 0), (6, 0), (6, 6)]), False, 0, 1, 0),
    "line in decimals": (
        polygon_wkt([(2.1, 46.1), (2.2, 46.3), (2.4, 46.7)]),
        False,
        0,
        0,
        0,
    ),
    "spot": (polygon_wkt([(1, 1)] * 3), False, 0, 0, 0),
    "drawn twice": (polygon_wkt(SQUARE * 2), False, 0, 0, 0),
    "ring touches itself": (
        polygon_wkt([*SQUARE, (0, 0), (1, 2), (2, 1)]),
        False,
        0,
        1,
        1,
    ),
    "hole": (polygon_wkt(SQUARE, box(1, 1, 2, 2)), True, 0, 1, 1),
    "hole touches once": (polygon_wkt(SQUARE, [(3, 0), (4, 2), (2, 2)]), True, 0, 1, 1),
    "hole cuts in two": (
        polygon_wkt(SQUARE, [(3, 0), (4, 3), (3, 6), (2, 3)]),
        False,
        0,
        2,
        0,
    ),
    "hole on the edge": (polygon_wkt(SQUARE, box(1, 0, 2, 2)), False, 0, 1, 0),
    "hole outside": (polygon_wkt(SQUARE, box(7, 7, 8, 8)), False, 0, 2, 0),
    "hole in a hole": (
        polygon_wkt(SQUARE, box(1, 1, 5, 5), box(2, 2, 3, 3)),
        False,
        0,
        2,
        1,
    ),
    "three rings at a point": (
        polygon_wkt(SQUARE, [(3, 0), (5, 1), (4, 2)], [(3, 0), (2, 2), (1, 1)]),
        True,
        0,
        1,
        2,
    ),
    "corners touch": (
        multipolygon_wkt(polygon_wkt(SQUARE), polygon_wkt(box(6, 6, 7, 7))),
        True,
        0,
        2,
        0,
    ),
    "edge shared": (
        multipolygon_wkt(polygon_wkt(SQUARE), polygon_wkt(box(6, 1, 7, 2))),
        False,
        0,
        1,
        0,
    ),
    "part in a part": (
        multipolygon_wkt(polygon_wkt(SQUARE), polygon_wkt(box(1, 1, 2, 2))),
        False,
        0,
        1,
        1,
    ),
    "island in a lake": (
        multipolygon_wkt(
            polygon_wkt(SQUARE, box(1, 1, 5, 5)), polygon_wkt(box(2, 2, 3, 3))
        ),
        True,
        0,
        2,
        1,
    ),
}


def parse_shapes(spark, wkts):
    return reading.filter_parseable(
        create_local_dataframe(spark, [[wkt] for wkt in wkts], "geom_wkt string")
    )


def validate_and_repair(spark, wkts):
    result_df = with_columns_evaluated_once(
        reading.repaired(parse_shapes(spark, wkts)), verdict=check_validity("written")
    ).select(
        "geom_wkt",
        "verdict.*",
        F.size("shape"),
        F.size(F.flatten("shape")) - F.size("shape"),
        format_shape("shape", 12).alias("repaired"),
    )
    return {row.geom_wkt: row for row in result_df.collect()}


def test_validates_and_repairs_known_cases(spark):
    results = validate_and_repair(spark, [case[0] for case in CASES.values()])
    assert {name: results[case[0]][:5] for name, case in CASES.items()} == CASES


def test_random_lattice_shapes_match_brute_force(spark):
    rng = random.Random(1)
    results = validate_and_repair(
        spark, {generate_lattice_shape(rng, 0.001) for _ in range(800)}
    )
    for wkt, row in results.items():
        shape = geometry.parse_wkt(wkt)
        crossings = sum(crosses for *_, crosses in shape.contacts)
        assert (row.is_valid, row.nb_crossings) == (shape.is_valid, crossings), wkt
        assert shape.usable == (row.repaired is not None), wkt
        if shape.usable:
            assert_repaired_shape(shape, row.repaired)
        if shape.is_valid:
            assert geometry.parse_wkt(row.repaired).polygons == shape.polygons

    second_pass = validate_and_repair(spark, {row.repaired for row in results.values()})
    assert all(row.is_valid and row.repaired == wkt for wkt, row in second_pass.items())


def test_slivers_below_grid_precision_are_valid_or_null_after_repair(spark):
    rng = random.Random(4)

    def generate_sliver_wkt():
        slope = rng.uniform(-2, 2)
        offsets = [rng.uniform(0, 0.003) for _ in range(9)]
        return f"POLYGON (({', '.join(f'{2 + t} {46 + slope * t}' for t in [*offsets, offsets[0]])}))"

    for row in validate_and_repair(
        spark, [generate_sliver_wkt() for _ in range(100)]
    ).values():
        assert (
            row.repaired is None or geometry.parse_wkt(row.repaired).is_valid
        ), row.geom_wkt


def test_repair_raises_when_it_does_not_converge(monkeypatch):
    bow_tie = arrays.shapes_to_arrow([[[np.array([0, 1 + 1j, 1, 1j, 0])]]])
    monkeypatch.setattr(
        repair, "mend_invalid", lambda _: {0: [[np.array([0, 1, 1j, 0])]]}
    )
    with pytest.raises(ArithmeticError, match="cycles"):
        repair._repair_batch(bow_tie)


def test_ring_without_shell_is_kept_as_polygon():
    clockwise_ring = np.array([0, 1j, 1, 0])
    assert np.array(arrays.assemble_polygons([clockwise_ring])).tolist() == [
        [clockwise_ring[::-1].tolist()]
    ]

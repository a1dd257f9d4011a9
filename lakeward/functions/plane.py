"""Planar geometry as column expressions: points, bounding boxes, edges and spatial predicates."""

from dataclasses import dataclass, fields
from functools import cached_property
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.expressions import make_struct


@dataclass(frozen=True, eq=False)
class ColumnGroup:
    """A group of related columns, backed by struct fields or top-level DataFrame columns."""

    @classmethod
    def of(cls, struct: Column) -> Self:
        """Create an instance from the fields of a struct column."""
        return cls(*(struct[field.name] for field in fields(cls)))

    @classmethod
    def named(cls, prefix: str = "") -> Self:
        """Create an instance from columns named ``prefix`` plus each field name."""
        return cls(*(F.col(prefix + field.name) for field in fields(cls)))

    def columns(self) -> dict[str, Column]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def packed(self) -> Column:
        return make_struct(**self.columns())


@dataclass(frozen=True, eq=False)
class Point(ColumnGroup):
    """A 2D point or displacement vector."""

    x: Column
    y: Column

    def __sub__(self, other: "Point") -> "Point":
        return Point(self.x - other.x, self.y - other.y)

    def dot(self, other: "Point") -> Column:
        return self.x * other.x + self.y * other.y

    def cross(self, other: "Point") -> Column:
        return self.x * other.y - self.y * other.x

    @property
    def squared_length(self) -> Column:
        return self.dot(self)

    @property
    def box(self) -> "Box":
        return Box(self.x, self.y, self.x, self.y)


@dataclass(frozen=True, eq=False)
class Box(ColumnGroup):
    """An axis-aligned bounding box with inclusive bounds."""

    west: Column
    south: Column
    east: Column
    north: Column

    @property
    def longest_side(self) -> Column:
        return F.greatest(self.east - self.west, self.north - self.south)

    def grown(self, margin: float) -> "Box":
        if not margin:
            return self
        return Box(
            self.west - margin,
            self.south - margin,
            self.east + margin,
            self.north + margin,
        )

    def overlaps(self, other: "Box") -> Column:
        return (
            (self.west <= other.east)
            & (other.west <= self.east)
            & (self.south <= other.north)
            & (other.south <= self.north)
        )

    def squared_gap(self, other: "Box") -> Column:
        """Return a lower bound on the squared distance between geometries in the two boxes."""
        zero = F.lit(0.0)
        return Point(
            F.greatest(self.west - other.east, other.west - self.east, zero),
            F.greatest(self.south - other.north, other.south - self.north, zero),
        ).squared_length


@dataclass(frozen=True, eq=False)
class Edge(ColumnGroup):
    """A directed line segment from its tail (``x1``, ``y1``) to its head (``x2``, ``y2``)."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @property
    def tail(self) -> Point:
        return Point(self.x1, self.y1)

    @property
    def head(self) -> Point:
        return Point(self.x2, self.y2)

    @property
    def reversed(self) -> "Edge":
        return Edge(self.x2, self.y2, self.x1, self.y1)

    @cached_property
    def direction(self) -> Point:
        return self.head - self.tail

    @cached_property
    def box(self) -> Box:
        xs, ys = (self.x1, self.x2), (self.y1, self.y2)
        return Box(F.least(*xs), F.least(*ys), F.greatest(*xs), F.greatest(*ys))

    def turn(self, point: Point) -> Column:
        """Return the orientation of ``point``: positive if left of the edge, 0 if collinear.

        The value is twice the signed area of the triangle formed by the edge and the point.
        """
        return self.direction.cross(point - self.tail)

    def holds(self, point: Point) -> Column:
        """Test whether the point lies exactly on the edge."""
        return (self.turn(point) == 0) & self.box.overlaps(point.box)

    def opposes(self, other: "Edge") -> Column:
        """Test whether the edges are parallel with opposite directions."""
        direction = self.direction
        other_direction = other.direction
        return (direction.cross(other_direction) == 0) & (
            direction.dot(other_direction) < 0
        )

    def crosses(self, other: "Edge") -> Column:
        """Test whether the edges intersect at exactly one point that is interior to both."""
        return (self._sides(other) < 0) & (other._sides(self) < 0)

    def meets(self, other: "Edge") -> Column:
        """Test whether the edges intersect, including at an endpoint."""
        return (
            self.box.overlaps(other.box)
            & (self._sides(other) <= 0)
            & (other._sides(self) <= 0)
        )

    def touch_points(self, other: "Edge") -> Column:
        """Return the endpoints that lie on both edges: two if they overlap, none if they cross."""

        def is_on_both_edges(endpoint: Column) -> Column:
            point = Point.of(endpoint)
            return self.holds(point) & other.holds(point)

        endpoints = F.array(
            *(
                point.packed()
                for point in (self.tail, self.head, other.tail, other.head)
            )
        )
        return F.array_distinct(F.filter(endpoints, is_on_both_edges))

    def crosses_ray(self, point: Point) -> Column:
        """Test whether a ray cast east from ``point`` hits the edge, excluding its upper endpoint."""
        straddles_y = (self.y1 > point.y) != (self.y2 > point.y)
        return straddles_y & ((self.turn(point) > 0) == (self.y2 > self.y1))

    def squared_distance_to(self, point: Point) -> Column:
        """Return the squared distance from ``point`` to the edge.

        It is exactly 0 at the endpoints, and identical for all edges whose nearest point is a
        shared endpoint.
        """
        direction = self.direction
        from_tail = point - self.tail
        from_head = point - self.head
        cross_product = direction.cross(from_tail)
        return (
            F.when(direction.dot(from_tail) <= 0, from_tail.squared_length)
            .when(direction.dot(from_head) >= 0, from_head.squared_length)
            .otherwise(cross_product * cross_product / direction.squared_length)
        )

    def squared_distance(self, other: "Edge") -> Column:
        """Return the minimum squared distance between the two edges."""
        squared_distances = [
            self.squared_distance_to(point) for point in (other.tail, other.head)
        ]
        squared_distances += [
            other.squared_distance_to(point) for point in (self.tail, self.head)
        ]
        return F.when(self.crosses(other), 0.0).otherwise(F.least(*squared_distances))

    def _sides(self, other: "Edge") -> Column:
        """Return a negative value if ``other`` straddles this line, 0 if an endpoint is on it."""
        return self.turn(other.tail) * self.turn(other.head)

"""Star schema model: a document fact table with account, article and site dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators.merge import MergeRule, any_column_changed
from lakeward.sources.datasets import Dataset


@dataclass(frozen=True)
class StarTable:
    """A table with a surrogate ``pk``; business key and attribute names match the extract."""

    name: str
    key: str
    attributes: tuple[str, ...]
    dimensions: tuple["StarTable", ...] = ()

    @property
    def foreign_key(self) -> str:
        """The name of the fact table column that references this table."""
        return f"fk_{self.name}"

    @property
    def links(self) -> tuple[str, ...]:
        """The foreign key columns."""
        return tuple(dimension.foreign_key for dimension in self.dimensions)

    @property
    def values(self) -> tuple[str, ...]:
        """The columns that a merge may update."""
        return (*self.attributes, *self.links)

    @property
    def dataset(self) -> Dataset:
        columns = ("pk", *self.links, self.key, *self.attributes)
        return Dataset(self.name, ", ".join(f"{name} string" for name in columns))

    @property
    def merge_rule(self) -> MergeRule:
        """The upsert rule: use the latest extract row per key and update only changed rows."""
        return MergeRule(
            (self.key,),
            any_column_changed(*self.values),
            latest_by="row_seq",
            surrogate_key="pk",
        )


ACCOUNTS = StarTable("dest2", "source21", ("source22", "source23"))
ARTICLES = StarTable("dest3", "source31", ("source32", "source33"))
SITES = StarTable("dest4", "source41", ("source42",))
DIMENSIONS = (ACCOUNTS, ARTICLES, SITES)
FACTS = StarTable("dest1", "source11", ("source12",), DIMENSIONS)
TABLES = (FACTS, *DIMENSIONS)

# Maps each table to its contents at a point in time.
Star = Mapping[StarTable, DataFrame]


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema tables from ``data_dir``."""
    return {table: table.dataset.read(spark, data_dir) for table in TABLES}

"""Row-by-row reference implementation of the star schema load in plain Python."""

from collections import Counter

from tests.support import tables

KEYS = {
    "dest2": "source21",
    "dest3": "source31",
    "dest4": "source41",
    "dest1": "source11",
}
DIMENSIONS = ("dest2", "dest3", "dest4")
VALUES = {
    "dest1": ("fk_dest2", "fk_dest3", "fk_dest4", "source12"),
    "dest2": ("source22", "source23"),
    "dest3": ("source32", "source33"),
    "dest4": ("source42",),
}


class StarModel:
    """In-memory star schema. Each row dict also tracks its ``old_pk`` and last ``merge_action``."""

    def __init__(self, data_dir):
        self.extract = sorted(
            tables.read(data_dir, "star_source"), key=lambda row: row["row_seq"]
        )
        self.rows = {
            name: [{**row, "old_pk": row["pk"]} for row in tables.read(data_dir, name)]
            for name in KEYS
        }

    def batches(self):
        batch_numbers = sorted({row["batch_no"] for row in self.extract})
        return {
            n: [row for row in self.extract if row["batch_no"] == n]
            for n in batch_numbers
        }

    def load(self, extract):
        return {name: self.merge(name, extract) for name in KEYS}

    def merge(self, table_name, extract):
        """Upsert the extract into one table and return the row count for each merge action."""
        key = KEYS[table_name]
        candidates = self._linked(extract) if table_name == "dest1" else extract
        latest_by_key = {
            row[key]: {column: row[column] for column in VALUES[table_name]}
            for row in candidates
            if row[key] is not None
        }
        for row in self.rows[table_name]:
            latest = latest_by_key.get(row[key], {})
            action = "unchanged" if latest.items() <= row.items() else "update"
            row.update(latest, merge_action=action if latest else "keep")
        for new_key in latest_by_key.keys() - {
            row[key] for row in self.rows[table_name]
        }:
            new_row = {
                "pk": f"new {new_key}",
                "old_pk": None,
                key: new_key,
                "merge_action": "insert",
            }
            self.rows[table_name].append(new_row | latest_by_key[new_key])
        return Counter(row["merge_action"] for row in self.rows[table_name])

    def facts_with_business_keys(self):
        keys = {name: self._smallest(name, KEYS[name], per="pk") for name in DIMENSIONS}
        return [
            {column: fact[column] for column in ("old_pk", "source11", "source12")}
            | {KEYS[name]: keys[name].get(fact[f"fk_{name}"]) for name in DIMENSIONS}
            for fact in self.rows["dest1"]
        ]

    def _linked(self, extract):
        pks = {name: self._smallest(name, "pk", per=KEYS[name]) for name in DIMENSIONS}
        for row in extract:
            foreign_keys = {
                f"fk_{name}": pks[name].get(row[KEYS[name]]) for name in DIMENSIONS
            }
            if None not in foreign_keys.values():
                yield row | foreign_keys

    def _smallest(self, table_name, column, per):
        rows = sorted(self.rows[table_name], key=lambda row: row[column], reverse=True)
        return {row[per]: row[column] for row in rows}

"""Dialect-specific SQL for applying a staging table to its target table.

Statements reference data only through quoted identifiers. Range bounds are the only row values
that are rendered as SQL literals.
"""

from __future__ import annotations

from collections.abc import Sequence

Names = Sequence[str]


class Dialect:
    """Standard SQL dialect, which uses ``MERGE`` for updates and upserts."""

    quote = '"'

    def name(self, name: str) -> str:
        return self.quote + name.replace(self.quote, self.quote * 2) + self.quote

    def names(self, names: Names, prefix: str = "") -> str:
        return ", ".join(prefix + self.name(name) for name in names)

    def table(self, name: str) -> str:
        """Quote a table name, which may be schema-qualified."""
        return ".".join(map(self.name, name.split(".")))

    def whole_division(self, dividend: str, divisor: int) -> str:
        return f"FLOOR({dividend} / {divisor})"

    def text(self, value: str) -> str:
        return "'" + value.replace("'", "''") + "'"

    def nth_row(self, ordered_query: str, offset: int) -> str:
        return f"{ordered_query} OFFSET {offset} ROWS FETCH FIRST 1 ROWS ONLY"

    def add_primary_key(self, table: str, keys: Names) -> list[str]:
        return [f"ALTER TABLE {self.table(table)} ADD PRIMARY KEY ({self.names(keys)})"]

    def insert(self, table: str, staging: str, columns: Names) -> str:
        return (
            f"INSERT INTO {self.table(table)} ({self.names(columns)})"
            f" SELECT {self.names(columns)} FROM {self.table(staging)} s"
        )

    def update(self, table: str, staging: str, keys: Names, value_cols: Names) -> str:
        return (
            f"MERGE INTO {self.table(table)} t USING {self.table(staging)} s"
            f" ON ({self._same(keys)}) WHEN MATCHED THEN UPDATE SET {self._assign(value_cols)}"
        )

    def upsert(self, table: str, staging: str, keys: Names, value_cols: Names) -> str:
        columns = [*keys, *value_cols]
        return (
            f"{self.update(table, staging, keys, value_cols)} WHEN NOT MATCHED THEN"
            f" INSERT ({self.names(columns)}) VALUES ({self.names(columns, 's.')})"
        )

    def _same(self, keys: Names) -> str:
        return " AND ".join(f"t.{key} = s.{key}" for key in map(self.name, keys))

    def _assign(self, columns: Names, target: str = "", source: str = "s.") -> str:
        return ", ".join(
            f"{target}{name} = {source}{name}" for name in map(self.name, columns)
        )


class Derby(Dialect):
    """Derby dialect. Primary key columns must be declared ``NOT NULL`` first."""

    def whole_division(self, dividend: str, divisor: int) -> str:
        return f"{dividend} / {divisor}"

    def add_primary_key(self, table: str, keys: Names) -> list[str]:
        alter = f"ALTER TABLE {self.table(table)} ALTER COLUMN"
        not_null_statements = [f"{alter} {self.name(key)} SET NOT NULL" for key in keys]
        return not_null_statements + super().add_primary_key(table, keys)


class PostgreSQL(Dialect):
    """PostgreSQL dialect.

    Upserts use ``ON CONFLICT``, which unlike ``MERGE`` is safe under concurrent inserts.
    """

    def update(self, table: str, staging: str, keys: Names, value_cols: Names) -> str:
        return (
            f"UPDATE {self.table(table)} t SET {self._assign(value_cols)}"
            f" FROM {self.table(staging)} s WHERE {self._same(keys)}"
        )

    def upsert(self, table: str, staging: str, keys: Names, value_cols: Names) -> str:
        return (
            f"{self.insert(table, staging, [*keys, *value_cols])} ON CONFLICT ({self.names(keys)})"
            f" DO UPDATE SET {self._assign(value_cols, source='EXCLUDED.')}"
        )


class MySQL(Dialect):
    """MySQL dialect, which has no ``MERGE`` and quotes identifiers with backticks."""

    quote = "`"

    def text(self, value: str) -> str:
        """Return a hex string literal, as backslash escaping depends on the server's SQL mode."""
        return f"_utf8mb4 X'{value.encode().hex()}'"

    def nth_row(self, ordered_query: str, offset: int) -> str:
        return f"{ordered_query} LIMIT 1 OFFSET {offset}"

    def update(self, table: str, staging: str, keys: Names, value_cols: Names) -> str:
        return (
            f"UPDATE {self.table(table)} t JOIN {self.table(staging)} s"
            f" ON {self._same(keys)} SET {self._assign(value_cols, target='t.')}"
        )

    def upsert(self, table: str, staging: str, keys: Names, value_cols: Names) -> str:
        insert = self.insert(table, staging, [*keys, *value_cols])
        return f"{insert} ON DUPLICATE KEY UPDATE {self._assign(value_cols)}"


_DIALECTS_BY_SCHEME = {
    "derby": Derby,
    "postgresql": PostgreSQL,
    "mysql": MySQL,
    "mariadb": MySQL,
}


def dialect_for(url: str) -> Dialect:
    """Return the dialect for a JDBC URL such as ``jdbc:postgresql://...``."""
    scheme = url.removeprefix("jdbc:").partition(":")[0]
    return _DIALECTS_BY_SCHEME.get(scheme, Dialect)()

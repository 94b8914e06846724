"""Helpers for populating data directories with synthetic test rows."""

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tracklake.sources.tables import SCHEMAS, TRACED_TABLES


class DataFolder:
    """A directory of all input tables, initially empty. :meth:`add` appends one file per table.

    Every run is treated as traced, so each traced table is a symlink to its base table.
    """

    def __init__(self, root: Path) -> None:
        self.path = str(root)
        self.add(**dict.fromkeys(SCHEMAS, ()))
        for table, traced_table in TRACED_TABLES.items():
            (root / f"{traced_table}.parquet").symlink_to(f"{table}.parquet")

    def add(self, **tables: Sequence[dict]) -> str:
        for table, rows in tables.items():
            table_dir = Path(self.path, f"{table}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                list(rows), to_arrow_schema(SCHEMAS[table])
            )
            filename = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
            pq.write_table(arrow_table, table_dir / f".{filename}")
            (table_dir / f".{filename}").rename(table_dir / filename)
        return self.path


def write_file(root: Path, key: str, text: str) -> None:
    (root / key).parent.mkdir(parents=True, exist_ok=True)
    (root / key).write_text(text, encoding="utf-8")

"""Write small extract folders. All names and contacts here are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from staymart.sources.extract import get_extract_columns
from staymart.sources.schema import EXTRACTED_TABLES, MASTER_TABLES

TABLE_NAMES = [
    *(table.name for table in EXTRACTED_TABLES),
    *(f"{table.name}_snapshot" for table in MASTER_TABLES),
    "insert_script",
]

# Per column type: its Arrow type, and the value that a row gets if it leaves the column out.
_ARROW_TYPES_AND_DEFAULTS = {
    "bigint": (pa.int64(), 1),
    "int": (pa.int32(), 1),
    "string": (pa.string(), "x"),
    "date": (pa.date32(), date(2024, 12, 31)),
    "timestamp_ntz": (pa.timestamp("us"), datetime(2020, 6, 1, 12)),
    "decimal(2,1)": (pa.decimal128(2, 1), Decimal(4)),
    "decimal(10,2)": (pa.decimal128(10, 2), Decimal(100)),
}


def add_file(folder, name, rows):
    """Add one Parquet file with ``rows`` to a table's folder."""
    columns = (
        {"line_id": "bigint", "line_text": "string"}
        if name == "insert_script"
        else get_extract_columns(name)
    )
    arrays = {
        column: pa.array(
            [row.get(column, _ARROW_TYPES_AND_DEFAULTS[kind][1]) for row in rows],
            _ARROW_TYPES_AND_DEFAULTS[kind][0],
        )
        for column, kind in columns.items()
    }
    table_folder = Path(folder, f"{name}.parquet")
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), table_folder / f"{uuid4().hex}.parquet")


def write_source(folder, **tables):
    """Write an extract folder; tables that are not given are empty."""
    for name in TABLE_NAMES:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

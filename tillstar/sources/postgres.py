"""Bulk-load files for PostgreSQL, and the script that loads them.

Executors write each table as files that ``COPY`` takes as they are, so neither a database
connection nor a driver is needed while Spark runs. ``load.sql`` then replaces all tables
in one transaction: ``psql -f load.sql`` in the folder, or in a copy of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions import plain_number_text
from tillstar.storage import Storage

# PostgreSQL's names of Spark's types, where they differ.
TYPE_NAMES = {"string": "text", "int": "integer", "double": "double precision", "timestamp_ntz": "timestamp"}


def column_type(of: T.DataType) -> str:
    name = of.simpleString()
    return name.replace("decimal", "numeric") if isinstance(of, T.DecimalType) else TYPE_NAMES.get(name, name)


def field_text(field: T.StructField) -> Column:
    """A value as a field of a CSV record: null is empty, text is always in quotes, and
    numbers have no exponent and no zeros at the end of a fraction."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        text = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    elif isinstance(field.dataType, T.DoubleType):
        text = plain_number_text(value)
    elif isinstance(field.dataType, T.DecimalType) and field.dataType.scale:
        text = F.regexp_replace(value.cast("string"), r"\.?0+$", "")
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def copy_records(table: DataFrame) -> DataFrame:
    """A table's rows as CSV records in the column ``line``, without the closing line break."""
    return table.select(F.concat_ws(",", *(field_text(f) for f in table.schema.fields)).alias("line"))


def write_load_files(tables: dict[str, DataFrame], folder: str) -> str:
    """Write the tables' files and ``load.sql`` to a new ``folder``; returns the script."""
    fs, steps = Storage(next(iter(tables.values())).sparkSession), []
    for name, table in tables.items():
        copy_records(table).write.text(f"{folder}/{name}")
        columns = ", ".join(f'"{f.name}" {column_type(f.dataType)}' for f in table.schema.fields)
        steps += [f'DROP TABLE IF EXISTS "{name}";', f'CREATE TABLE "{name}" ({columns});']
        parts = [n for n in fs.list_names(f"{folder}/{name}") if n.startswith("part-")]
        steps += [f"\\copy \"{name}\" FROM '{name}/{part}' WITH (FORMAT csv, ENCODING 'UTF8')" for part in parts]
    script = "\n".join(["\\set ON_ERROR_STOP on", "BEGIN;", *steps, "COMMIT;", ""])
    fs.write_text(f"{folder}/load.sql", script)
    return script

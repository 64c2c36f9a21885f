"""Readers with declared schemas, and tables stored for later jobs."""

from ratecraft.sources.tables import (
    SchemaMismatch,
    load_feed,
    load_genre_names,
    load_movies,
    load_ratings,
    load_table,
    table_path,
)
from ratecraft.sources.store import (
    read_stored,
    store_root,
    write_table,
)

__all__ = [
    "SchemaMismatch",
    "load_feed",
    "load_genre_names",
    "load_movies",
    "load_table",
    "read_stored",
    "store_root",
    "table_path",
    "write_table",
]

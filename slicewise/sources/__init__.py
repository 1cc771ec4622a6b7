"""Raw feed readers and the stored-table folder."""

from slicewise.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawFeeds, raw_path, read_raw
from slicewise.sources.store import TableStore

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawFeeds", "TableStore", "raw_path", "read_raw"]

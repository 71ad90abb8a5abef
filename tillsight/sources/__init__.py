"""Reading and writing: declared table schemas, the input bundle, current
order lines, validated ingest, versioned stored tables, exports and
snapshot history."""

from tillsight.sources.schemas import REPORT_SCHEMA, TABLE_SCHEMAS
from tillsight.sources.tables import Tables, load_tables

__all__ = ["REPORT_SCHEMA", "TABLE_SCHEMAS", "Tables", "load_tables"]

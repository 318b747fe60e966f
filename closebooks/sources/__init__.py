"""Sources: the accounting tables and saved extract configurations."""

from closebooks.sources.tables import (
    ACCOUNTING_TABLES,
    SCHEMAS,
    SchemaMismatch,
    Tables,
    check_schema,
    empty_to_null,
    load_report,
    load_tables,
    read_table,
)

__all__ = ["ACCOUNTING_TABLES", "SCHEMAS", "SchemaMismatch", "Tables", "check_schema",
           "empty_to_null", "load_report", "load_tables", "read_table"]

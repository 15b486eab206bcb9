"""Reading and staging the hospital tables."""

from wardflow.sources.tables import (
    HOSP_SCHEMAS,
    STUDY_COLUMNS,
    read_table,
    staged_path,
)

__all__ = ["HOSP_SCHEMAS", "STUDY_COLUMNS", "read_table", "staged_path"]

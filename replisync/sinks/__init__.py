"""Writers: full loads, catalog tables, replica versions, compaction."""

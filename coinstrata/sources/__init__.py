"""Storage access: the lake layout, tables, raw files, SQL catalog and input extracts."""

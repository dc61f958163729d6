"""DuckDB reference SQL used by the tests to verify the report manifest."""

from ledgerloom.reports import standard_sql

REPORT_MANIFEST_SQL = " UNION ALL ".join(
    f"SELECT '{name.removesuffix('_SQL').lower()}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in vars(standard_sql).items()
    if name.endswith("_SQL")
)

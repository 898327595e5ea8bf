"""DuckDB SQL stating what the file jobs return (rows read back after writing),
and the legacy-feed parse spelled with RE2 patterns."""

from __future__ import annotations

from civicrate import presets
from civicrate.plans.complaint_sql import (
    COMPLAINTS_BY_AREA_SQL, INGEST_COMPLAINTS_SQL, ingested_cte,
)

# Writing and reading back must not change rows.
WRITE_INGESTED_CSV_SQL = INGEST_COMPLAINTS_SQL
COMPACT_INGESTED_FILES_SQL = INGEST_COMPLAINTS_SQL
EXPORT_AREA_COUNTS_CSV_SQL = COMPLAINTS_BY_AREA_SQL

_FIELD = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
# Each field preceded by a comma, on the line with one comma put in front.
_TOKEN = ',("(?:[^"]|"")*"|[^",][^,]*|)'
_HEADER_TEXT = ",".join(presets.RAW_FIELDS)


def _field(i: int) -> str:
    t = f"tokens[{i + 1}]"
    return (f"NULLIF(CASE WHEN starts_with({t}, '\"') THEN replace(substring({t}, 2, length({t}) - 2), '\"\"', '\"')"
            f" ELSE {t} END, '')")


SPLIT_LINES_CTE = (
    "stripped AS (SELECT source_file, line_number, line, regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''),"
    " '\\r$', '') AS text FROM complaint_lines),\n"
    "kept AS (SELECT * FROM stripped WHERE text <> '' AND text <> '" + _HEADER_TEXT + "'),\n"
    f"split AS (SELECT *, CASE WHEN regexp_full_match(text, '{_FIELD}(?:,{_FIELD})*')"
    f" THEN regexp_extract_all(',' || text, '{_TOKEN}', 1) END AS tokens FROM kept),\n"
    "counted AS (SELECT *, len(tokens)::INT AS field_count FROM split)"
)

PARSE_COMPLAINT_LINES_SQL = (
    "WITH " + SPLIT_LINES_CTE + "\nSELECT source_file, line_number, "
    + ", ".join(f"{_field(i)} AS \"{f}\"" for i, f in enumerate(presets.RAW_FIELDS))
    + f" FROM counted WHERE field_count = {len(presets.RAW_FIELDS)}"
)

MALFORMED_COMPLAINT_LINES_SQL = (
    "WITH " + SPLIT_LINES_CTE + "\nSELECT source_file, line_number, field_count, line FROM counted"
    f" WHERE field_count IS NULL OR field_count <> {len(presets.RAW_FIELDS)}"
)

INGEST_COMPLAINT_LINES_SQL = (
    "WITH " + SPLIT_LINES_CTE + ",\nparsed AS (SELECT source_file, line_number, "
    + ", ".join(f"{_field(i)} AS \"{f}\"" for i, f in enumerate(presets.RAW_FIELDS))
    + f" FROM counted WHERE field_count = {len(presets.RAW_FIELDS)}),\n"
    + ingested_cte("parsed") + "\nSELECT source_file, line_number, "
    + ", ".join(f'"{f}"' for f in presets.INGESTED_FIELDS) + " FROM ingested"
)

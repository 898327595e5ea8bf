"""DuckDB SQL stating what the complaint jobs return, used to test them.

Each constant is a complete query over the landed tables registered as views
under their table names (``complaints``, ``census_areas`` ...). The shared
pieces below spell out ingestion and normalization once.
"""

from __future__ import annotations

from civicrate import presets


def _q(name: str) -> str:
    return f'"{name}"'


def _trim(col: str) -> str:
    return f"NULLIF(regexp_replace({_q(col)}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"


_HEADER = " AND ".join(f"{_q(f)} = '{f}'" for f in presets.RAW_FIELDS)
_CHECKED = presets.CHECKED_FIELDS
_FIRST_BLANK = "least(" + ", ".join(
    f"CASE WHEN {_q(f)} IS NULL THEN {i} END" for i, f in enumerate(_CHECKED, 1)) + ")"
_LAST_FILLED = "greatest(" + ", ".join(
    f"CASE WHEN {_q(f)} IS NOT NULL THEN {i} END" for i, f in enumerate(_CHECKED, 1)) + ")"
_FIRST_BLANK_NAME = "coalesce(" + ", ".join(
    f"CASE WHEN {_q(f)} IS NULL THEN '{f}' END" for f in _CHECKED) + ")"

def trimmed_cte(source: str = "complaints") -> str:
    """Raw rows of ``source`` with every field trimmed (blank as NULL), header lines removed."""
    return (
        "trimmed AS (SELECT "
        + ", ".join(f"{_trim(f)} AS {_q(f)}" for f in presets.RAW_FIELDS)
        + f", source_file, line_number FROM {source}),\n"
        + f"data_lines AS (SELECT * FROM trimmed WHERE NOT coalesce({_HEADER}, false))"
    )


def ingested_cte(source: str = "complaints") -> str:
    """Ingested records of ``source``: blank fields only at the end."""
    return (
        trimmed_cte(source) + ",\ningested AS (SELECT "
        + ", ".join(_q(f) for f in presets.INGESTED_FIELDS)
        + ", source_file, line_number FROM data_lines WHERE "
        + f"{_FIRST_BLANK} IS NULL OR {_LAST_FILLED} IS NULL OR {_FIRST_BLANK} > {_LAST_FILLED})"
    )


TRIMMED_CTE = trimmed_cte()
INGESTED_CTE = ingested_cte()


def _upper(col: str) -> str:
    # Full Unicode uppercasing maps ß to SS.
    return f"replace(upper({_q(col)}), 'ẞ', 'SS')"


NORMALIZED_CTE = (
    INGESTED_CTE + ",\nnormalized AS (SELECT "
    + ", ".join(f"{_upper(f)} AS {_q(f)}" if f in presets.UPPERCASED_FIELDS else _q(f)
                for f in presets.INGESTED_FIELDS)
    + ", string_split(string_split(date_received, ' ')[1], '/')[1] AS month"
    + ", string_split(string_split(date_received, ' ')[1], '/')[2] AS day"
    + ", string_split(string_split(date_received, ' ')[1], '/')[3] AS year"
    + ", string_split(date_received, ' ')[2] AS time"
    + ", source_file, line_number FROM ingested WHERE id IS NOT NULL)"
)

_TYPED = ", ".join(
    f"count_if(complaint_type = '{v}')::BIGINT AS {c}" for c, v in presets.COUNTED_TYPES)

INGEST_COMPLAINTS_SQL = (
    "WITH " + INGESTED_CTE + "\nSELECT "
    + ", ".join(_q(f) for f in presets.INGESTED_FIELDS) + " FROM ingested"
)

NORMALIZE_COMPLAINTS_SQL = (
    "WITH " + NORMALIZED_CTE + "\nSELECT "
    + ", ".join(_q(f) for f in presets.INGESTED_FIELDS + presets.DATE_PARTS) + " FROM normalized"
)

COMPLAINTS_BY_AREA_SQL = (
    "WITH " + NORMALIZED_CTE
    + f"\nSELECT \"NTA\", count(*)::BIGINT AS total_complaints, {_TYPED} FROM normalized GROUP BY \"NTA\""
)

COMPLAINTS_BY_AREA_WEIGHTED_BY_ID_SQL = (
    "WITH " + INGESTED_CTE
    + ",\nup AS (SELECT id, upper(\"NTA\") AS \"NTA\", upper(complaint_type) AS complaint_type FROM ingested),"
    + "\nk AS (SELECT id, count(*) AS k FROM up WHERE id IS NOT NULL GROUP BY id)"
    + "\nSELECT \"NTA\", sum(k)::BIGINT AS total_complaints, "
    + ", ".join(f"coalesce(sum(CASE WHEN complaint_type = '{v}' THEN k END), 0)::BIGINT AS {c}"
                for c, v in presets.COUNTED_TYPES)
    + " FROM up JOIN k USING (id) GROUP BY \"NTA\""
)

_RECEIVED = (
    "CASE WHEN regexp_full_match(date_received, '(\\d{2})/(\\d{2})/(\\d{4}) (\\d{2}):(\\d{2}):(\\d{2}) ([AaPp][Mm])') "
    "THEN try_strptime(upper(date_received), '%m/%d/%Y %I:%M:%S %p') END"
)

COMPLAINTS_WITH_TIMESTAMP_SQL = (
    "WITH " + NORMALIZED_CTE
    + f"\nSELECT id, \"NTA\", complaint_type, date_received, {_RECEIVED} AS received_at FROM normalized"
)

QUARANTINE_INCOMPLETE_COMPLAINTS_SQL = (
    "WITH " + TRIMMED_CTE
    + f"\nSELECT source_file, line_number, id, {_FIRST_BLANK_NAME} AS first_blank_field FROM data_lines"
    + f" WHERE NOT ({_FIRST_BLANK} IS NULL OR {_LAST_FILLED} IS NULL OR {_FIRST_BLANK} > {_LAST_FILLED})"
)

DROP_INCOMPLETE_STRICT_SQL = (
    "WITH " + TRIMMED_CTE + "\nSELECT "
    + ", ".join(_q(f) for f in presets.INGESTED_FIELDS)
    + f" FROM data_lines WHERE {_FIRST_BLANK} IS NULL"
)

COMPLAINTS_DEDUP_EXACT_SQL = (
    "SELECT DISTINCT source_file, line_number, id, complaint_type, date_received, \"NTA\" FROM complaints"
)

COMPLAINT_TYPE_COUNTS_SQL = (
    "WITH " + NORMALIZED_CTE
    + "\nSELECT complaint_type, count(*)::BIGINT AS total_complaints, coalesce(complaint_type IN ("
    + ", ".join(f"'{v}'" for _, v in presets.COUNTED_TYPES)
    + "), false) AS counted_as_indoor FROM normalized GROUP BY complaint_type"
)

COMPLAINTS_BY_AREA_YEAR_SQL = (
    "WITH " + NORMALIZED_CTE
    + f"\nSELECT \"NTA\", year, count(*)::BIGINT AS total_complaints, {_TYPED} FROM normalized GROUP BY \"NTA\", year"
)

COMPLAINTS_BY_MONTH_TYPE_SQL = (
    "WITH " + NORMALIZED_CTE
    + "\nSELECT year, month, complaint_type, count(*)::BIGINT AS total_complaints FROM normalized"
    + " GROUP BY year, month, complaint_type"
)

COMPLAINTS_BY_AREA_BOROUGH_SQL = (
    "WITH " + NORMALIZED_CTE
    + f"\nSELECT \"NTA\", borough, count(*)::BIGINT AS total_complaints, {_TYPED} FROM normalized"
    + " GROUP BY \"NTA\", borough"
)

COMPLAINTS_BY_WEEKDAY_HOUR_SQL = (
    "WITH " + NORMALIZED_CTE
    + f",\ntimed AS (SELECT complaint_type, {_RECEIVED} AS received_at FROM normalized)"
    + "\nSELECT isodow(received_at)::INT AS weekday, hour(received_at)::INT AS hour,"
    + " count(*)::BIGINT AS total_complaints,"
    + " count_if(complaint_type = 'INDOOR AIR QUALITY')::BIGINT AS indoor_air_quality_complaints"
    + " FROM timed WHERE received_at IS NOT NULL GROUP BY 1, 2"
)

AREA_TYPE_SHARES_SQL = (
    "WITH by_area AS (" + COMPLAINTS_BY_AREA_SQL + ")\nSELECT \"NTA\", total_complaints, "
    + "indoor_air_quality_complaints::DOUBLE / total_complaints * 100.0 AS indoor_air_quality_share, "
    + "asbestos_complaints::DOUBLE / total_complaints * 100.0 AS asbestos_share, "
    + "mold_complaints::DOUBLE / total_complaints * 100.0 AS mold_share, "
    + "sewage_complaints::DOUBLE / total_complaints * 100.0 AS sewage_share, "
    + "(total_complaints - (indoor_air_quality_complaints + asbestos_complaints + mold_complaints"
    + " + sewage_complaints))::DOUBLE / total_complaints * 100.0 AS other_share FROM by_area"
)

TOP_AREAS_BY_COMPLAINTS_SQL = (
    "WITH by_area AS (" + COMPLAINTS_BY_AREA_SQL + ")\n"
    + "SELECT (row_number() OVER (ORDER BY total_complaints DESC, \"NTA\" COLLATE \"binary\" ASC))::INT AS rank,"
    + " \"NTA\", total_complaints FROM by_area WHERE \"NTA\" IS NOT NULL"
    + " ORDER BY total_complaints DESC, \"NTA\" COLLATE \"binary\" LIMIT 20"
)

UPSERT_COMPLAINTS_BY_ID_SQL = (
    "WITH " + INGESTED_CTE
    + ",\nranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY"
    " try_strptime(regexp_extract(source_file, '(\\d{8})\\.csv$', 1), '%Y%m%d') DESC, source_file DESC,"
    " line_number DESC) AS rn FROM ingested WHERE id IS NOT NULL)"
    "\nSELECT id, complaint_type, complaint_descriptor, date_received, \"NTA\", source_file, line_number"
    " FROM ranked WHERE rn = 1"
)

MERGE_AREA_COUNTS_BY_FILE_SQL = COMPLAINTS_BY_AREA_SQL

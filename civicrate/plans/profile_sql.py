"""DuckDB SQL stating what the exact profiling jobs return."""

from __future__ import annotations

from civicrate import presets
from civicrate.plans.complaint_sql import TRIMMED_CTE

_RECEIVED = (
    "CASE WHEN regexp_full_match(date_received, '(\\d{2})/(\\d{2})/(\\d{4}) (\\d{2}):(\\d{2}):(\\d{2}) ([AaPp][Mm])') "
    "THEN try_strptime(upper(date_received), '%m/%d/%Y %I:%M:%S %p') END"
)
_EXPORT_DATE = "try_strptime(regexp_extract(source_file, '(\\d{8})\\.csv$', 1), '%Y%m%d')::DATE"

COMPLAINT_FIELD_BLANKS_SQL = (
    "WITH " + TRIMMED_CTE + "\n" + "\nUNION ALL ".join(
        f"SELECT '{f}' AS column_name, count(*)::BIGINT AS total_rows,"
        f" count_if(\"{f}\" IS NULL)::BIGINT AS blank_rows FROM data_lines" for f in presets.RAW_FIELDS)
)

DUPLICATE_COMPLAINT_IDS_SQL = (
    "WITH " + TRIMMED_CTE + ",\nd AS (SELECT *, " + _EXPORT_DATE + " AS exported FROM data_lines WHERE id IS NOT NULL)"
    "\nSELECT id, count(*)::BIGINT AS rows, count(DISTINCT ("
    + ", ".join(f'"{f}"' for f in presets.RAW_FIELDS)
    + "))::BIGINT AS versions, count(DISTINCT source_file)::BIGINT AS files,"
    " arg_min(source_file, (exported, source_file)) AS first_file,"
    " arg_max(source_file, (exported, source_file)) AS last_file FROM d GROUP BY id HAVING count(*) > 1"
)

LATE_ARRIVALS_BY_YEAR_SQL = (
    "WITH " + TRIMMED_CTE + ",\nd AS (SELECT " + _RECEIVED + " AS received, " + _EXPORT_DATE
    + " AS exported FROM data_lines),\nl AS (SELECT received, date_diff('day', received::DATE, exported) AS lateness"
    " FROM d WHERE received IS NOT NULL)\nSELECT year(received)::INT AS year, count(*)::BIGINT AS rows,"
    " count_if(lateness > 30)::BIGINT AS late_rows, max(lateness)::INT AS max_lateness FROM l GROUP BY 1"
)

"""DuckDB SQL stating what the census, rate and regression jobs return.

Queries run over the landed tables registered as views under their names.
Shared pieces build the race and age tables, the per-area counts and the
joined rate table once.
"""

from __future__ import annotations

from civicrate import presets
from civicrate.plans.complaint_sql import INGESTED_CTE, NORMALIZED_CTE

_TYPED = ", ".join(
    f"count_if(complaint_type = '{v}')::BIGINT AS {c}" for c, v in presets.COUNTED_TYPES)


def _upper(expr: str) -> str:
    return f"replace(upper({expr}), 'ẞ', 'SS')"


def _census_key(expr: str) -> str:
    return f"replace(replace({_upper(expr)}, '(', ''), ')', '')"


def _parens(expr: str) -> str:
    return f"replace(replace({expr}, '(', ''), ')', '')"


def _q(name: str) -> str:
    return f'"{name}"'


RACE_CTE = (
    "race_table AS (SELECT GeogName AS Neighborhood, Borough, Pop_2E AS TotalPopulation, "
    + ", ".join(f"{s} AS {g}" for s, g in zip(presets.RACE_SOURCE, presets.RACE_GROUPS))
    + " FROM census_areas WHERE Pop_1E > 0),\n"
    + "race_shares AS (SELECT Neighborhood, Borough, TotalPopulation, "
    + ", ".join(f"{g}::DOUBLE / NULLIF(TotalPopulation, 0)::DOUBLE * 100.0 AS {g}" for g in presets.RACE_GROUPS)
    + " FROM race_table),\n"
    + "race_top AS (SELECT *, greatest(" + ", ".join(presets.RACE_GROUPS) + ") AS GreatestValue FROM race_shares),\n"
    + "race_profile AS (SELECT *, coalesce("
    + ", ".join(f"CASE WHEN {g} = GreatestValue THEN '{g}' END" for g in presets.RACE_GROUPS)
    + ", 'Undefined') AS MajorityRace FROM race_top),\n"
    + "race_flagged AS (SELECT *, MajorityRace = 'White' AS IsMajorityWhite FROM race_profile)"
)

_PROFILE_COLS = ("Neighborhood", "Borough", "TotalPopulation") + presets.RACE_GROUPS + (
    "GreatestValue", "MajorityRace", "IsMajorityWhite")

RACE_TABLE_SQL = "WITH " + RACE_CTE + "\nSELECT * FROM race_table"
RACE_PROFILE_SQL = "WITH " + RACE_CTE + "\nSELECT " + ", ".join(_PROFILE_COLS) + " FROM race_flagged"

AGE_CTE = (
    "age_table AS (SELECT GeogName AS Neighborhood, Borough, Pop_1E AS TotalPopulation, "
    + ", ".join(f"{s} AS b{i}" for i, s in enumerate(presets.AGE_SOURCE))
    + " FROM census_areas WHERE Pop_1E > 0)"
)


def _mean(weights, total="TotalPopulation", total_weight=None) -> str:
    terms = [f"{w} * b{i}" for i, w in enumerate(weights) if w is not None]
    if total_weight is not None:
        terms = [f"{total_weight} * {total}"] + terms
    return f"({' + '.join(terms)})::DOUBLE / NULLIF({total}, 0)::DOUBLE"


def _median(total="TotalPopulation") -> str:
    running = [" + ".join(f"coalesce(b{j}, 0)" for j in range(i + 1)) for i in range(18)]
    return "CASE " + " ".join(
        f"WHEN ({r}) * 2 >= {total} THEN {m}" for r, m in zip(running, presets.AGE_MIDPOINTS)) + " END"


AGE_TABLE_SQL = (
    "SELECT GeogName AS Neighborhood, Borough, Pop_1E AS TotalPopulation, "
    + ", ".join(f'{s} AS "{b}"' for s, b in zip(presets.AGE_SOURCE, presets.AGE_BINS))
    + " FROM census_areas WHERE Pop_1E > 0"
)

AGE_PROFILE_SQL = (
    "WITH " + AGE_CTE + ",\nap AS (SELECT Neighborhood, Borough, "
    + _mean(presets.AGE_MIDPOINTS) + " AS MeanAge, (" + _median() + ")::INT AS MedianAge FROM age_table)"
    + "\nSELECT * FROM ap WHERE MedianAge IS NOT NULL"
)

AGE_PROFILE_SHIFTED_SQL = (
    "WITH " + AGE_CTE + ",\nap AS (SELECT Neighborhood, Borough, "
    + _mean(presets.SHIFTED_BIN_WEIGHTS, total_weight=presets.SHIFTED_TOTAL_WEIGHT)
    + " AS MeanAge, (" + _median() + ")::INT AS MedianAge FROM age_table)"
    + "\nSELECT * FROM ap WHERE MedianAge IS NOT NULL"
)

_LONG_CTE = (
    AGE_CTE + ",\nage_long AS ("
    + " UNION ALL ".join(
        f"SELECT Neighborhood, Borough, TotalPopulation, {m}::INT AS Midpoint, {i}::INT AS pos, b{i} AS Population"
        f" FROM age_table" for i, m in enumerate(presets.AGE_MIDPOINTS))
    + ")"
)

AGE_BINS_LONG_SQL = "WITH " + _LONG_CTE + "\nSELECT * FROM age_long"

MEDIAN_AGE_LONG_SQL = (
    "WITH " + _LONG_CTE + ",\nrunning AS (SELECT *, sum(coalesce(Population, 0)) OVER ("
    "PARTITION BY Neighborhood, Borough ORDER BY Midpoint RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    ") AS r FROM age_long)\nSELECT Neighborhood, Borough, min(Midpoint)::INT AS MedianAge FROM running"
    " WHERE r >= TotalPopulation / 2 GROUP BY Neighborhood, Borough"
)

AGE_PROFILE_BY_BOROUGH_SQL = (
    "WITH " + AGE_CTE + ",\npooled AS (SELECT Borough, sum(TotalPopulation)::BIGINT AS TotalPopulation, "
    + ", ".join(f"sum(b{i})::BIGINT AS b{i}" for i in range(18)) + " FROM age_table GROUP BY Borough)"
    + "\nSELECT Borough, TotalPopulation AS population, " + _mean(presets.AGE_MIDPOINTS)
    + " AS MeanAge, (" + _median() + ")::INT AS MedianAge FROM pooled"
)

_NUMERIC_NULL = " OR ".join(f"{c} IS NULL" for c in presets.CENSUS_NUMERIC_COLUMNS)
_BINS_SUM = " + ".join(presets.AGE_SOURCE)
_GROUPS_SUM = " + ".join(presets.RACE_SOURCE[:7])

CENSUS_QUALITY_REPORT_SQL = "\nUNION ALL ".join([
    "SELECT GeoID, GeogName, 'no_population' AS issue FROM census_areas WHERE coalesce(Pop_1E, 0) = 0",
    f"SELECT GeoID, GeogName, 'null_cell' FROM census_areas WHERE {_NUMERIC_NULL}",
    "SELECT GeoID, GeogName, 'no_race_total' FROM census_areas WHERE Pop_1E > 0 AND coalesce(Pop_2E, 0) = 0",
    f"SELECT GeoID, GeogName, 'bins_off_total' FROM census_areas WHERE Pop_1E IS NOT NULL"
    f" AND ({_BINS_SUM}) IS NOT NULL AND ({_BINS_SUM}) <> Pop_1E",
    f"SELECT GeoID, GeogName, 'groups_over_total' FROM census_areas WHERE ({_GROUPS_SUM}) IS NOT NULL"
    f" AND ({_GROUPS_SUM}) > Pop_2E",
])

BY_AREA_CTE = (
    NORMALIZED_CTE
    + f",\nby_area AS (SELECT \"NTA\", count(*)::BIGINT AS total_complaints, {_TYPED} FROM normalized GROUP BY \"NTA\")"
)

_COUNT_COLS = presets.COUNT_COLUMNS
_RATES = ", ".join(
    f"{c}::DOUBLE / NULLIF(TotalPopulation, 0)::DOUBLE AS {r}" for c, r in zip(_COUNT_COLS, presets.RATE_COLUMNS))

AREA_RATES_CTE = (
    BY_AREA_CTE + ",\n" + RACE_CTE + ",\njoined AS (SELECT "
    + f"{_census_key('p.Neighborhood')} AS Neighborhood, "
    + ", ".join(f"p.{c}" for c in _PROFILE_COLS[1:])
    + f", {_parens('c.NTA')} AS \"NTA\", "
    + ", ".join(f"c.{c}" for c in _COUNT_COLS)
    + f" FROM race_flagged p JOIN by_area c ON {_census_key('p.Neighborhood')} = {_parens('c.NTA')}),\n"
    + f"with_rates AS (SELECT *, {_RATES} FROM joined),\n"
    + "bounds AS (SELECT min(complaints_per_capita) AS mn, max(complaints_per_capita) AS mx FROM with_rates),\n"
    + "area_rates AS (SELECT with_rates.*, (complaints_per_capita - mn) / NULLIF(mx - mn, 0)"
    + " AS complaints_per_capita_scaled FROM with_rates, bounds)"
)

AREA_RATES_SQL = "WITH " + AREA_RATES_CTE + "\nSELECT * FROM area_rates"

STUDY_FEATURES_SQL = (
    "WITH " + AREA_RATES_CTE + "\nSELECT Neighborhood, Borough, TotalPopulation, MajorityRace, IsMajorityWhite,"
    " total_complaints, complaints_per_capita, complaints_per_capita_scaled FROM area_rates"
)

TOP_AREAS_BY_TYPE_RATE_SQL = (
    "WITH " + AREA_RATES_CTE + ",\nlong AS ("
    + " UNION ALL ".join(
        f"SELECT '{r}' AS rate_name, Neighborhood, Borough, \"NTA\", {r} AS rate FROM area_rates WHERE {r} IS NOT NULL"
        for r in presets.RATE_COLUMNS)
    + "),\nranked AS (SELECT rate_name, (row_number() OVER (PARTITION BY rate_name ORDER BY rate DESC,"
    " Neighborhood, Borough, \"NTA\"))::INT AS rank, Neighborhood, Borough, \"NTA\", rate FROM long)"
    "\nSELECT * FROM ranked WHERE rank <= 10"
)

RATES_BY_MAJORITY_GROUP_SQL = (
    "WITH " + AREA_RATES_CTE + "\nSELECT MajorityRace, count(*)::BIGINT AS areas,"
    " sum(TotalPopulation)::BIGINT AS population, sum(total_complaints)::BIGINT AS complaints,"
    " sum(total_complaints)::DOUBLE / NULLIF(sum(TotalPopulation), 0)::DOUBLE AS pooled_rate,"
    " round(avg(complaints_per_capita), 12) AS mean_rate FROM area_rates GROUP BY MajorityRace"
)

BOROUGH_RATES_SQL = (
    "WITH " + AREA_RATES_CTE + "\nSELECT Borough, count(*)::BIGINT AS areas,"
    " sum(TotalPopulation)::BIGINT AS population, sum(total_complaints)::BIGINT AS complaints, "
    + ", ".join(f"sum({c})::BIGINT AS {c}" for c, _ in presets.COUNTED_TYPES)
    + ", sum(total_complaints)::DOUBLE / NULLIF(sum(TotalPopulation), 0)::DOUBLE AS complaints_per_capita"
    " FROM area_rates GROUP BY Borough"
)

AREA_RATES_WITH_AGE_SQL = (
    "WITH " + AREA_RATES_CTE + ",\n" + AGE_CTE + ",\nap AS (SELECT Neighborhood, Borough, "
    + _mean(presets.AGE_MIDPOINTS) + " AS MeanAge, (" + _median() + ")::INT AS MedianAge FROM age_table)"
    + "\nSELECT r.Neighborhood, r.Borough, r.complaints_per_capita, r.complaints_per_capita_scaled,"
    " a.MeanAge, a.MedianAge FROM area_rates r JOIN ap a ON r.Neighborhood = "
    + _census_key("a.Neighborhood") + " AND r.Borough = a.Borough WHERE a.MedianAge IS NOT NULL"
)

UNMATCHED_AREA_NAMES_SQL = (
    "WITH " + BY_AREA_CTE + ",\n" + RACE_CTE + ",\n"
    + "an AS (SELECT " + _parens('"NTA"') + " AS name, sum(total_complaints)::BIGINT AS total_complaints"
    " FROM by_area WHERE \"NTA\" IS NOT NULL GROUP BY 1),\n"
    + f"cn AS (SELECT DISTINCT {_census_key('Neighborhood')} AS name FROM race_flagged)"
    + "\nSELECT 'complaints' AS side, name, total_complaints FROM an WHERE name NOT IN (SELECT name FROM cn)"
    + "\nUNION ALL SELECT 'census', name, NULL::BIGINT FROM cn WHERE name NOT IN (SELECT name FROM an)"
)

AREA_NAME_MATCHES_SQL = (
    "WITH " + INGESTED_CTE
    + ",\nsp AS (SELECT \"NTA\" AS raw_name, count(*)::BIGINT AS rows FROM ingested WHERE \"NTA\" IS NOT NULL GROUP BY 1)"
    + f"\nSELECT raw_name, {_census_key('raw_name')} AS normalized_name, c.GeoID, rows FROM sp"
    + f" LEFT JOIN census_areas c ON {_census_key('raw_name')} = {_census_key('c.GeogName')}"
)

BOROUGH_INDEX_SQL = (
    "WITH " + AREA_RATES_CTE + ",\nb AS (SELECT Borough, count(*)::BIGINT AS rows FROM area_rates"
    " WHERE Borough IS NOT NULL GROUP BY Borough)\nSELECT Borough, rows,"
    " (row_number() OVER (ORDER BY rows DESC, Borough) - 1)::DOUBLE AS BoroughIndex FROM b"
)

REGRESSION_FEATURES_SQL = (
    "WITH " + AREA_RATES_CTE + "\nSELECT Neighborhood, Borough, ["
    + ", ".join(f"{f}::DOUBLE" for f in presets.REGRESSION_FEATURES[:-1])
    + ", CASE WHEN IsMajorityWhite THEN 1.0 ELSE 0.0 END::DOUBLE] AS features,"
    " complaints_per_capita_scaled AS label FROM area_rates"
)

_LAMBDA, _ALPHA = presets.REG_PARAM, presets.ELASTIC_NET_PARAM

RATE_REGRESSION_SINGLE_SQL = (
    "WITH " + AREA_RATES_CTE + ",\nd AS (SELECT White::DOUBLE AS x, complaints_per_capita_scaled AS y"
    " FROM area_rates WHERE White IS NOT NULL AND complaints_per_capita_scaled IS NOT NULL),\n"
    "s AS (SELECT count(*)::BIGINT AS n, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy,"
    " covar_pop(x, y) AS cxy FROM d),\n"
    f"f AS (SELECT *, CASE WHEN sx = 0 THEN 0.0 ELSE sign(cxy / sx) * greatest(abs(cxy / sx) - {_LAMBDA * _ALPHA}, 0.0)"
    f" / (1.0 + {_LAMBDA * (1 - _ALPHA)} / sy) / sx END AS coef FROM s)\n"
    "SELECT 'White' AS feature, round(coef, 10) AS coefficient, round(my - coef * mx, 10) AS intercept,"
    " n AS rows FROM f"
)

COMPLAINTS_BY_BOROUGH_MISMATCH_SQL = (
    "WITH " + NORMALIZED_CTE + ",\nwritten AS (SELECT " + _parens('"NTA"') + " AS \"NTA\", borough AS complaint_borough,"
    " count(*)::BIGINT AS complaints FROM normalized WHERE \"NTA\" IS NOT NULL AND borough IS NOT NULL GROUP BY 1, 2),\n"
    "areas AS (SELECT DISTINCT " + _census_key("GeogName") + " AS name, Borough AS census_borough FROM census_areas)"
    "\nSELECT w.\"NTA\", w.complaint_borough, a.census_borough, w.complaints FROM written w JOIN areas a"
    " ON w.\"NTA\" = a.name WHERE " + _upper("a.census_borough") + " <> w.complaint_borough"
)

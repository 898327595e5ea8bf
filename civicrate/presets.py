"""Constants of the complaint and demographics study.

Every operator takes its columns, categories and bins as arguments; the
defaults used by the study's jobs live here so that a single module states
what the study counts and how it names things.
"""

from __future__ import annotations

# The 19 fields of a raw complaint export line, in export order.
RAW_FIELDS = (
    "id", "street_number", "street_name", "address", "zip", "borough",
    "complaint_type", "complaint_descriptor", "unused_8", "date_received",
    "unused_10", "latitude", "longitude", "community_board",
    "council_district", "census_tract", "BIN", "BBL", "NTA",
)

# Raw fields that ingestion drops (status text and closing date).
DROPPED_FIELDS = ("unused_8", "unused_10")

# The 17 fields kept by ingestion, in raw order.
INGESTED_FIELDS = tuple(f for f in RAW_FIELDS if f not in DROPPED_FIELDS)

# Kept fields that the completeness rule checks (all but the id).
CHECKED_FIELDS = INGESTED_FIELDS[1:]

# Fields uppercased by normalization.
UPPERCASED_FIELDS = (
    "street_name", "address", "borough", "complaint_type",
    "complaint_descriptor", "NTA",
)

# Date parts split from date_received, in output order.
DATE_PARTS = ("month", "day", "year", "time")

# Normalized complaint types counted per area, with their count columns.
COUNTED_TYPES = (
    ("indoor_air_quality_complaints", "INDOOR AIR QUALITY"),
    ("asbestos_complaints", "ASBESTOS"),
    ("mold_complaints", "MOLD"),
    ("sewage_complaints", "INDOOR SEWAGE"),
)
COUNT_COLUMNS = ("total_complaints",) + tuple(c for c, _ in COUNTED_TYPES)

# Census sheet columns, in sheet order.
AGE_SOURCE = (
    "PopU5E", "Pop5t9E", "Pop10t14E", "Pop15t19E", "Pop20t24E", "Pop25t29E",
    "Pop30t34E", "Pop35t39E", "Pop40t44E", "Pop45t49E", "Pop50t54E",
    "Pop55t59E", "Pop60t64E", "Pop65t69E", "Pop70t74E", "Pop75t79E",
    "Pop80t84E", "Pop85plE",
)
RACE_SOURCE = (
    "Hsp1E", "WtNHE", "BlNHE", "AIANNHE", "NHPINHE", "OthNHE", "Asn1RcE",
    "AsnEastE", "AsnSouthE", "AsnSEastE", "AsnOAsnE",
)
CENSUS_COLUMNS = (
    ("GeoID", "GeogName", "Borough", "Pop_1E")
    + AGE_SOURCE + ("Pop_2E",) + RACE_SOURCE
)
CENSUS_STRING_COLUMNS = ("GeoID", "GeogName", "Borough")
CENSUS_NUMERIC_COLUMNS = tuple(c for c in CENSUS_COLUMNS if c not in CENSUS_STRING_COLUMNS)

# Readable names of the 18 age bins, youngest first, and their midpoints in years.
AGE_BINS = (
    "<5", "5-9", "10-14", "15-19", "20-24", "25-29", "30-34", "35-39",
    "40-44", "45-49", "50-54", "55-59", "60-64", "65-69", "70-74", "75-79",
    "80-84", ">85",
)
AGE_MIDPOINTS = (3, 7, 12, 17, 22, 27, 32, 37, 42, 47, 52, 57, 62, 67, 72, 77, 82, 87)

# Weights of the original mean-age figures: the total gets weight 3 and each
# bin from '<5' to '80-84' the next bin's midpoint; '>85' is left out.
SHIFTED_TOTAL_WEIGHT = 3
SHIFTED_BIN_WEIGHTS = AGE_MIDPOINTS[1:] + (None,)

# Readable names of the 11 race groups, in tie-break order.
RACE_GROUPS = (
    "Hispanic", "White", "Black", "NativeAmerican", "PacificIslander",
    "Other", "Asian", "EastAsian", "SouthAsian", "SouthEastAsian", "OtherAsian",
)
UNDEFINED_GROUP = "Undefined"
FLAGGED_GROUP = "White"

# The seven top-level groups (parts of the race total).
TOP_LEVEL_GROUPS = RACE_GROUPS[:7]

# Regression features, in order, and the label.
REGRESSION_FEATURES = (
    "TotalPopulation", "Hispanic", "White", "Black", "NativeAmerican",
    "PacificIslander", "Other", "Asian", "IsMajorityWhite",
)
REGRESSION_LABEL = "complaints_per_capita_scaled"

# Elastic-net settings of the study's regression.
REG_PARAM = 0.01
ELASTIC_NET_PARAM = 0.1
MAX_ITER = 10

# Per-capita rate columns derived from the count columns.
RATE_COLUMNS = tuple(f"{c}_per_capita" for c in ("complaints",) + tuple(c for c, _ in COUNTED_TYPES))

# Landed workbooks: the sheet that holds the census rows.
CENSUS_SHEET = "DemData"

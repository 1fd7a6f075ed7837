"""Constants for area codes, hierarchy levels and census years."""

NATION_CODE = "00000"
NATION_NAME = "全国"
PREFECTURE_SUFFIX = "000"

# Hierarchy levels that are consistent across all tables.
NATION_LEVEL = 1
PREFECTURE_LEVEL = 2
FORMER_AREA_LEVEL = 7

# Default municipality levels for tables that do not specify them.
MUNICIPAL_LEVELS = (4, 6)
EARLY_MUNICIPAL_LEVELS = (3,)
EARLY_EDITIONS = (1980, 2005)

# The capital's ward group. Its wards are treated as municipalities regardless of their level.
WARD_GROUP_CODE = "13100"

# Marker meaning "former" in the names of areas that are still listed after a merger.
FORMER_AREA_MARKER = "旧"

# Densely inhabited districts and the rest of the country, listed alongside the prefectures.
PSEUDO_AREAS = ("00100", "00200")

# Boundary base years for the previous and current releases, and the preliminary census year.
PREVIOUS_BASE_YEAR = 2010
BASE_YEAR = 2020
PRELIMINARY_YEAR = 2025

# First census year with municipal data, and the census interval in years.
FIRST_MUNICIPAL_YEAR = 1980
CENSUS_INTERVAL = 5

# Municipality allowlist for public releases, and the columns to check against it.
PUBLIC_MUNICIPALITIES = ("12231",)
AREA_CODE_COLUMNS = ("area_code", "pref_code")

"""Named constants for the category codes used by indicators and rules."""

# Total code for the sex and nationality dimensions; also used for dimensions a family lacks.
ALL = "0"
MALE = "1"
FEMALE = "2"
SEXES = {"total": ALL, "male": MALE, "female": FEMALE}
NATIONALS = "1"

# Total and unknown class codes for families with three-digit codes.
TOTAL = "100"
UNKNOWN = "999"

# Three age classes: under 15, 15 to 64, and 65 and over.
CHILDREN, WORKING_AGE, ELDERLY = KNOWN_AGES = ("1", "2", "3")
UNKNOWN_AGE = "9"

# Map each municipal five-year age band to one of the three age classes. Band codes step by 10.
_BAND_RANGES = {CHILDREN: (110, 130), WORKING_AGE: (140, 230), ELDERLY: (240, 310)}
AGE_CLASS_OF_BAND = {
    str(band): age_class
    for age_class, (first, last) in _BAND_RANGES.items()
    for band in range(first, last + 1, 10)
}

# Resident (nighttime) and daytime population.
RESIDENT = "0"
DAYTIME = "1"

# Labour status.
LABOR_FORCE = "110"
UNEMPLOYED = "130"
INACTIVE = "140"

# Household type, and the three top-level branches of the family-type hierarchy.
PRIVATE_HOUSEHOLDS = "110"
RELATIVES_ONLY = "110"
WITH_NON_RELATIVES = "280"
ONE_PERSON = "290"

# Map family-type codes to reporting groups. These codes cover every household exactly once.
FAMILY_GROUPS = {
    "130": "couple",
    "140": "couple_children",
    "150": "lone_parent",
    "160": "lone_parent",
    "170": "extended",
    WITH_NON_RELATIVES: "non_relatives",
    ONE_PERSON: "single",
    UNKNOWN: "unknown",
}

# Industries tracked over time.
FEATURED_INDUSTRIES = {
    "manufacturing": "170",
    "health_care": "290",
    "construction": "160",
    "communications": "200",
}

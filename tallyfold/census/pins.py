"""Known deviations in the published data, reviewed and pinned to exact expected values."""

from tallyfold.operators.sanity import AllowedNegative

# National total minus the sum of leaf areas, by year.
NATIONAL_DIFFERENCES = {1980: 37}

# Sum of absolute differences between municipal counts and their reference values, by year.
AGE_BAND_DEVIATIONS = {
    1980: 8666,
    1985: 8600,
    1990: 8648,
    1995: 8508,
    2000: 8160,
    2005: 28574,
}
RESIDENT_DEVIATIONS = {1990: 326357, 1995: 130973, 2000: 228561, 2005: 482341}
HOUSEHOLD_DEVIATIONS = {1985: 2324, 1990: 2368, 1995: 2420, 2000: 2488}

# Known negative values in the derived counts for unknown labour status.
_UNKNOWN_STATUS = {"family": "labor_force", "area_code": "47000", "class_code": "999"}
_PARTS_EXCEED_TOTAL = "the printed parts add up to more than the printed total"
KNOWN_NEGATIVE_VALUES = (
    AllowedNegative(
        {**_UNKNOWN_STATUS, "sex_code": "1", "year": 1955},
        "persons",
        -100,
        _PARTS_EXCEED_TOTAL,
    ),
    AllowedNegative(
        {**_UNKNOWN_STATUS, "sex_code": "2", "year": 1985},
        "persons",
        -9289,
        _PARTS_EXCEED_TOTAL,
    ),
)

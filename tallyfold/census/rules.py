"""Reconciliation rules that must hold within and across fact families.

In addition to the standard dimension columns, rules can use these keys: ``town_code`` (a
municipality's base code), ``pref_code`` (that code's prefecture), ``age_band`` and ``age3_code``.
"""

from __future__ import annotations

from tallyfold.census import classes, pins
from tallyfold.census.geography import PRELIMINARY_YEAR
from tallyfold.errors import require_choice
from tallyfold.operators.reconcile import Rule, FactSlice

# Reason codes for discrepancies. Known or pinned years without an explicit cause use the default.
DEFAULT_CAUSE = "separate_tabulations"
CAUSES = {
    DEFAULT_CAUSE: "the two sides were tabulated apart, and were published with a small gap",
    "not_covered": "the tables under test do not cover that census, so they must be empty",
    "unassigned_residents": "a few residents count for the nation but for no municipality",
    "unknown_age": "the municipal age table leaves out the people whose age is not known",
    "population_base": "the day and night table starts from fewer people than the full count",
    "cross_prefecture_merger": "the sides count a town that changed prefecture in different ones",
    "class_boundaries": "the two tables draw the lines between some occupations differently",
}


def _municipal_slice(family: str, **codes: str | tuple[str, ...]) -> FactSlice:
    filters = {
        name: [code] if isinstance(code, str) else code for name, code in codes.items()
    }
    return FactSlice(family, "municipal", filters)


def _municipal_rollup_rule(
    name: str, family: str, mode: str = "conservation", **options
) -> Rule:
    """Build a rule that municipal sums by prefecture and class match the prefecture long series."""
    keys = ("pref_code", "class_code")
    return Rule(
        name,
        keys,
        FactSlice(family, "prefecture"),
        _municipal_slice(family),
        mode=mode,
        **options,
    )


def _prefecture_rollup_rule(family: str, **options) -> Rule:
    """Build a rule that prefecture counts sum to the national total for each sex and class."""
    slices = FactSlice(family, "nation"), FactSlice(family, "prefecture")
    return Rule(
        f"G_{family}",
        ("sex_code", "class_code"),
        *slices,
        mode="conservation",
        **options,
    )


_MUNICIPALITY_SEX_KEYS = ("town_code", "sex_code")
_POPULATION = _municipal_slice("population")
_ALL_NATIONALS = {"nationality_code": classes.NATIONALS, "class_code": classes.TOTAL}
_AGE_EXCLUDED_YEARS = {2005: "unknown_age"}

# Totals in the age tables must match the population table.
AGE_TOTAL_RULES = (
    Rule(
        "C1",
        _MUNICIPALITY_SEX_KEYS,
        _POPULATION,
        _municipal_slice(
            "age5year", nationality_code=classes.ALL, class_code=classes.TOTAL
        ),
        out_of_scope=[PRELIMINARY_YEAR],
        known_years=[2005],
        causes=_AGE_EXCLUDED_YEARS,
    ),
    Rule(
        "C3",
        _MUNICIPALITY_SEX_KEYS,
        _POPULATION,
        _municipal_slice("age3class", class_code=classes.ALL),
        out_of_scope=[PRELIMINARY_YEAR],
    ),
)

# Five-year age bands must roll up to the three age classes.
AGE_CLASS_RULES = (
    Rule(
        "C2",
        (*_MUNICIPALITY_SEX_KEYS, "age3_code"),
        _municipal_slice("age3class", class_code=classes.KNOWN_AGES),
        _municipal_slice("age5year", nationality_code=classes.ALL),
        out_of_scope=[PRELIMINARY_YEAR],
        known_years=[2005],
        causes=_AGE_EXCLUDED_YEARS,
    ),
)

# Municipal five-year age bands must roll up to the prefecture long series.
AGE_BAND_RULES = (
    Rule(
        "C4",
        ("pref_code", "sex_code", "age_band"),
        FactSlice("age5year", "prefecture", {"nationality_code": [classes.ALL]}),
        _municipal_slice("age5year", nationality_code=classes.ALL),
        mode="conservation",
        first_year=1980,
        pins=pins.AGE_BAND_DEVIATIONS,
        causes=_AGE_EXCLUDED_YEARS,
    ),
)

# At the national level, the resident count in the day/night table must match the population.
RESIDENT_RULES = (
    Rule(
        "C5",
        (),
        _municipal_slice("population", sex_code=classes.ALL),
        _municipal_slice("daynight", class_code=classes.RESIDENT),
        out_of_scope=[1980, 1985, PRELIMINARY_YEAR],
        pins=pins.RESIDENT_DEVIATIONS,
        causes=dict.fromkeys(pins.RESIDENT_DEVIATIONS, "population_base"),
    ),
)

# The count of nationals must not exceed the total population.
NATIONALS_BOUND_RULES = (
    Rule(
        "J1",
        _MUNICIPALITY_SEX_KEYS,
        _POPULATION,
        _municipal_slice("age5year", **_ALL_NATIONALS),
        mode="bound",
        out_of_scope=[1980, 1985, PRELIMINARY_YEAR],
    ),
)

# For nationals, the breakdowns by age band and by sex must each sum to the total.
NATIONALS_SUM_RULES = (
    Rule(
        "J2",
        _MUNICIPALITY_SEX_KEYS,
        _municipal_slice("age5year", **_ALL_NATIONALS),
        FactSlice(
            "age5year",
            "municipal",
            only={"nationality_code": [classes.NATIONALS]},
            without={"class_code": [classes.TOTAL]},
        ),
        known_years=[2005],
        causes=_AGE_EXCLUDED_YEARS,
    ),
    Rule(
        "J3",
        ("town_code",),
        _municipal_slice("age5year", **_ALL_NATIONALS, sex_code=classes.ALL),
        _municipal_slice(
            "age5year", **_ALL_NATIONALS, sex_code=(classes.MALE, classes.FEMALE)
        ),
    ),
)

HOUSEHOLD_RULES = (
    _municipal_rollup_rule(
        "H1",
        "households",
        first_year=1981,
        pins=pins.HOUSEHOLD_DEVIATIONS,
        causes=dict.fromkeys(pins.HOUSEHOLD_DEVIATIONS, "cross_prefecture_merger"),
    ),
    _municipal_rollup_rule(
        "H2", "households", "equality", measure="members", first_year=2011
    ),
    _municipal_rollup_rule("F1", "family_type", out_of_scope=[1995, 2000]),
    _municipal_rollup_rule(
        "F2", "family_type", measure="members", out_of_scope=[1995, 2000, 2015, 2020]
    ),
)

WORKER_RULES = (
    _municipal_rollup_rule("I1", "industry"),
    _municipal_rollup_rule("O1", "occupation_major12"),
    _municipal_rollup_rule("L1", "labor_force", first_year=2005),
)

PREFECTURE_ROLLUP_RULES = (
    _prefecture_rollup_rule(
        "age5year", known_years=[*range(1920, 1940), *range(1941, 1956)]
    ),
    _prefecture_rollup_rule("households", known_years=[1960]),
    _prefecture_rollup_rule("family_type"),
    _prefecture_rollup_rule("labor_force", known_years=[1950, 1960, 1965, 1985]),
    _prefecture_rollup_rule("industry", out_of_scope=[1995, 2000]),
    _prefecture_rollup_rule("occupation_major12", out_of_scope=[1995, 2000]),
    _prefecture_rollup_rule(
        "occupation_major10",
        out_of_scope=range(1950, 1976),
        known_years=range(1980, 1996),
        causes=dict.fromkeys(range(1980, 1996), "class_boundaries"),
    ),
)

ALL_RULES = (
    *AGE_TOTAL_RULES,
    *AGE_CLASS_RULES,
    *AGE_BAND_RULES,
    *RESIDENT_RULES,
    *NATIONALS_BOUND_RULES,
    *NATIONALS_SUM_RULES,
    *HOUSEHOLD_RULES,
    *WORKER_RULES,
    *PREFECTURE_ROLLUP_RULES,
)

# Preliminary municipal sums must equal the prefecture total (P1), or at least not exceed it (P2).
_PRELIMINARY_RULE_ARGS = (
    ("pref_code", "sex_code"),
    FactSlice("prefectures", None),
    FactSlice("towns", None),
)
PRELIMINARY_RULES = (
    Rule("P1", *_PRELIMINARY_RULE_ARGS, by_year=False),
    Rule("P2", *_PRELIMINARY_RULE_ARGS, mode="bound", by_year=False),
)


def get_rules(family: str | None) -> tuple[Rule, ...]:
    """Return all rules, or those that validate ``family``. Raise if the family has no rules."""
    if family is None:
        return ALL_RULES
    require_choice(
        family, sorted({rule.other.family for rule in ALL_RULES}), "dataset with rules"
    )
    return tuple(rule for rule in ALL_RULES if rule.other.family == family)

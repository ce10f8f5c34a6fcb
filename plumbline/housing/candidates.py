"""Candidate terms and models for the house-price study."""

from __future__ import annotations

from plumbline.functions.terms import (
    Term,
    indicator_flag,
    interaction,
    level_interaction,
    linear_term,
    square,
)
from plumbline.regression.spec import CategoricalInteraction, ModelSpec

#: The most informative numeric features: quality, size, age and amenities.
CORE_FEATURES = (
    "overall_qual",
    "gr_liv_area",
    "total_bsmt_sf",
    "garage_cars",
    "year_built",
    "lot_area",
    "full_bath",
    "tot_rms_abv_grd",
)

#: All numeric model inputs; ``overall_cond`` is used only in an interaction.
NUMERIC_FEATURES = (*CORE_FEATURES, "overall_cond")

#: Location and finish quality features, encoded as dummy variables.
CATEGORICAL_FEATURES = ("neighborhood", "ms_zoning", "kitchen_qual", "exter_qual")

#: Fields shown by jobs that write full sale records: the model inputs and lot frontage.
MAIN_FIELDS = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "lot_frontage")

#: The neighborhood where living area is expected to carry a price premium.
PREMIUM_NEIGHBORHOOD = "Highquill"

#: Not used directly in any model, because it duplicates one of the neighborhood dummies.
PREMIUM_FLAG = indicator_flag("premium_flag", "neighborhood", PREMIUM_NEIGHBORHOOD)

SQUARES = (square("gr_liv_area"), square("year_built"), square("lot_area"))

INTERACTIONS = (
    interaction("qual_x_area", "overall_qual", "gr_liv_area"),
    level_interaction(
        "premium_x_area", "neighborhood", PREMIUM_NEIGHBORHOOD, "gr_liv_area"
    ),
    interaction("year_x_cond", "year_built", "overall_cond"),
)

#: Derived terms that a model spec can reference by name, in addition to raw fields.
DERIVED_TERMS = {term.name: term for term in (*SQUARES, *INTERACTIONS)}

#: The name of the model that includes all of these terms.
FULL_MODEL = "M5"

#: Default models, from simple to complex, used when no ``model_specs`` table overrides them.
DEFAULT_MODEL_SPECS = (
    ModelSpec("M1", ["overall_qual"], rung=1),
    ModelSpec("M2", CORE_FEATURES, rung=2),
    ModelSpec("M3", CORE_FEATURES, CATEGORICAL_FEATURES, rung=3),
    ModelSpec("M4", CORE_FEATURES + SQUARES, CATEGORICAL_FEATURES, rung=4),
    ModelSpec(
        FULL_MODEL, CORE_FEATURES + SQUARES + INTERACTIONS, CATEGORICAL_FEATURES, rung=5
    ),
    ModelSpec("M5_alt", CORE_FEATURES + INTERACTIONS, CATEGORICAL_FEATURES, rung=6),
)

#: Plausible interactions not included in the candidate models.
CANDIDATE_INTERACTIONS = (
    ModelSpec(
        "cars_x_qual", [interaction("cars_x_qual", "garage_cars", "overall_qual")]
    ),
    ModelSpec("bath_x_area", [interaction("bath_x_area", "full_bath", "gr_liv_area")]),
    ModelSpec(
        "zoning_x_lot",
        ["lot_area"],
        ["ms_zoning"],
        [CategoricalInteraction("ms_zoning", "lot_area")],
    ),
)

#: A mid-market house used for the study's example prediction.
SAMPLE_HOUSE = {
    "overall_qual": 6,
    "gr_liv_area": 1400,
    "total_bsmt_sf": 800,
    "garage_cars": 2,
    "year_built": 1985,
    "lot_area": 9000,
    "full_bath": 2,
    "tot_rms_abv_grd": 7,
    "overall_cond": 5,
    "neighborhood": "Marrowfen",
    "ms_zoning": "R-1",
    "kitchen_qual": "Std",
    "exter_qual": "Std",
}


def term_named(name: str) -> Term:
    """Look up a derived term by name, falling back to a linear term for that field."""
    return DERIVED_TERMS.get(name) or linear_term(name)

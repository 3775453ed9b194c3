"""Mappings from diagnosis codes to cohorts and study arms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clinical codes: no cognitive impairment, mild cognitive impairment and Alzheimer's disease.
COHORT_CODES = {"nci": ("1",), "mci": ("2", "3"), "ad": ("4", "5")}
KNOWN_CODES = ("1", "2", "3", "4", "5", "6", "NA")
# Known codes that belong to neither arm.
EXCLUDED_CODES = ("2", "3", "6", "NA")

CONTROL_CODES = COHORT_CODES["nci"]
CASE_CODES = COHORT_CODES["ad"]
ARM_CODES = CONTROL_CODES + CASE_CODES
STAGE_CODES = CONTROL_CODES + COHORT_CODES["mci"] + CASE_CODES

OTHER = "other"
COHORTS = (*COHORT_CODES, OTHER)
CASE, CONTROL = "case", "control"
ARMS = (CASE, CONTROL)


def diagnosis_to_cohort(
    diagnosis: Column,
    mapping: Mapping[str, Sequence[str]] = COHORT_CODES,
    default: str = OTHER,
) -> Column:
    """Map a code to the first cohort with an exact match, or ``default`` if unmatched or null."""
    matches = (
        F.when(diagnosis.isin(*codes), cohort) for cohort, codes in mapping.items()
    )
    return F.coalesce(*matches, F.lit(default))


def diagnosis_to_arm(
    diagnosis: Column,
    control: Sequence[str] = CONTROL_CODES,
    case: Sequence[str] | None = CASE_CODES,
) -> Column:
    """Map a code to ``control``, ``case`` or null. If ``case=None``, all non-controls are cases."""
    is_case = F.lit(True) if case is None else diagnosis.isin(*case)
    return F.when(diagnosis.isin(*control), CONTROL).when(is_case, CASE)

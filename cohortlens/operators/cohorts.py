"""Filter and label samples by exact string match on their ``diagnosis`` code."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.codes import (
    CASE_CODES,
    COHORT_CODES,
    CONTROL_CODES,
    EXCLUDED_CODES,
    OTHER,
    diagnosis_to_arm,
    diagnosis_to_cohort,
)


def select_cohort(samples: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Keep samples whose diagnosis is in the ``codes`` allow-list."""
    return samples.where(F.col("diagnosis").isin(*codes))


def exclude_codes(
    samples: DataFrame, codes: Sequence[str] = EXCLUDED_CODES
) -> DataFrame:
    """Drop samples whose diagnosis is in the ``codes`` deny-list. Keep unknown and null codes."""
    diagnosis = F.col("diagnosis")
    return samples.where(diagnosis.isNull() | ~diagnosis.isin(*codes))


def label_cohorts(
    samples: DataFrame,
    mapping: Mapping[str, Sequence[str]] = COHORT_CODES,
    default: str = OTHER,
) -> DataFrame:
    """Add a ``cohort`` column that assigns each sample to exactly one cohort."""
    return samples.withColumn(
        "cohort", diagnosis_to_cohort(F.col("diagnosis"), mapping, default)
    )


def label_arms(
    samples: DataFrame,
    control: Sequence[str] = CONTROL_CODES,
    case: Sequence[str] | None = CASE_CODES,
) -> DataFrame:
    """Add ``arm``: ``control``, ``case`` or null. With ``case=None`` all non-controls are cases."""
    return samples.withColumn(
        "arm", diagnosis_to_arm(F.col("diagnosis"), control, case)
    )


def select_arms(
    samples: DataFrame,
    control: Sequence[str] = CONTROL_CODES,
    case: Sequence[str] = CASE_CODES,
) -> DataFrame:
    """Select cases and controls and add ``arm``, filtering on the code for predicate pushdown."""
    return label_arms(select_cohort(samples, (*control, *case)), control, case)


def select_arms_by_rule(samples: DataFrame, rule: str = "allow") -> DataFrame:
    """Select cases and controls and add ``arm``, using ``rule`` as the case definition.

    ``allow`` treats only the known disease codes as cases. ``deny`` treats every non-excluded,
    non-control code as a case, including unknown and empty codes.
    """
    if rule == "allow":
        return select_arms(samples)
    if rule == "deny":
        return label_arms(exclude_codes(samples), case=None)
    raise ValueError(f"rule must be 'allow' or 'deny', not {rule!r}.")

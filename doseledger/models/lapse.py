"""Predict which previously vaccinated patients will receive no dose in the next year."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.functions.dates import calendar_months_between
from doseledger.models.logistic import fit_probability
from doseledger.session import truncate_lineage

_LOOKBACK_YEARS = 4

# Feature thresholds for age and time since the last dose, in months. Age bins are narrow where the childhood
# and school schedules change, and wide for adults.
_AGE_THRESHOLDS_MONTHS = (12, 18, 24, 36, 48, 60, 132, 156, 180, 216, 600, 780)
_IDLE_THRESHOLDS_MONTHS = (3, 6, 12)

_FEATURES = (
    *[f"bit_get(active_years, {year})" for year in range(1, _LOOKBACK_YEARS + 1)],
    *[f"idle_months > {months}" for months in _IDLE_THRESHOLDS_MONTHS],
    *[f"coalesce(age_months > {months}, false)" for months in _AGE_THRESHOLDS_MONTHS],
    "age_months IS NULL",
)


def lapse_risk(
    current_patients: DataFrame, doses: DataFrame, cut_off: date
) -> DataFrame:
    """Score each patient vaccinated before ``cut_off`` with the probability of no dose in the following year.

    The model is trained on a snapshot from one year earlier, whose labels are fully observed by the cut-off.
    Features are age, time since the last dose, and an activity flag for each lookback year.
    """
    scoring_date = F.lit(cut_off)
    training_date = F.add_months(F.lit(cut_off), -12)
    histories = doses.groupBy("patient_id").agg(
        _summarise_history(scoring_date).alias("now"),
        _summarise_history(training_date).alias("earlier"),
    )
    patients = truncate_lineage(
        current_patients.select("patient_id", "date_of_birth").join(
            histories, "patient_id"
        )
    )
    probability = fit_probability(
        _build_examples(patients, "earlier", training_date), _FEATURES, "lapsed"
    )
    scoring_examples = _build_examples(patients, "now", scoring_date)
    return scoring_examples.select(
        "patient_id", "last_dose_date", "lapsed", probability.alias("lapse_probability")
    )


def _summarise_history(as_of: Column) -> Column:
    """Aggregate a patient's dose history relative to ``as_of``.

    In the ``active_years`` bitmask, bit 0 is the following year and bit n is the nth preceding year.
    """
    dose_date = F.col("administration_date")
    year_cases = [
        F.when(dose_date >= F.add_months(as_of, -12 * year), 1 << year)
        for year in range(_LOOKBACK_YEARS + 1)
    ]
    year_bit = F.coalesce(
        F.when(dose_date >= F.add_months(as_of, 12), 0), *year_cases, F.lit(0)
    )
    return F.struct(
        F.max(F.when(dose_date < as_of, dose_date)).alias("last_dose_date"),
        F.bit_or(year_bit).alias("active_years"),
    )


def _build_examples(
    patients: DataFrame, history_column: str, as_of: Column
) -> DataFrame:
    vaccinated = patients.select(
        "patient_id", "date_of_birth", f"{history_column}.*"
    ).dropna(subset="last_dose_date")
    return vaccinated.withColumns(
        {
            "lapsed": F.expr("bit_get(active_years, 0) = 0"),
            "age_months": calendar_months_between("date_of_birth", as_of),
            "idle_months": calendar_months_between("last_dose_date", as_of),
        }
    )

"""Test record linkage blocking and u-probability estimation. All patients and Medicare numbers are synthetic."""

import random

import numpy as np
import pytest

from doseledger.models import linkage
from tests.compare import collect_rows
from tests.records import patient, make_register


def test_blocking_pairs_relocated_patients_despite_missing_or_mismatched_fields(spark):
    cases = [
        ({}, {"first_name": None}),
        ({}, {"last_name": " "}),
        ({}, {"date_of_birth": "unknown"}),
        ({}, {"date_of_birth": "1971-01-01"}),
        ({}, {"date_of_birth": None, "first_name": "Adah"}),
        ({"last_name": None}, {"date_of_birth": None}),
    ]
    patients = []
    for i, (shared_overrides, duplicate_overrides) in enumerate(cases):
        fields = {
            "medicare_number": f"card{i}",
            "date_of_birth": f"198{i}-01-01",
            **shared_overrides,
        }
        patients.append(
            patient(f"A{i}", postcode="2000", address_line1=f"{i} Old Road", **fields)
        )
        patients.append(
            patient(
                f"B{i}",
                postcode="6000",
                address_line1=f"{i} New Road",
                **fields | duplicate_overrides,
            )
        )
    pairs_df = linkage.fit_linkage(
        make_register(spark, patients).patients()
    ).scored_pairs()
    expected = [(f"A{i}", f"B{i}") for i in range(len(cases))]
    assert (
        sorted(collect_rows(pairs_df.select("patient_id_a", "patient_id_b")))
        == expected
    )


def test_u_probabilities_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(6)

    def random_name() -> str:
        return "".join(rng.choices("abé", k=rng.randrange(9)))

    def random_patient() -> dict:
        field_choices = {
            "date_of_birth": ["1980-01-01", "1990-05-06", "2001-02-03", "unknown"],
            "medicare_number": ["0000", "0000", random_name(), None],
            "postcode": ["2000", "2001", "6000", None],
            "address_line1": ["1 Old Road", "2 New Road", random_name(), None],
        }
        fields = {
            field: rng.choice(choices) for field, choices in field_choices.items()
        }
        return patient(
            f"P{rng.randrange(120)}",
            first_name=random_name(),
            last_name=random_name(),
            **fields,
        )

    patients_df = make_register(
        spark, [random_patient() for _ in range(250)]
    ).patients()
    records_df = linkage._records(patients_df)
    all_pairs_df = (
        records_df.selectExpr("struct(*) AS a")
        .crossJoin(records_df.selectExpr("struct(*) AS b"))
        .filter("a < b")
    )
    comparison_vectors = linkage._compare_pairs(all_pairs_df).toArrow()
    u_probs = {
        row[:2]: row.u_probability
        for row in linkage.fit_linkage(patients_df).weights().collect()
    }
    for comparison, levels in linkage.COMPARISON_LEVELS.items():
        counts = (
            np.bincount(comparison_vectors[comparison].drop_null().to_numpy()) + 0.5
        )
        assert [u_probs[comparison, level] for level in levels] == pytest.approx(
            counts / counts.sum(), rel=1e-9
        )

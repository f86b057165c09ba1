"""Factories for raw test records and files. All people, card numbers and malformed lines are synthetic."""

import csv
import gzip
import io
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doseledger import Register
from doseledger.schemas import (
    FEEDS,
    PATIENT_FEED,
    PROVIDER_FEED,
    VACCINATION_FEED,
    Feed,
)

Rows = Sequence[dict]

ANTIGENS = ("MMR", "Polio", "HepB", "Hib", "DTPa", "Influenza")
_LINES_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line": pa.string(),
        "landed_at": pa.timestamp("us"),
    }
)


def load_time(load: int) -> datetime:
    """Return the timestamp for a load. Loads are 90 days apart, and load 0 falls in Sydney's daylight saving gap."""
    return datetime(2024, 10, 6, 2, 30) + timedelta(days=90 * load)


def patient(patient_id: str | None = "P1", load: int = 0, **overrides) -> dict:
    defaults = {
        "first_name": "Ada",
        "last_name": "Moss",
        "date_of_birth": "2019-03-15",
        "state": "NSW",
    }
    return {
        "patient_id": patient_id,
        **defaults,
        "_loaded_at": load_time(load),
        **overrides,
    }


def provider(provider_id: str | None = "D1", load: int = 0, **overrides) -> dict:
    defaults = {"provider_type": "GP", "practice_name": "Creek Clinic", "state": "NSW"}
    return {
        "provider_id": provider_id,
        **defaults,
        "_loaded_at": load_time(load),
        **overrides,
    }


def dose(
    vaccination_id: str | None = "V1",
    load: int = 0,
    given: str | None = "2024-01-05",
    **overrides,
) -> dict:
    defaults = {
        "patient_id": "P1",
        "provider_id": "D1",
        "antigen": "MMR",
        "dose_number": "1",
        "nip_funded": "Y",
    }
    row = {
        "vaccination_id": vaccination_id,
        "administration_date": given,
        "_loaded_at": load_time(load),
    }
    return {**row, **defaults, **overrides}


def make_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def _raw_table(feed: Feed, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(feed.schema))


def make_register(
    spark: SparkSession, patients: Rows = (), providers: Rows = (), doses: Rows = ()
) -> Register:
    feed_rows = zip(FEEDS, (patients, providers, doses))
    return Register(
        *[
            spark.createDataFrame(_raw_table(feed, rows), feed.schema)
            for feed, rows in feed_rows
        ]
    )


def write_tables(
    data_dir: Path,
    patients: Rows = (),
    providers: Rows = (),
    doses: Rows = (),
    lines: Rows = (),
) -> str:
    for feed, rows in zip(FEEDS, (patients, providers, doses)):
        pq.write_table(_raw_table(feed, rows), data_dir / f"{feed.raw_name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(lines), _LINES_SCHEMA),
        data_dir / "landing_lines.parquet",
    )
    return str(data_dir)


def csv_text(feed: Feed, rows: Rows) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, feed.fields, extrasaction="ignore", lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_landing_file(landing_dir: Path, name: str, text: str) -> Path:
    (landing_dir / name).write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )
    return landing_dir / name


def write_landing_feeds(
    landing_dir: Path,
    label: str,
    patients: Rows = (),
    providers: Rows = (),
    doses: Rows = (),
) -> None:
    for feed, rows in zip(FEEDS, (patients, providers, doses)):
        if rows:
            write_landing_file(
                landing_dir, f"{feed.name}_{label}.csv", csv_text(feed, rows)
            )


def generate_edge_case_rows(seed: int = 1, doses: int = 900) -> tuple[Rows, Rows, Rows]:
    """Generate low-cardinality patient, provider and dose records with many ties, duplicates and near matches.

    The keys are skewed: one patient and one provider each account for about a third of the doses.
    """
    rng = random.Random(seed)

    def sample_value(*values):
        return (
            rng.choice([None, "", " "]) if rng.random() < 0.08 else rng.choice(values)
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    patient_ids = [f"P{number}" for number in range(60)] + [" P1", "p2", "Ｐ3", "😀"]
    provider_ids = [f"D{number}" for number in range(10)] + ["d1"]
    states = ("NSW", "nsw ", "QLD", "WA", "NT", "Vic")
    birth_dates = (
        "2019-03-15",
        "2020-2-29",
        " 2022-01-31 ",
        "2023-06-01",
        "1950-07-01",
        "2030-01-01",
        "1/2/2020",
    )
    start_dates = (
        date(2020, 12, 30),
        date(2021, 3, 14),
        date(2024, 2, 27),
        date(2024, 12, 30),
        date(2025, 6, 1),
    )
    administration_dates = [
        start + timedelta(days=offset)
        for start in start_dates
        for offset in (0, 1, 4, 8)
    ]

    def generate_patient() -> dict:
        return patient(
            sample_value(*patient_ids[:50], *patient_ids[60:]),
            rng.randrange(-2, 4),
            medicare_number=sample_value(
                *[f"{card:04}" for card in range(12)], " 0001 "
            ),
            first_name=sample_value(
                " aLEX ", "alex", "Alec", "mary-jane", "Zoë", "éLODIE\tmay"
            ),
            last_name=sample_value(
                "o'brien", "O'BRIEN ", "obrien", 'de "la" cruz, jr', "李"
            ),
            date_of_birth=sample_value(*birth_dates),
            gender=sample_value("f", "Male "),
            indigenous_status=sample_value(
                "Aboriginal", " Aboriginal", "Both", "Torres Strait Islander", "Neither"
            ),
            state=sample_value(*states),
            postcode=sample_value("0800", "800", " 2000"),
            address_line1=sample_value(
                "1 Creek Rd", "Unit 2\n3 Hill St", 'back\\slash "A"', "x" * 5000
            ),
            suburb=sample_value("st. kilda", "WAGGA_WAGGA"),
            phone=sample_value(None, "0400 000 000"),
            email=sample_value(None, " Ada@Example.ORG"),
            _source_file=sample_value("a.csv", "b.csv"),
        )

    def generate_provider() -> dict:
        return provider(
            sample_value(*provider_ids[:9]),
            rng.randrange(-2, 4),
            provider_number=sample_value("ab12 "),
            provider_type=sample_value("GP", " pharmacy", "mobile/outreach"),
            practice_name=sample_value("creek clinic", "HILL & DALE"),
            provider_first_name=sample_value("sam"),
            provider_last_name=sample_value(" van der BERG"),
            state=sample_value(*states[:3]),
        )

    def generate_dose() -> dict:
        day = rng.choice(administration_dates)
        return dose(
            sample_value(*[f"V{number}" for number in range(30)]),
            rng.randrange(-2, 4),
            sample_value(
                *[str(day)] * 12,
                f" {day.year}-{day.month}-{day.day}",
                "2024-02-30",
                f"{day} 09:00",
            ),
            patient_id=sample_value(*patient_ids, *["P1"] * 32),
            provider_id=sample_value(*provider_ids, *["D1"] * 5),
            vaccine_brand=sample_value("brand-x 2", "BRAND-X 2 ", "Other"),
            antigen=sample_value(*ANTIGENS, " MMR", "mmr", "month", "a.b`c"),
            dose_number=sample_value(
                "1", "1", "2", "3", "01", " 2 ", "2.5", "0", "-1.5", "booster"
            ),
            batch_number=sample_value("l1", "L1 ", "L2"),
            reporting_date=sample_value(
                *[str(day + timedelta(days=lag)) for lag in (-3, 0, 1, 10, 11, 15, 40)],
                "soon",
            ),
            administration_site=sample_value("left arm"),
            route=sample_value("ORAL"),
            nip_funded=sample_value("Y", " y", "N", "Yes"),
            school_program=sample_value("y", "N"),
            vial_serial_number=sample_value(None, f"S{rng.randrange(400)}"),
            _source_file=sample_value("a.csv", "b.csv"),
        )

    reports = [generate_dose() for _ in range(doses)]
    corrections = [
        {
            **generate_dose(),
            **{
                field: report[field]
                for field in ("patient_id", "antigen", "dose_number", *extra_fields)
            },
        }
        for report in rng.choices(reports, k=doses // 6)
        for extra_fields in (
            ["administration_date"],
            [*VACCINATION_FEED.fields[:9], "_loaded_at"],
        )
    ]
    return (
        with_duplicates([patient(), *[generate_patient() for _ in range(doses // 8)]]),
        with_duplicates(
            [provider(), *[generate_provider() for _ in range(doses // 60)]]
        ),
        with_duplicates(reports + corrections),
    )


def edge_case_lines() -> list[dict]:
    """Return landing lines with malformed records, carriage returns and filesystem-unsafe file names."""
    patients, providers, doses = generate_edge_case_rows(seed=2, doses=240)
    resent_doses = generate_edge_case_rows()[2][:40]
    malformed_lines = (
        'V7,"open\n\nV8,"closed"x,D1\nV9\n \n'
        + "V6,P3,D1"
        + ",more" * 20
        + '\n"",""\n,\n'
    )
    files = {
        "patients_1.csv": csv_text(PATIENT_FEED, patients[:20]),
        "_patients 2+ü%20.csv.gz": csv_text(PATIENT_FEED, patients[20:]).replace(
            "\n", "\r\n"
        ),
        "in/providers_[1].csv": csv_text(PROVIDER_FEED, providers),
        "patients_and_providers.bz2": 'a "broken" header\nD9,1,2\n',
        "vaccinations_1.csv.gz": csv_text(VACCINATION_FEED, doses[:150])
        + malformed_lines,
        "vaccinations_2.csv": "\n"
        + csv_text(VACCINATION_FEED, [*doses[150:], *resent_doses]),
        "vaccinations_3.csv": csv_text(VACCINATION_FEED, []),
        "VACCINATIONS.csv": csv_text(VACCINATION_FEED, doses[:5]),
        "note.txt": 'Dear all,\n"see the files\n',
    }
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line": line,
            "landed_at": load_time(file_index % 5 + line_no % 2),
        }
        for file_index, (name, text) in enumerate(files.items())
        for line_no, line in enumerate(text.split("\n")[:-1], start=1)
    ]

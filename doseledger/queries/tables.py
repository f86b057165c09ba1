"""Queries that build a single silver or gold table directly from the raw tables and write it to its layer."""

from pyspark.sql import DataFrame, SparkSession

from doseledger import schemas
from doseledger.plans.register import Register
from doseledger.queries.workspace import new_warehouse


def silver_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build patients with normalized text, parsed birth dates, and flags for parse failures and Indigenous status."""
    return new_warehouse(spark).store(
        schemas.PATIENTS, Register.from_folder(spark, data_dir).patients()
    )


def silver_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build providers with normalized names and codes."""
    return new_warehouse(spark).store(
        schemas.PROVIDERS, Register.from_folder(spark, data_dir).providers()
    )


def silver_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cleansed, typed vaccinations, deduplicated to the latest report of each dose."""
    return new_warehouse(spark).store(
        schemas.VACCINATIONS, Register.from_folder(spark, data_dir).doses()
    )


def vaccination_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of dated doses, enriched with patient and provider attributes."""
    return new_warehouse(spark).store(
        schemas.EVENTS, Register.from_folder(spark, data_dir).events()
    )


def coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of patients with three or more antigens, by state and Indigenous status."""
    return new_warehouse(spark).store(
        schemas.COVERAGE, Register.from_folder(spark, data_dir).coverage()
    )


def monthly_vaccination_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate doses, patients, providers and reporting lag by month, state, antigen and funding."""
    return new_warehouse(spark).store(
        schemas.TRENDS, Register.from_folder(spark, data_dir).trends()
    )


def provider_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's activity, reporting timeliness and share of publicly funded doses."""
    return new_warehouse(spark).store(
        schemas.PERFORMANCE, Register.from_folder(spark, data_dir).performance()
    )


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize date parse failures and missing fields in the cleansed patients and doses."""
    return new_warehouse(spark).store(
        schemas.QUALITY, Register.from_folder(spark, data_dir).quality()
    )


def childhood_coverage_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coverage at one, two and five years of age with the target, by state and Indigenous status."""
    return new_warehouse(spark).store(
        schemas.MILESTONES, Register.from_folder(spark, data_dir).milestones()
    )

"""Entity resolution for people enrolled under multiple patient ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.functions.ratios import percentage
from doseledger.functions.text import is_non_empty
from doseledger.operators.components import label_components
from doseledger.operators.edit_distance import similar_texts
from doseledger.operators.joins import skew_join
from doseledger.operators.ranking import keep_first
from doseledger.plans.coverage import antigens_received
from doseledger.schemas import LOADED_AT
from doseledger.session import truncate_lineage
from doseledger.targets import MIN_COVERED_ANTIGENS


def match_candidates(patients: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find id pairs whose names are within edit distance ``max_edits``, blocking on birth date and postcode."""
    complete = (
        F.isnotnull("date_of_birth")
        & is_non_empty("postcode")
        & is_non_empty("first_name")
        & is_non_empty("last_name")
    )
    blocking_key = F.concat_ws(" ", "date_of_birth", "postcode").alias("block")
    names = (
        patients.filter(complete)
        .select(blocking_key, F.lower("full_name").alias("text"), "patient_id")
        .distinct()
    )
    multi_record_blocks = names.groupBy("block").count().filter(F.col("count") > 1)
    names = truncate_lineage(
        skew_join(names, multi_record_blocks, "block", "left_semi")
    )
    pairs = similar_texts(names.select("block", "text").distinct(), max_edits)
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, names.toDF("block", f"text_{side}", side), ["block", f"text_{side}"]
        )
    return (
        pairs.filter(F.col("a") != F.col("b"))
        .groupBy(
            F.least("a", "b").alias("patient_id_a"),
            F.greatest("a", "b").alias("patient_id_b"),
        )
        .agg(F.min("distance").cast("bigint").alias("name_distance"))
    )


def persons(patients: DataFrame) -> DataFrame:
    """Map each ``patient_id`` to a ``person_id``, the smallest id in its connected component.

    Two records are linked if they match on birth date and first name, plus either Medicare number or both last
    name and postcode. Each record links to the smallest id sharing its match key, which avoids pairwise edges.
    """
    medicare_number = F.trim("medicare_number")
    medicare_key = F.when(is_non_empty(medicare_number), F.array(medicare_number))
    household_key = F.when(
        is_non_empty("last_name") & is_non_empty("postcode"),
        F.array("last_name", "postcode"),
    )
    match_key = ["date_of_birth", "first_name", "evidence"]
    keyed_records = (
        patients.filter(F.isnotnull("date_of_birth") & is_non_empty("first_name"))
        .select(
            "patient_id",
            "date_of_birth",
            "first_name",
            F.explode(F.array(medicare_key, household_key)).alias("evidence"),
        )
        .dropna(subset="evidence")
    )
    groups = keyed_records.groupBy(*match_key).agg(
        F.min("patient_id").alias("anchor"), F.count("*").alias("claims")
    )
    edges = skew_join(
        keyed_records, groups.filter(F.col("claims") > 1), match_key
    ).select("patient_id", "anchor")
    return label_components(
        patients.select("patient_id").distinct(), edges, "patient_id", "person_id"
    )


def identity_clusters(patients: DataFrame) -> DataFrame:
    """Return the ``persons`` mapping with the number of patient ids per person."""
    id_mapping = persons(patients)
    cluster_sizes = id_mapping.groupBy("person_id").agg(F.count("*").alias("id_count"))
    return skew_join(id_mapping, cluster_sizes, "person_id").select(
        "patient_id", "person_id", "id_count"
    )


def linked_person_coverage(
    id_mapping: DataFrame,
    current_patients: DataFrame,
    events: DataFrame,
    min_antigens: int = MIN_COVERED_ANTIGENS,
) -> DataFrame:
    """Compute person-level coverage by state, combining doses across each person's patient ids.

    ``id_mapping`` is the output of ``persons``.
    """
    patient_antigens = skew_join(
        events.select("patient_id", "antigen").distinct(), id_mapping, "patient_id"
    )
    person_antigen_counts = antigens_received(patient_antigens, "person_id")
    max_single_id_counts = (
        patient_antigens.groupBy("person_id", "patient_id")
        .agg(F.count("antigen").alias("antigens"))
        .groupBy("person_id")
        .agg(F.max("antigens").alias("most_under_one_id"))
    )
    records = id_mapping.join(current_patients, "patient_id")
    latest_records = keep_first(
        records, ["person_id"], [F.desc(LOADED_AT), "patient_id"]
    ).dropna(subset="state")
    cluster_sizes = id_mapping.groupBy("person_id").agg(F.count("*").alias("ids"))
    is_covered = F.col("antigens_received") >= min_antigens
    return (
        latest_records.join(cluster_sizes, "person_id")
        .join(
            person_antigen_counts.join(max_single_id_counts, "person_id"),
            "person_id",
            "left",
        )
        .groupBy("state")
        .agg(
            F.count("*").alias("persons"),
            F.sum("ids").alias("patient_ids"),
            F.count_if(is_covered).alias("covered"),
            F.count_if(is_covered & (F.col("most_under_one_id") < min_antigens)).alias(
                "covered_by_linking"
            ),
        )
        .withColumn("coverage_pct", percentage("covered", "persons"))
    )

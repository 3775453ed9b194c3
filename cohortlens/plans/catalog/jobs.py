"""Membership, coverage and overlap of the stored catalogue, and joins with the readings feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.cells import null_to_zero
from cohortlens.functions.codes import ARM_CODES
from cohortlens.operators.cohorts import select_arms, select_cohort
from cohortlens.operators.graphs import label_components
from cohortlens.operators.joins import Lookup, local_table
from cohortlens.operators.matrix import clean_values
from cohortlens.operators.members import (
    explode_members,
    gene_sets,
    join_members,
    lookup_sets,
)
from cohortlens.operators.overlaps import find_overlaps
from cohortlens.operators.readings import with_parsed_values
from cohortlens.operators.requests import parse_cluster_requests
from cohortlens.sources.study import Study

# 2 ** 14 HyperLogLog registers give distinct counts a relative standard error of 0.8%.
SKETCH_BITS = 14


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalogue's member lists into rows of cluster, position and gene."""
    return explode_members(Study(spark, data_dir).catalog)


def lookup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the member list of each requested cluster and flag unknown ids."""
    study = Study(spark, data_dir)
    return lookup_sets(
        study.catalog, parse_cluster_requests(study.table("report_requests"))
    )


def cluster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the measured genes in each cluster to identify partially scored clusters.

    ``n_padded`` counts the members that fail to match only because of leading or trailing spaces.
    """
    study = Study(spark, data_dir)
    gene = F.col("gene_id")
    measured_genes = F.broadcast(
        local_table(spark, zip(sorted(set(study.matrix.genes))), "gene string")
    )
    member_counts = (
        explode_members(study.catalog)
        .groupBy("cluster_id", F.nullif(gene, F.lit("")).alias("gene_id"))
        .count()
        .join(measured_genes.toDF("as_written"), gene == F.col("as_written"), "left")
        .join(measured_genes.toDF("trimmed"), F.trim(gene) == F.col("trimmed"), "left")
    )
    return member_counts.groupBy("cluster_id").agg(
        null_to_zero(F.sum(F.when(gene.isNotNull(), F.col("count")))).alias(
            "n_members"
        ),
        F.count(gene).alias("n_distinct"),
        F.count("as_written").alias("n_measured"),
        F.count_if(F.col("as_written").isNull() & F.col("trimmed").isNotNull()).alias(
            "n_padded"
        ),
        F.try_divide(F.count("as_written"), F.count(gene)).alias("coverage"),
    )


def cluster_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of clusters whose gene sets have a Jaccard similarity of at least 0.5."""
    return find_overlaps(gene_sets(Study(spark, data_dir).catalog)).cluster_pairs()


def cluster_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clusters into families, the connected components of the graph of strong overlaps."""
    catalog = Study(spark, data_dir).catalog
    nodes = catalog.select(F.col("cluster_id").alias("node")).distinct()
    components = label_components(nodes, find_overlaps(gene_sets(catalog)).links())
    return components.toDF("cluster_id", "family_id", "family_size")


def join_readings_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate case and control readings and join them to every matching catalogue member."""
    study = Study(spark, data_dir)
    readings = select_cohort(
        study.spread_table("gene_readings", "reading_id"), ARM_CODES
    ).dropna(subset="gene_id")
    deduplicated = readings.select(
        "reading_id", "patient_id", "diagnosis", "gene_id", "raw_value"
    ).distinct()
    cleaned = clean_values(deduplicated).drop("raw_value", "is_missing")
    return join_members(cleaned, explode_members(study.catalog))


def approx_patients_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients in the readings feed for each cluster and arm.

    Readings are pre-aggregated into one HyperLogLog sketch per gene and arm, and the sketches are
    merged per cluster, which avoids joining individual readings to clusters.
    """
    study = Study(spark, data_dir)
    readings = with_parsed_values(
        select_arms(study.spread_table("gene_readings", "reading_id"))
    )
    sketches = (
        readings.dropna(subset=["patient_id", "gene_id", "value"]).groupBy(
            "gene_id", "arm"
        )
        # Hash the id first, because the sketch ignores empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("patient_id"), SKETCH_BITS).alias("sketch"))
    )
    members = explode_members(study.catalog).select("cluster_id", "gene_id").distinct()
    member_sketches = Lookup(sketches).join(
        members, ["gene_id"], spread_by=["cluster_id"]
    )
    n_patients = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_patients")
    return member_sketches.groupBy("cluster_id", "arm").agg(n_patients)

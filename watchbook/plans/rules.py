"""Queries that validate business rules and client key formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchbook.jobs import validate
from watchbook.operators import clients, rules
from watchbook.sources.tables import Tables
from watchbook.workspace import new_temp_folder


def validate_lake(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Count the violations of each of the ten rules, and store the violating rows."""
    out = out or new_temp_folder(spark, "violations")
    return validate.validate_tables(Tables(spark, sf_dir), out).verdicts


def validate_lake_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each branch lake's raw files: folder structure, parsing and the ten rules."""
    tables = Tables(spark, sf_dir)
    return validate.validate_files(
        tables.to_parse("lake_files"), tables["lake_folders"]
    ).verdicts


def locate_rule_violations(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Return the file, record and client for each rule violation in the branch lakes.

    The table at ``out`` also lists rejected files, whose records could not be validated.
    """
    files_df = Tables(spark, sf_dir).to_parse("lake_files")
    out = out or new_temp_folder(spark, "violations")
    violations_df = validate.validate_files(files_df, out=out).violations
    return violations_df.filter("rule_id != 'parse'").select(
        *validate.VIOLATION_DETAIL_COLUMNS
    )


def quarantine_rule_breakers(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Split the feeds into valid and quarantined rows, and count both per file date."""
    quarantine = validate.Quarantine(spark, out or new_temp_folder(spark, "quarantine"))
    return quarantine.split(Tables(spark, sf_dir).feeds())


def inscription_rule_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per violated rule for each watch or listing."""
    flagged_df = rules.flag_inscription(Tables(spark, sf_dir)["inscription"])
    return rules.violations(flagged_df, "inscription")


def delisting_rule_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per violated rule for each delisting."""
    tables = Tables(spark, sf_dir)
    flagged_df = rules.flag_radiation(tables["radiation"], tables["inscription"])
    return rules.violations(flagged_df, "radiation")


def lookup_rule_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per violated rule for each recorded lookup."""
    flagged_df = rules.flag_consultation(Tables(spark, sf_dir)["consultation"])
    return rules.violations(flagged_df, "consultation")


def key_format_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find malformed client keys and check if they match a registered client once normalized."""
    return clients.find_malformed_keys(Tables(spark, sf_dir).feeds())


def promotion_without_watch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the payment listings whose client was never watched."""
    return rules.find_rule_violations("R1", Tables(spark, sf_dir).feeds())


def promotion_delay_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the payment listings with no prior watch in the promotion delay window."""
    return rules.find_rule_violations("R2", Tables(spark, sf_dir).feeds())


def watch_type_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the watches whose incident type is not a missed payment."""
    return rules.find_rule_violations("R3", Tables(spark, sf_dir).feeds())


def delisting_order_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the delistings that are not dated after their listing."""
    return rules.find_rule_violations("R4", Tables(spark, sf_dir).feeds())


def orphan_delistings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the delistings whose client has no listing."""
    return rules.find_rule_violations("R5", Tables(spark, sf_dir).feeds())


def delisting_date_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the delistings whose listing date matches none of the client's listings."""
    return rules.find_rule_violations("R6", Tables(spark, sf_dir).feeds())


def future_watch_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the lookups whose watch date is after the lookup date."""
    return rules.find_rule_violations("R7", Tables(spark, sf_dir).feeds())


def future_listing_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the lookups whose listing date is after the lookup date."""
    return rules.find_rule_violations("R8", Tables(spark, sf_dir).feeds())


def watch_status_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the lookups with watched status that lack a watch date or have a listing date."""
    return rules.find_rule_violations("R9", Tables(spark, sf_dir).feeds())


def listed_status_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the lookups with listed status that lack a listing date."""
    return rules.find_rule_violations("R10", Tables(spark, sf_dir).feeds())

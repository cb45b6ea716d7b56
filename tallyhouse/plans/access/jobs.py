"""Entitlement reports. They describe access but do not enforce it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, when

from tallyhouse.functions import documents
from tallyhouse.operators.hierarchy import transitive_closure
from tallyhouse.operators.joins import per_key
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import read_table

# The privileges that ALL expands to in a grant or revoke.
ALL_PRIVILEGES = ["SELECT", "INSERT", "UPDATE", "DELETE"]

_FIELDS = ("grantee", "role", "object", "privilege")


def role_membership_closure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the direct and inherited role memberships of each user or role, with the shortest distance."""
    return _resolve_roles(_read_access_events(spark, input_dir))


def effective_privileges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the privileges of each user or role, with the distance to the nearest direct grantee."""
    events_df = _read_access_events(spark, input_dir)
    expanded_privileges = when(
        col("privilege") == "ALL", lit(ALL_PRIVILEGES)
    ).otherwise(array("privilege"))
    privilege_events_df = events_df.filter(isnull("role")).withColumn(
        "privilege", explode(expanded_privileges)
    )
    direct_df = _active_grants(privilege_events_df, "grantee", "object", "privilege")
    inherited_df = _resolve_roles(events_df).join(
        direct_df.withColumnRenamed("grantee", "role_name"), "role_name"
    )
    return (
        direct_df.withColumn("distance", lit(0))
        .unionByName(inherited_df.drop("role_name"))
        .groupBy("grantee", col("object").alias("object_name"), "privilege")
        .agg(F.min("distance").alias("distance"))
    )


def _read_access_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read grant and revoke events from the audit log. Fields that are not JSON strings become null."""
    audit_df = read_table(spark, input_dir, "audit_log").filter(
        "table_name = 'role_grants' AND action IN ('INSERT', 'DELETE')"
    )
    is_grant = col("action") == "INSERT"
    row_image = when(is_grant, col("new_values")).otherwise(col("old_values"))
    fields = (
        documents.string_value(col("image")[name]).alias(name) for name in _FIELDS
    )
    parsed_df = documents.parse_once(
        audit_df, "image", documents.values(row_image, _FIELDS)
    )
    return materialize(parsed_df.select("log_id", is_grant.alias("granted"), *fields))


def _active_grants(events_df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct values of `keys` whose latest event is a grant."""
    is_active = F.max(when(col("granted"), col("log_id"))) == F.max("log_id")
    return (
        per_key(events_df.dropna(subset=keys), keys, is_active.alias("stands"))
        .filter("stands")
        .drop("stands")
    )


def _resolve_roles(events_df: DataFrame) -> DataFrame:
    memberships_df = _active_grants(events_df, "grantee", "role").toDF(
        "source", "target"
    )
    return transitive_closure(memberships_df).toDF("grantee", "role_name", "distance")

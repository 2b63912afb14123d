"""Identity resolution using the manually maintained athlete-to-vendor-id crosswalk.

Several crosswalk rows may share a vendor id. The id's *owner* is the minimum ``internal_key``
among those rows. Text ids are compared case-insensitively.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.text import has_text, lowered
from squadlake.operators.frames import union_by_name, with_group_totals
from squadlake.operators.graph import connected_components

ID_COLUMNS = {
    "tracking": "tracking_id",
    "strength": "strength_id",
    "profile": "profile_id",
    "wearable": "wearable_user_id",
    "management": "management_id",
}


def _join_owner(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    lookup_key: Column,
    output_col: str,
) -> DataFrame:
    owners_df = lookup_df.groupBy(lookup_key.alias("_held")).agg(
        F.min("internal_key").alias(output_col)
    )
    return df.join(owners_df, join_key == F.col("_held"), "left").drop("_held")


def _join_owner_ignore_case(
    df: DataFrame, join_key: str, lookup_df: DataFrame, lookup_key: str, output_col: str
) -> DataFrame:
    return _join_owner(
        df,
        lowered(join_key),
        lookup_df.filter(has_text(lookup_key)),
        lowered(lookup_key),
        output_col,
    )


def get_strength_owners(identity_df: DataFrame) -> DataFrame:
    """Return each ``strength_id`` in the crosswalk with its owner's ``internal_key``."""
    lookup_df = identity_df.filter("strength_id IS NOT NULL")
    return lookup_df.groupBy("strength_id").agg(
        F.min("internal_key").alias("internal_key")
    )


def with_strength_owner(df: DataFrame, identity_df: DataFrame) -> DataFrame:
    """Add the ``internal_key`` that owns each row's ``strength_id``, or null if unmatched."""
    lookup_df = identity_df.filter("strength_id IS NOT NULL")
    return _join_owner(
        df, F.col("strength_id"), lookup_df, F.col("strength_id"), "internal_key"
    )


@dataclass(frozen=True)
class OwnerResolver:
    """Resolves each source's vendor ids to ``internal_key``, which is null for unmatched rows."""

    identity: DataFrame
    roster: DataFrame

    def of_tracking(self, df: DataFrame) -> DataFrame:
        """Add ``internal_key`` by joining on ``athlete_id``."""
        return _join_owner_ignore_case(
            df, "athlete_id", self.identity, "tracking_id", "internal_key"
        )

    def of_wearable(self, df: DataFrame) -> DataFrame:
        """Add ``internal_key`` by joining on ``user_id``."""
        return _join_owner_ignore_case(
            df, "user_id", self.identity, "wearable_user_id", "internal_key"
        )

    def of_strength(self, df: DataFrame) -> DataFrame:
        """Add ``internal_key`` by joining on ``strength_id``."""
        return with_strength_owner(df, self.identity)

    def of_stats(self, df: DataFrame) -> DataFrame:
        """Add ``internal_key`` by ``athlete_id``, falling back to ``athlete_jersey`` in the roster."""
        # Union and aggregate instead of joining so that Spark keeps a usable size estimate.
        jersey_lookup_df = (
            union_by_name(
                [
                    self.identity.select("strength_id", "internal_key"),
                    self.roster.select("strength_id", "jersey"),
                ]
            )
            .groupBy("strength_id")
            .agg(
                F.min("internal_key").alias("internal_key"),
                F.min("jersey").alias("jersey"),
            )
        )
        df = _join_owner_ignore_case(
            self.of_tracking(df),
            "athlete_jersey",
            jersey_lookup_df,
            "jersey",
            "_wearer",
        )
        resolved_key = F.coalesce("internal_key", "_wearer")
        return df.withColumn("internal_key", resolved_key).drop("_wearer")


def find_unmapped_ids(
    stats_df: DataFrame,
    sets_df: DataFrame,
    wearable_df: DataFrame,
    resolver: OwnerResolver,
) -> DataFrame:
    """Return each source's unmapped vendor ids with their raw row counts and load time ranges.

    ``stats_df`` must include ``athlete_tag`` and ``athlete_jersey``, and ``sets_df`` must include
    ``strength_id``. Rows are pre-aggregated by id before any join.
    """

    def count_by_vendor_id(
        df: DataFrame, source: str, id_expr: str, *join_keys: str
    ) -> DataFrame:
        id_cols = (
            F.lit(source).alias("source"),
            F.expr(f"coalesce({id_expr}, '') AS vendor_id"),
        )
        time_aggs = (
            F.min("etl_ingested_at").alias("first"),
            F.max("etl_ingested_at").alias("last"),
        )
        return df.groupBy(*id_cols, *join_keys).agg(F.count("*").alias("n"), *time_aggs)

    strength_id_expr = "string(strength_id), trim(athlete_reference)"
    return (
        union_by_name(
            [
                resolver.of_stats(
                    count_by_vendor_id(
                        stats_df,
                        "tracking",
                        "athlete_tag",
                        "athlete_id",
                        "athlete_jersey",
                    )
                ),
                resolver.of_strength(
                    count_by_vendor_id(
                        sets_df, "strength", strength_id_expr, "strength_id"
                    )
                ),
                resolver.of_wearable(
                    count_by_vendor_id(wearable_df, "wearable", "user_id", "user_id")
                ),
            ]
        )
        .filter("internal_key IS NULL")
        .groupBy("source", "vendor_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
    )


def _unpivot_vendor_ids(identity_df: DataFrame) -> DataFrame:
    """Unpivot to one row per crosswalk row and vendor id, with ``owner`` and ``n_holders``."""
    stack_args = ", ".join(
        f"'{source}', string({name})" for source, name in ID_COLUMNS.items()
    )
    vendor_ids_df = (
        identity_df.selectExpr(
            "internal_key", f"stack({len(ID_COLUMNS)}, {stack_args}) (source, id)"
        )
        .filter(has_text("id"))
        .select("internal_key", "source", lowered("id").alias("external_id"))
    )
    aggs = {"n_holders": F.count("*"), "owner": F.min("internal_key")}
    return with_group_totals(vendor_ids_df, ["external_id", "source"], **aggs)


def build_external_ids(identity_df: DataFrame) -> DataFrame:
    """Return the crosswalk in long format, showing which ids map to multiple athletes."""
    return _unpivot_vendor_ids(identity_df).selectExpr(
        "* EXCEPT (owner)", "internal_key = owner AS is_owner"
    )


def cluster_identities(identity_df: DataFrame) -> DataFrame:
    """Cluster crosswalk rows that share vendor ids, directly or transitively.

    Each row gets an edge only to the id's owner, so the edge count for a widely shared id is
    linear in its number of rows rather than quadratic.
    """
    components_df = connected_components(
        _unpivot_vendor_ids(identity_df).select("internal_key", "owner")
    )
    members_df = identity_df.join(
        components_df, F.col("internal_key") == F.col("node"), "left"
    ).selectExpr(
        "internal_key", "coalesce(root, internal_key) AS person_key", "strength_id"
    )
    aggs = {"n_rows": F.count("*"), "n_strength_ids": F.count_distinct("strength_id")}
    return with_group_totals(members_df, ["person_key"], **aggs).drop("strength_id")

"""Upsert roster sheet entries into the crosswalk without overwriting manually entered values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.text import (
    deterministic_uuid,
    has_text,
    lowered,
    null_if_empty,
    stripped,
)
from squadlake.operators.frames import union_by_name
from squadlake.operators.latest import first_per_key, latest_per_key

CANDIDATE_ID_COLUMNS = ("tracking_id", "profile_id", "wearable_user_id")
_FILLABLE_COLUMNS = ("display_name", *CANDIDATE_ID_COLUMNS)

NEW_KEY_PREFIX = "SHEET-"


def _build_candidates(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Return the latest entry's name and ids, and the lowest linked user id, per strength id."""
    users = links.groupBy(stripped("state_label").alias("label")).agg(
        F.min("user_id").alias("wearable_user_id")
    )
    full_name = null_if_empty(stripped(F.concat_ws(" ", "first_name", "last_name")))
    return (
        latest_per_key(entries, ["strength_id"], ["sheet_id", "row_no"])
        .join(users, F.col("strength_id").cast("string") == F.col("label"), "left")
        .select("strength_id", full_name.alias("display_name"), *CANDIDATE_ID_COLUMNS)
    )


def _unpivot_ids(df: DataFrame) -> DataFrame:
    ids = df.unpivot("strength_id", list(CANDIDATE_ID_COLUMNS), "field", "id").filter(
        has_text("id")
    )
    return ids.withColumn("lowered", lowered("id"))


def evaluate_candidates(
    entries: DataFrame, links: DataFrame, identity: DataFrame
) -> DataFrame:
    """Return one row per sheet athlete with the columns needed to insert, update or reject it.

    ``ids`` maps each field to its candidate id and two conflict flags: ``held`` if the id is
    already in the crosswalk, and ``contested`` if multiple candidates share it. ``owner`` is the
    athlete's existing crosswalk row, if any.
    """
    candidates = _build_candidates(entries, links)
    candidate_ids = _unpivot_ids(candidates)
    conflict_flags = (
        union_by_name(
            [candidate_ids, _unpivot_ids(identity).withColumn("held", F.lit(True))]
        )
        .groupBy("field", "lowered")
        .agg(
            F.expr("count(held) > 0 AS held"),
            F.expr("count_if(held IS NULL) > 1 AS contested"),
        )
    )
    map_entry = F.struct("field", F.struct("id", "held", "contested"))
    ids_by_athlete = (
        candidate_ids.join(conflict_flags, ["field", "lowered"])
        .groupBy("strength_id")
        .agg(
            F.map_from_entries(F.collect_list(map_entry)).alias("ids"),
            F.bool_or("held").alias("any_held"),
        )
    )
    existing_df = first_per_key(
        identity.dropna(subset="strength_id"), ["strength_id"], ["internal_key"]
    )
    existing_keys = identity.selectExpr("internal_key AS new_key", "true AS key_taken")
    return (
        candidates.select("strength_id", "display_name")
        .withColumn("new_key", F.concat(F.lit(NEW_KEY_PREFIX), "strength_id"))
        .join(ids_by_athlete, "strength_id", "left")
        .join(
            existing_df.select("strength_id", F.struct("*").alias("owner")),
            "strength_id",
            "left",
        )
        .join(existing_keys, "new_key", "left")
        .selectExpr("*", "owner IS NULL AND (key_taken OR any_held) IS TRUE AS refused")
    )


def _is_blank(field: str) -> Column:
    return ~has_text(F.col("owner")[field]).eqNullSafe(True)


def _has_id_conflict(field: str) -> Column:
    return F.col("ids")[field]["held"] | F.col("ids")[field]["contested"]


def build_upsert_rows(
    evaluated_df: DataFrame, run_id: str, run_time: Column
) -> DataFrame:
    """Return new crosswalk rows and those with a blank field filled. ``run_id`` seeds new UUIDs."""
    new_values = {
        field: F.when(~_has_id_conflict(field), F.col("ids")[field]["id"])
        for field in CANDIDATE_ID_COLUMNS
    }
    new_values["display_name"] = F.col("display_name")
    updates = {
        field: F.when(_is_blank(field), new_values[field])
        for field in _FILLABLE_COLUMNS
    }
    is_new = F.col("owner").isNull()
    has_updates = F.coalesce(*updates.values()).isNotNull()
    return evaluated_df.filter(~F.col("refused") & (is_new | has_updates)).select(
        F.coalesce("owner.internal_key", "new_key").alias("internal_key"),
        F.coalesce(
            "owner.identity_id", deterministic_uuid(F.lit(run_id), "new_key")
        ).alias("identity_id"),
        *("strength_id", "owner.management_id", "owner.notes"),
        *(
            F.coalesce(value, F.col("owner")[field]).alias(field)
            for field, value in updates.items()
        ),
        F.coalesce("owner.created_at", run_time).alias("created_at"),
        run_time.alias("updated_at"),
    )


def find_import_problems(evaluated_df: DataFrame) -> DataFrame:
    """Report rejected inserts and the conflicting ids that were not written to blank fields."""

    def build_problem(
        condition: Column, field: str, value: Column, reason: Column
    ) -> Column:
        struct_cols = (
            F.lit(field).alias("field"),
            value.alias("value"),
            reason.alias("problem"),
        )
        return F.when(condition, F.struct(*struct_cols))

    def build_id_conflict(field: str) -> Column:
        candidate = F.col("ids")[field]
        reason = F.when(candidate["held"], "held by another row").otherwise(
            "offered more than once"
        )
        return build_problem(
            _is_blank(field) & _has_id_conflict(field), field, candidate["id"], reason
        )

    reject_reason = F.expr(
        "'not inserted: ' || IF(key_taken, 'the key is taken', 'an offered id is held')"
    )
    problems = [
        build_problem(F.col("refused"), "internal_key", F.col("new_key"), reject_reason)
    ]
    problems += map(build_id_conflict, CANDIDATE_ID_COLUMNS)
    return evaluated_df.select(
        "strength_id", F.inline(F.array_compact(F.array(*problems)))
    )

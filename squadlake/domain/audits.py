"""Data profiling for the raw tables: JSON keys, daily load volumes and cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlake.functions import documents
from squadlake.operators.frames import union_by_name, with_group_totals
from squadlake.session import written_out

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error below 1%.
HLL_PRECISION = 14


def profile_json_keys(docs: DataFrame) -> DataFrame:
    """Count occurrences and value types of each top-level ``document`` key per ``dataset``.

    Documents that are null, malformed or not JSON objects are skipped.
    """
    members = documents.parse_document("document", "MAP<STRING, VARIANT>")
    type_predicates = {
        "n_null": "kind = 'VOID'",
        "n_number": "kind RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
        "n_string": "kind = 'STRING'",
        "n_boolean": "kind = 'BOOLEAN'",
        "n_nested": "kind RLIKE '^(OBJECT|ARRAY)'",
    }
    type_counts = (
        documents.with_materialized_column(docs, "members", members)
        .filter("members IS NOT NULL")
        .selectExpr("dataset", "posexplode_outer(members) AS (place, field, value)")
        .groupBy("dataset", "field", F.schema_of_variant("value").alias("kind"))
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(coalesce(place, 0) = 0) AS n_documents"),
        )
    )
    field_counts = type_counts.groupBy("dataset", "field").agg(
        F.sum("n").alias("n_rows"),
        *(
            F.expr(f"sum(IF({cond}, n, 0)) AS {name}")
            for name, cond in type_predicates.items()
        ),
        F.sum("n_documents").alias("n_documents"),
    )
    return (
        with_group_totals(
            written_out(field_counts), ["dataset"], total=F.sum("n_documents")
        )
        .selectExpr("* EXCEPT (n_documents, total)", "n_rows / total AS share")
        .filter("field IS NOT NULL")
    )


def summarize_daily_loads(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Return row count, new keys, running total and last ingestion time per table and load day.

    ``tables`` maps each table name to its DataFrame and natural key columns.
    """
    load_dfs = []
    for name, (df, key_cols) in tables.items():
        first_loads = df.groupBy(*key_cols).agg(
            F.min("etl_ingested_at").alias("first_load")
        )
        load_dfs += [
            df.selectExpr(
                f"'{name}' AS table_name",
                "date(etl_ingested_at) AS load_day",
                "etl_ingested_at",
            ),
            first_loads.selectExpr(
                f"'{name}' AS table_name", "date(first_load) AS load_day", "first_load"
            ),
        ]
    window = Window.partitionBy("table_name").orderBy("load_day")
    return (
        union_by_name(load_dfs)
        .groupBy("table_name", "load_day")
        .agg(
            F.count("etl_ingested_at").alias("n_rows"),
            F.count("first_load").alias("n_new"),
            F.max("etl_ingested_at").alias("last_ingested_at"),
        )
        .select(
            "table_name",
            "load_day",
            "n_rows",
            "n_new",
            F.sum("n_rows").over(window).alias("total_rows"),
            "last_ingested_at",
            F.datediff("load_day", F.lag("load_day").over(window)).alias(
                "days_since_previous"
            ),
        )
    )


def estimate_source_cardinality(
    sources: Mapping[str, tuple[DataFrame, Column, Sequence[str]]],
) -> DataFrame:
    """Count rows and estimate distinct athletes and records per source, weekly and overall.

    ``sources`` maps each source name to its DataFrame, athlete column and record key columns.
    Only HLL sketches are shuffled, and the weekly sketches are merged for the ``all`` period, so
    each table is scanned once.
    """
    hashed_df = union_by_name(
        df.select(
            F.lit(source).alias("source"),
            F.trunc("etl_ingested_at", "week").alias("week"),
            F.when(athlete_col.isNotNull(), F.xxhash64(athlete_col)).alias("athlete"),
            F.xxhash64(*key_cols).alias("record"),
        )
        for source, (df, athlete_col, key_cols) in sources.items()
    )
    hll_cols = ("athlete", "record")
    return (
        hashed_df.groupBy("source", "week")
        .agg(
            F.count("*").alias("n"),
            *(F.hll_sketch_agg(c, HLL_PRECISION).alias(c) for c in hll_cols),
        )
        .selectExpr("*", "explode(array(string(week), 'all')) AS period")
        .groupBy("source", "period")
        .agg(
            F.sum("n").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(c)).alias(f"n_{c}s")
                for c in hll_cols
            ),
        )
    )

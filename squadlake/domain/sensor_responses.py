"""Parse 10 Hz samples from landed sensor responses. Only the first block of each body is used.

These are the largest response bodies and nearly all match the vendor's schema, so they are parsed
in a single typed pass. Only bodies with a schema mismatch, such as a quoted number, fall back to
per-sample parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions import documents, fields
from squadlake.sources.responses import is_good

# Maps each reading column to the vendor's JSON key.
READING_JSON_KEYS = {
    "lat": "lat",
    "lon": "long",
    "o": "o",
    "v": "v",
    "a": "a",
    "hr": "hr",
    "pl": "pl",
    "mp": "mp",
    "sl": "sl",
    "x": "x",
    "y": "y",
}
BLOCK_FIELDS = {
    "stream_type": fields.text("stream_type"),
    "device_id": fields.text("device_id"),
}
SAMPLE_FIELDS = {
    "ts": fields.integer("ts"),
    "cs": fields.integer("cs", "INT"),
    **{name: fields.number(key) for name, key in READING_JSON_KEYS.items()},
}
REQUEST_COLUMNS = ("response_id", "activity_id", "athlete_id")


def _with_first_block(responses_df: DataFrame, sample_schema: str) -> DataFrame:
    """Add :data:`BLOCK_FIELDS` and the samples, either parsed (``typed``) or raw JSON (``texts``).

    These columns and ``labels`` are null unless the body is a JSON array starting with an object.
    """

    def build_block(
        metadata: Column, typed_samples: Column, raw_samples: Column
    ) -> Column:
        return F.struct(
            metadata.alias("labels"),
            typed_samples.alias("typed"),
            raw_samples.alias("texts"),
        )

    def from_typed(block: Column) -> Column:
        metadata = F.to_json(
            F.struct(*(block[name].alias(name) for name in BLOCK_FIELDS))
        )
        return F.when(
            block.isNotNull(),
            build_block(metadata, F.coalesce(block["data"], F.array()), F.array()),
        )

    def from_raw_json(block: Column) -> Column:
        raw_samples = F.coalesce(
            documents.parse_document(block, "STRUCT<data: ARRAY<STRING>>")["data"],
            F.array(),
        )
        metadata = documents.select_json_keys(block, *BLOCK_FIELDS)
        return F.when(
            block.startswith("{"), build_block(metadata, F.array(), raw_samples)
        )

    metadata_ddl = ", ".join(f"{name}: VARIANT" for name in BLOCK_FIELDS)
    typed_blocks = documents.parsed_exactly(
        "body", f"ARRAY<STRUCT<{metadata_ddl}, data: ARRAY<{sample_schema}>>>"
    )
    first_block = F.coalesce(
        documents.let(F.get(typed_blocks, 0), from_typed),
        documents.let(
            F.get(
                documents.split_json_array(
                    documents.mark_json_like_strings("body", "{")
                ),
                0,
            ),
            from_raw_json,
        ),
    )
    block_if_ok = F.when(F.col("status") == 200, first_block)
    parsed_df = responses_df.select("*", F.inline_outer(F.array(block_if_ok)))
    return fields.with_fields(parsed_df, "labels", **BLOCK_FIELDS)


def explode_samples(responses_df: DataFrame) -> DataFrame:
    """Return one row per object in the first block's ``data`` array.

    ``sample_no`` is the index in the original array, including any non-object elements.
    """
    readings_ddl = ", ".join(f"{key}: DOUBLE" for key in READING_JSON_KEYS.values())
    samples_df = (
        _with_first_block(responses_df, f"STRUCT<ts: BIGINT, cs: INT, {readings_ddl}>")
        .selectExpr(
            "pull_id",
            *REQUEST_COLUMNS,
            *BLOCK_FIELDS,
            "posexplode(arrays_zip(typed, texts)) AS (sample_no, sample)",
        )
        .filter("sample.typed IS NOT NULL OR startswith(sample.texts, '{')")
        .selectExpr(
            "* EXCEPT (sample)",
            "sample.texts AS text",
            *(
                f"sample.typed.{READING_JSON_KEYS.get(name, name)} AS typed_{name}"
                for name in SAMPLE_FIELDS
            ),
        )
    )
    return fields.with_fields(samples_df, "text", **SAMPLE_FIELDS).selectExpr(
        "pull_id",
        "response_id",
        "sample_no",
        "activity_id",
        "athlete_id",
        *BLOCK_FIELDS,
        *(
            f"IF(abs(double(typed_{name})) < double('inf'), typed_{name}, {name}) AS {name}"
            for name in SAMPLE_FIELDS
        ),
    )


def profile_streams(responses_df: DataFrame) -> DataFrame:
    """Return each response's ``outcome`` and, if ``ok``, its metadata, sample count and columns."""
    first_sample_keys = F.coalesce(
        F.map_keys(F.get("typed", 0)), F.json_object_keys(F.get("texts", 0)), F.array()
    )
    has_block = F.col("labels").isNotNull()
    return _with_first_block(responses_df, "MAP<STRING, DOUBLE>").select(
        *REQUEST_COLUMNS,
        F.when(has_block, "ok")
        .when(is_good(), "empty")
        .otherwise("failed")
        .alias("outcome"),
        *BLOCK_FIELDS,
        F.expr("array_size(typed) + array_size(texts) AS n_samples"),
        F.when(
            has_block,
            F.array_join(F.sort_array(F.array_distinct(first_sample_keys)), ","),
        ).alias("sample_columns"),
    )

"""Parse raw vendor API responses into records.

API calls are retried, and the last attempt of a call is its *final response*. A *record* is one
JSON object from a final response, stored as text in ``record`` with its zero-based index in ``pos``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions import documents
from squadlake.functions.building import built_once
from squadlake.functions.text import has_text
from squadlake.operators.latest import latest_per_key
from squadlake.operators.spreading import spread

CALL_KEYS = (
    "pull_id",
    "resource",
    "activity_id",
    "athlete_id",
    "tenant_id",
    "user_id",
    "page",
)
PAGINATION_KEYS = ("pull_id", "user_id", "resource")
LINEAGE_COLUMNS = ("pull_id", "response_id", "pos")
RESPONSE_ORDER = ("page", "response_id", "pos")

# Vendor resources, grouped by response body format.
LIST_RESOURCES = ("activities", "stats", "participants")
CATALOG_RESOURCES = (
    "athletes",
    "staff",
    "exercises",
    "analysis_types",
    "activity_types",
)
LINE_RESOURCES = ("summaries", "reps", *CATALOG_RESOURCES)
PAGED_RESOURCES = ("sleep", "workout", "cycle", "recovery")

# JSON keys that hold nested events, in order of precedence.
NESTING_KEYS = ("data", "basketball")


def answer_ids(responses_df: DataFrame) -> DataFrame:
    """Return the ``response_id`` of each call's last attempt, without reading any bodies."""
    latest_id = F.max("response_id").alias("response_id")
    return responses_df.groupBy(*CALL_KEYS).agg(latest_id).select("response_id")


def select_responses(
    responses_df: DataFrame, *resources: str, among: DataFrame | None = None
) -> DataFrame:
    """Return the final responses for the given resources, including failed ones.

    ``among`` keeps only calls that match one of its distinct rows on all its columns, which must
    be call keys. Bodies are shuffled at most once for both this filter and retry deduplication.
    """
    attempts_df = responses_df.filter(F.col("resource").isin(*resources))
    selected_df = (
        attempts_df
        if among is None
        else attempts_df.join(among, among.columns, "left_semi")
    )
    return latest_per_key(
        spread(selected_df, *CALL_KEYS, source=attempts_df), CALL_KEYS, ["response_id"]
    )


@built_once
def is_good() -> Column:
    """Return whether a response has status 200 and a valid JSON body. Never null."""
    return F.expr("status <=> 200") & documents.is_valid("body")


def explode_records(
    responses_df: DataFrame,
    records: Column,
    fault_reason: Column | None = None,
    /,
    **intermediates: Column,
) -> DataFrame:
    """Return one row per element of ``records`` in each status 200 response, without the body.

    ``intermediates`` are evaluated once per response, and ``records`` can reference them by name.
    If ``fault_reason`` is given, a faulty response yields a single row with the columns ``fault``
    and ``faulty_body``. It is evaluated only for responses without records, so valid bodies are
    parsed once.
    """
    is_success = F.col("status") == 200
    df = responses_df.filter(is_success) if fault_reason is None else responses_df
    for name, expr in intermediates.items():
        df = documents.with_materialized_column(df, name, expr)
    if fault_reason is None:
        return df.select("*", F.posexplode(records).alias("pos", "record")).drop(
            "body", *intermediates
        )
    df = documents.with_materialized_column(df, "records", F.when(is_success, records))
    df = documents.with_materialized_column(
        df, "fault", F.when(F.get("records", 0).isNull(), fault_reason)
    )
    return (
        df.selectExpr("* EXCEPT (body)", "IF(fault IS NULL, NULL, body) AS faulty_body")
        .select("*", F.posexplode_outer("records").alias("pos", "record"))
        .filter("pos IS NOT NULL OR fault IS NOT NULL")
        .drop("records", *intermediates)
    )


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Drop the fault rows from records parsed using ``with_faults``."""
    return records_df.filter("fault IS NULL")


def classify_fault(has_expected_shape: Column) -> Column:
    """Return why a response whose body is a single JSON value is unusable, or null if it is valid.

    The reasons are ``status``, ``json``, ``shape`` for valid JSON with an unexpected structure, and
    ``depth`` for valid JSON beyond the parser's 1,000-level limit, which only events may exceed.
    """
    parse_error = F.when(documents.deep_layers("body").isNotNull(), "depth").otherwise(
        "json"
    )
    return F.when(F.expr("status IS DISTINCT FROM 200"), "status").when(
        ~has_expected_shape,
        F.when(documents.is_valid("body"), "shape").otherwise(parse_error),
    )


@built_once
def events_fault() -> Column:
    """Return why an events response is unusable, or null for valid JSON of any shape and depth."""
    is_invalid = ~documents.is_valid("body") & documents.deep_layers("body").isNull()
    return F.when(F.expr("status IS DISTINCT FROM 200"), "status").when(
        is_invalid, "json"
    )


def _normalize_envelope() -> Column:
    wrapped_list = documents.wrap_text('{"data":', "body", "}")
    return F.when(documents.is_list("body"), wrapped_list).otherwise(F.col("body"))


def _extract_list(
    document: Column | str, key: str, element_type: str = "STRING"
) -> Column:
    return documents.parse_document(document, f"STRUCT<{key}: ARRAY<{element_type}>>")[
        key
    ]


def _has_list_field(document: Column | str, key: str) -> Column:
    # Parsing objects as empty structs is cheap. Only lists containing scalars need copying as strings.
    as_structs, as_strings = (
        _extract_list(document, key, element_type)
        for element_type in ("STRUCT<>", "STRING")
    )
    return as_structs.isNotNull() | as_strings.isNotNull()


def _extract_objects(document: Column | str, key: str) -> Column:
    escaped_json = documents.mark_json_like_strings(
        documents.preserve_number_literals(document), "{"
    )
    return documents.filter_json_objects(_extract_list(escaped_json, key))


@built_once
def _extract_data_objects() -> Column:
    return _extract_objects(_normalize_envelope(), "data")


@built_once
def _classify_list_fault() -> Column:
    return classify_fault(F.col("records").isNotNull())


def parse_list_records(responses_df: DataFrame, with_faults: bool = False) -> DataFrame:
    """Parse records from bodies that are a JSON array or contain one under ``data``.

    For ``with_faults`` see :func:`explode_records`.
    """
    return explode_records(
        responses_df,
        _extract_data_objects(),
        _classify_list_fault() if with_faults else None,
    )


@built_once
def _parse_json_lines() -> Column:
    """Parse each line of a body into its ``records``, keeping invalid lines as ``faulty``."""

    def parse_line(line: Column) -> Column:
        def build_result(records: Column) -> Column:
            invalid_line = F.when(records.isNull() & has_text(line), line).alias(
                "faulty"
            )
            return F.struct(
                F.coalesce(records, F.array()).alias("records"), invalid_line
            )

        single_record = F.when(
            line.rlike(r"^\s*\{"), F.array(F.btrim(line, F.lit(" \t\r")))
        )
        return documents.let(
            F.when(
                documents.is_list(line), documents.extract_verbatim_objects(line)
            ).when(documents.is_valid(line), single_record.otherwise(F.array())),
            build_result,
        )

    return F.transform(F.split("body", "\n"), parse_line)


def parse_line_records(responses_df: DataFrame, with_faults: bool = False) -> DataFrame:
    """Parse records from JSON Lines bodies, where each line is an object or an array of objects.

    ``with_faults`` adds a row for each invalid line, as ``faulty_body`` with the ``fault`` "line".
    """
    parsed_lines = _parse_json_lines()
    if not with_faults:
        return explode_records(responses_df, F.flatten(parsed_lines["records"]))
    records_and_faults_sql = """concat(
        transform(flatten(lines.records), text -> struct(text, true AS sound)),
        transform(array_compact(lines.faulty), text -> struct(text, false AS sound)))"""
    return explode_records(
        responses_df, F.expr(records_and_faults_sql), lines=parsed_lines
    ).selectExpr(
        "* EXCEPT (pos, record)",
        "IF(record.sound, pos, NULL) AS pos",
        "IF(record.sound, NULL, 'line') AS fault",
        "IF(record.sound, NULL, record.text) AS faulty_body",
        "IF(record.sound, record.text, NULL) AS record",
    )


def extract_invalid_lines() -> Column:
    """Return the non-blank lines of a body that are not valid JSON."""
    return F.filter(
        F.split("body", "\n"), lambda line: ~documents.is_valid(line) & has_text(line)
    )


@built_once
def page_records() -> Column:
    """Return the records of one page, or null if the call failed or has no ``records`` array."""
    return F.when(F.col("status") == 200, _extract_objects("body", "records"))


def parse_all_records(responses_df: DataFrame) -> DataFrame:
    """Parse records from the final responses of all list, JSON Lines and paginated resources."""
    return (
        parse_list_records(select_responses(responses_df, *LIST_RESOURCES))
        .unionByName(
            parse_line_records(select_responses(responses_df, *LINE_RESOURCES))
        )
        .unionByName(
            explode_records(
                select_responses(responses_df, *PAGED_RESOURCES), page_records()
            )
        )
    )


@built_once
def _has_next_page() -> Column:
    tokens = documents.members("body", "next_token", "nextToken")
    has_next_token = documents.let(
        tokens, lambda t: F.coalesce(t["next_token"], t["nextToken"]) != ""
    )
    return F.when(
        (F.col("status") == 200) & has_next_token, _has_list_field("body", "records")
    )


def follow_pagination(
    responses_df: DataFrame,
    resources: Sequence[str],
    users: DataFrame | None = None,
    calls: DataFrame | None = None,
) -> DataFrame:
    """Return the pages reachable via pagination tokens, for all users or the distinct ``users``.

    A page sequence is the final responses for one pull, user and resource, up to and including the
    first that failed, has no ``records`` array or has no next-page token. Only the selected users'
    responses are parsed. Sequences are truncated using a few narrow columns, and bodies are then
    fetched by unique id, which avoids skew from one user's pages landing in one task. If given,
    ``calls`` supplies those columns; it is a copy of the responses that may omit the bodies.
    """
    attempts_df = responses_df.filter(F.col("resource").isin(*resources))
    calls = (
        attempts_df
        if calls is None
        else calls.filter(F.col("resource").isin(*resources))
    )
    page_position = F.struct("page", "response_id")
    last_pages_df = (
        select_responses(responses_df, *resources, among=users)
        .groupBy(*PAGINATION_KEYS)
        .agg(
            F.min(F.when(~_has_next_page().eqNullSafe(True), page_position)).alias(
                "end"
            )
        )
    )
    last_attempts_df = calls.groupBy(*CALL_KEYS).agg(
        F.max("response_id").alias("response_id")
    )
    last_pages_df = last_pages_df.withColumnsRenamed(
        {name: f"_{name}" for name in PAGINATION_KEYS}
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_{name}")) for name in PAGINATION_KEYS
    ]
    reachable_df = last_attempts_df.join(last_pages_df, join_condition).filter(
        F.col("end").isNull() | (page_position <= F.col("end"))
    )
    pages_df = attempts_df.join(
        reachable_df.select("response_id"), "response_id", "left_semi"
    )
    return spread(pages_df, "response_id", source=attempts_df)


def fault() -> Column:
    """Return why a load would skip all or part of a final response, or null if it is valid.

    The reasons are those of :func:`classify_fault`, plus ``lines`` for a body with invalid lines.
    """
    resource = F.col("resource")
    has_expected_shape = (
        F.when(
            resource.isin(*LIST_RESOURCES),
            _has_list_field(_normalize_envelope(), "data"),
        )
        .when(resource.isin(*PAGED_RESOURCES), _has_list_field("body", "records"))
        .otherwise(documents.is_valid("body"))
    )
    is_json_lines = (F.col("status") == 200) & resource.isin(*LINE_RESOURCES)
    lines_fault = F.when(F.size(extract_invalid_lines()) > 0, "lines")
    document_fault = F.when(resource == "events", events_fault()).otherwise(
        classify_fault(has_expected_shape)
    )
    return F.when(is_json_lines, lines_fault).otherwise(document_fault)


def get_quarantined_responses(responses_df: DataFrame) -> DataFrame:
    """Return responses that are ``superseded`` by a retry or have a :func:`fault`, with the reason.

    Reasons are resolved on narrow rows; only the bodies of quarantined responses are fetched again.
    """
    last_attempts_df = answer_ids(responses_df).withColumn("is_answer", F.lit(True))
    reasons_df = (
        spread(responses_df, "response_id")
        .select("response_id", fault().alias("fault"))
        .join(last_attempts_df, "response_id", "left")
        .selectExpr("response_id", "IF(is_answer, fault, 'superseded') AS reason")
        .filter("reason IS NOT NULL")
    )
    invalid_line_count = F.when(
        F.col("reason") == "lines", F.size(extract_invalid_lines())
    )
    return responses_df.join(reasons_df, "response_id").withColumn(
        "bad_lines", invalid_line_count
    )

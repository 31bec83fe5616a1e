"""Parse the collector's HTTP response log into accepted pages and deduplicated studies.

`decode_responses` does the expensive JSON parsing. Downstream plans may scan its result more than
once, so materialize it first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from trialmill.domain import AREAS
from trialmill.functions.arrays import size_or_zero
from trialmill.functions.json_text import (
    parse_wrapped_json,
    unwrap_object,
    is_single_json_object,
)
from trialmill.functions.parsing import null_if_empty
from trialmill.operators.chains import with_chain_position
from trialmill.operators.joins import lookup_join
from trialmill.operators.json_paths import count_paths
from trialmill.operators.rows import (
    first_per_key,
    with_all_labels,
    with_column_evaluated_once,
)
from trialmill.plans.studies import (
    FIELD_PATHS,
    PAGE_KEYS,
    SEARCH_KEYS,
    as_raw_rows,
    deduplicate_hits,
    filter_by_areas,
    explode_study_hits,
    apply_page_cap,
)
from trialmill.schemas import PAGE_BODY, STUDIES, STUDY_IDS


def is_valid_response() -> Column:
    """Return a predicate that matches valid decoded responses."""
    return col("verdict") == "good"


def decode_responses(responses: DataFrame, studies_schema: str = STUDIES) -> DataFrame:
    """Add a `verdict`, plus `studies`, `n_studies` and `next_page_token` for valid responses.

    A response is valid if its status is 200 and its body is exactly one JSON object. No partial
    data is recovered from invalid responses. `studies_schema` is the Spark type of `studies`.
    """
    body = col("body")
    parsed = col("parsed")
    status = col("http_status")
    parse_expr = when(
        status == 200,
        parse_wrapped_json(body, {**PAGE_BODY, "studies": studies_schema}),
    )
    verdict = (
        when(status.isNull(), "network_error")
        .when(status != 200, "http_error")
        .when(is_single_json_object(body, parsed), "good")
        .otherwise("corrupt_body")
    )
    page = unwrap_object(parsed)
    page_cols = {
        "studies": page["studies"],
        "n_studies": size_or_zero(page["studies"]),
        "next_page_token": null_if_empty(page["nextPageToken"]),
    }
    return (
        with_column_evaluated_once(responses, "parsed", parse_expr)
        .withColumn("verdict", verdict)
        .withColumns(
            {
                name: when(is_valid_response(), value)
                for name, value in page_cols.items()
            }
        )
        .drop("parsed")
    )


def pages_to_responses(pages: DataFrame) -> DataFrame:
    """Convert already decoded, deduplicated pages to the decoded response schema.

    The generated IDs are non-deterministic, so materialize the result before using it.
    """
    return pages.withColumns(
        {
            "response_id": monotonically_increasing_id(),
            "verdict": lit("good"),
            "n_studies": size_or_zero(col("studies")),
            "next_page_token": null_if_empty(col("next_page_token")),
        }
    )


def drop_valid_bodies(decoded: DataFrame) -> DataFrame:
    """Null out valid response bodies before storage, keeping invalid ones for quarantine."""
    return decoded.withColumn("body", when(~is_valid_response(), col("body")))


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Decode responses and drop bodies and studies, for plans that only need pagination data."""
    return decode_responses(responses, STUDY_IDS).drop("body", "studies")


def get_invalid_responses(decoded: DataFrame) -> DataFrame:
    """Return invalid responses with their body and verdict, deduplicated by `response_id`."""
    invalid = decoded.filter(~is_valid_response()).drop(
        "studies", "n_studies", "next_page_token"
    )
    return invalid.dropDuplicates(["response_id"])


def get_valid_pages(decoded: DataFrame) -> DataFrame:
    """Return valid responses as typed pages, deduplicated by `response_id`."""
    return (
        decoded.filter(is_valid_response()).drop("body").dropDuplicates(["response_id"])
    )


def get_page_bodies(responses: DataFrame) -> DataFrame:
    """Return the raw body of the valid response with the lowest ID for each page."""
    valid = decode_responses(responses, STUDY_IDS).filter(is_valid_response())
    return first_per_key(
        valid.select(*PAGE_KEYS, "response_id", "body"), PAGE_KEYS, ["response_id"]
    )


def select_accepted_pages(
    decoded: DataFrame, areas: Sequence[str] = AREAS, page_cap: int | None = None
) -> DataFrame:
    """Return the accepted pages with their `response_id`, `n_studies` and `n_without_id`.

    Each page uses its valid response with the lowest ID. A search accepts consecutive pages from
    page 1 until one is missing or has no next page token, so only pages before a failure are kept.
    """
    nct_ids = col(f"studies.protocolSection.{FIELD_PATHS['nct_id']}")
    with_counts = decoded.withColumn(
        "n_without_id", size_or_zero(F.filter(nct_ids, isnull))
    )
    slots = _build_page_slots(
        apply_page_cap(filter_by_areas(with_counts, areas), page_cap), "n_without_id"
    )
    accepted = slots.filter(col("page_no") <= col("pages_accepted"))
    return accepted.select(
        *PAGE_KEYS, "page.response_id", "page.n_studies", "page.n_without_id"
    )


def get_pages_for_responses(decoded: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the pages of studies for the `selected` responses, without removing duplicates."""
    pages = decoded.select("response_id", *PAGE_KEYS, "studies")
    return lookup_join(
        pages, selected.select("response_id"), ["response_id"], "left_semi"
    )


def build_raw_studies(
    decoded: DataFrame, accepted: DataFrame, areas: Sequence[str] = AREAS
) -> DataFrame:
    """Build the raw table from each study's first hit on the accepted pages."""
    hits = explode_study_hits(
        get_pages_for_responses(decoded, accepted), drop_copies=False
    )
    return as_raw_rows(deduplicate_hits(hits, areas))


def ingest_audit(
    decoded: DataFrame, accepted: DataFrame, areas: Sequence[str] = AREAS
) -> DataFrame:
    """Count each area's accepted pages, and their studies before and after deduplication."""
    hits = explode_study_hits(
        get_pages_for_responses(decoded, accepted), ["nct_id"], drop_copies=False
    )
    unique_counts = (
        deduplicate_hits(hits, areas).groupBy("area").agg(count("*").alias("n_unique"))
    )
    counts = (
        collected_counts(accepted, areas).join(unique_counts, "area", "left").fillna(0)
    )
    return counts.withColumn("n_duplicates", col("n_collected") - col("n_unique"))


def collected_counts(accepted: DataFrame, areas: Sequence[str] = AREAS) -> DataFrame:
    """Compute the `ingest_audit` counts available from page metadata without rescanning studies."""
    counts = accepted.groupBy("area").agg(
        count("*").alias("n_pages"),
        F.sum("n_studies").alias("n_collected"),
        F.sum("n_without_id").alias("n_without_id"),
    )
    return with_all_labels(counts, "area", areas).fillna(0)


def restart_points(decoded: DataFrame) -> DataFrame:
    """Return each search's state and, if it is incomplete, the page and cursor to resume from.

    An incomplete search is `failed` if that page was requested, and `interrupted` otherwise.
    """
    page_no = col("page_no")
    last_page = col("pages_accepted")
    searches = (
        _build_page_slots(decoded)
        .groupBy(*SEARCH_KEYS, "pages_accepted")
        .agg(
            F.sum(when(page_no <= last_page, col("page.n_studies")).otherwise(0)).alias(
                "kept"
            ),
            F.max(when(page_no == last_page, col("page.next_page_token"))).alias(
                "resume_token"
            ),
            bool_or((page_no == last_page + 1) & col("asked")).alias("next_was_asked"),
        )
    )
    is_complete = (last_page > 0) & isnull("resume_token")
    state = when(is_complete, "complete").when(col("next_was_asked"), "failed")
    return searches.select(
        *SEARCH_KEYS,
        state.otherwise("interrupted").alias("state"),
        last_page.cast("int").alias("pages_accepted"),
        col("kept").alias("studies_kept"),
        when(~is_complete, last_page + 1).cast("int").alias("resume_page_no"),
        "resume_token",
    )


def cursor_chains(decoded: DataFrame) -> DataFrame:
    """Compare each valid response's position in its search's cursor chain with its page number."""
    edges = decoded.filter(is_valid_response()).select(
        "response_id",
        *PAGE_KEYS,
        null_if_empty(col("page_token")).alias("source"),
        col("next_page_token").alias("target"),
    )
    position_matches = (
        col("chain_position").eqNullSafe(col("page_no")).alias("in_place")
    )
    with_positions = with_chain_position(
        edges.distinct(), SEARCH_KEYS, expected="page_no"
    )
    return with_positions.select(
        "response_id", *PAGE_KEYS, "chain_position", position_matches
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """List each key path and JSON type in the studies, its study count and when it was seen."""
    non_empty = decode_responses(responses, STUDY_IDS).filter(col("n_studies") > 0)
    bodies = non_empty.select("response_id", "requested_at", "body")
    path_counts = count_paths(bodies, "body", "studies", seen_at="requested_at")
    return path_counts.withColumnRenamed("n_records", "n_studies")


def _build_page_slots(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one row per search and page number, with a nullable `page` and `pages_accepted`.

    Each response also generates slots for page 1 and for the next page. The first gap is then the
    lowest empty slot, which an aggregation can find without sorting a whole search in one task.
    """
    page_no = col("page_no").cast("long")
    is_requested = col("slot") == page_no
    metadata = struct("response_id", "n_studies", "next_page_token", *extra_cols)
    page = when(is_requested & is_valid_response(), metadata)
    slots = (
        decoded.withColumn("slot", explode(array(lit(1), page_no, page_no + 1)))
        .filter(col("slot") >= 1)
        .groupBy(*SEARCH_KEYS, "slot")
        .agg(F.min(page).alias("page"), bool_or(is_requested).alias("asked"))
        .withColumnRenamed("slot", "page_no")
    )
    end_page = when(isnull("page"), page_no - 1).when(
        isnull("page.next_page_token"), page_no
    )
    return lookup_join(
        slots,
        slots.groupBy(*SEARCH_KEYS).agg(F.min(end_page).alias("pages_accepted")),
        SEARCH_KEYS,
    )

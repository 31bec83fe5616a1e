"""Collection queries over API responses and parsed study pages."""

from pyspark.sql import DataFrame, SparkSession

from trialmill.jobs import collect
from trialmill.plans import overlap, responses, studies
from trialmill.queries.dataset import Dataset
from trialmill.schemas import RAW_TRIALS
from trialmill.sources import files, page_files
from trialmill.sources.exchange import scan_table
from trialmill.sources.scratch import create_scratch_folder


def collect_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Run the collection job on the landed responses and read back its raw CSV output."""
    output = create_scratch_folder(spark, "collection")
    collect.collect_studies(spark, Dataset(spark, folder).path("api_responses"), output)
    return scan_table(spark, files.join(output, collect.RAW), RAW_TRIALS, "csv")


def capture_study_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the change feed of new and updated studies for each pull."""
    dataset = Dataset(spark, folder)
    output = create_scratch_folder(spark, "changes")
    source = dataset.path("api_responses")
    raw_df = dataset.table("trials_raw")
    changes_df = collect.capture_changes(spark, source, raw_df, output)
    return changes_df.select("pull_id", "pulled_at", "change_type", *RAW_TRIALS)


def validate_api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid responses as pages, quarantine the rest and return each validation result."""
    source = Dataset(spark, folder).path("api_responses")
    return collect.validate_responses(
        spark, source, create_scratch_folder(spark, "validation")
    )


def collection_restart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each search's status and, if incomplete, the page and cursor to resume from."""
    source = Dataset(spark, folder).path("api_responses")
    return collect.write_restart_points(
        spark, source, create_scratch_folder(spark, "restart")
    )


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count studies per area before and after deduplication, for the collection quality gate."""
    return collect.build_collection_audit(
        spark, Dataset(spark, folder).path("api_responses")
    )


def scan_study_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List the studies in a landing folder of JSON pages, with their positions."""
    landing_dir = files.join(create_scratch_folder(spark, "landing"), "pages")
    bodies_df = responses.get_page_bodies(Dataset(spark, folder).table("api_responses"))
    page_files.write_page_files(bodies_df, landing_dir)
    return studies.study_listing(page_files.read_page_files(spark, landing_dir))


def follow_page_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the landed pages reachable by pagination cursor from each search's first page."""
    pagination_df = responses.summarize_responses(
        Dataset(spark, folder).table("api_responses")
    )
    return responses.cursor_chains(pagination_df)


def response_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List every key path and JSON type in the API responses to detect schema drift."""
    return responses.schema_drift(Dataset(spark, folder).table("api_responses"))


def flatten_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each study on each page into a row, keeping duplicates."""
    return studies.flatten_studies(Dataset(spark, folder).table("study_pages"))


def dedup_first_study(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate studies, keeping the first occurrence by area priority and its provenance."""
    return studies.deduplicate_studies(Dataset(spark, folder).table("study_pages"))


def limit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the studies within the collector's limit of five pages per search."""
    return studies.capped_study_ids(Dataset(spark, folder).table("study_pages"))


def page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count studies per page, with a running total for each search."""
    return studies.page_audit(Dataset(spark, folder).table("study_pages"))


def duplicate_study_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find fields with conflicting values across duplicate records of a study."""
    return overlap.duplicate_conflicts(Dataset(spark, folder).table("study_pages"))


def area_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the studies shared by each pair of search terms."""
    return overlap.area_overlap(Dataset(spark, folder).table("study_pages"))


def termination_by_any_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute termination rates by area, counting each trial in every area it matched."""
    return overlap.termination_by_any_area(Dataset(spark, folder).table("study_pages"))


def termination_by_phase_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Compute termination rates by phase, treating each phase combination as its own group."""
    return overlap.termination_by_phase_combination(
        Dataset(spark, folder).table("study_pages")
    )

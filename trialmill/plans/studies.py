"""Flatten decoded pages of nested studies and deduplicate them to one row per study.

Pages have `pull_id`, `area`, `page_no` and `studies`. Rows with the same page key are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, count, posexplode

from trialmill import domain
from trialmill.domain import AREA, AREAS
from trialmill.functions.arrays import first_or_default, join_or_default, size_or_zero
from trialmill.functions.labels import ordinal_position
from trialmill.functions.parsing import null_if_empty
from trialmill.operators.rows import first_per_key
from trialmill.operators.sequences import with_running_total
from trialmill.schemas import RAW_TRIALS

SEARCH_KEYS = ["pull_id", "area"]
PAGE_KEYS = [*SEARCH_KEYS, "page_no"]
ARRIVAL_ORDER = ["pull_id", "page_no", "pos"]

# Nested field paths, relative to a study's protocolSection.
FIELD_PATHS = {
    "nct_id": "identificationModule.nctId",
    "brief_title": "identificationModule.briefTitle",
    "condition_list": "conditionsModule.conditions",
    "overall_status": "statusModule.overallStatus",
    "phase_list": "designModule.phases",
    "start_date": "statusModule.startDateStruct.date",
    "completion_date": "statusModule.completionDateStruct.date",
    "why_stopped": "statusModule.whyStopped",
    "enrollment_count": "designModule.enrollmentInfo.count",
    "study_type": "designModule.studyType",
    "lead_sponsor": "sponsorCollaboratorsModule.leadSponsor.name",
    "lead_sponsor_class": "sponsorCollaboratorsModule.leadSponsor.class",
}


def apply_page_cap(pages: DataFrame, page_cap: int | None) -> DataFrame:
    """Keep pages numbered 1 to `page_cap` in each search; `None` disables the cap."""
    return (
        pages if page_cap is None else pages.filter(col("page_no").between(1, page_cap))
    )


def filter_by_areas(pages: DataFrame, areas: Sequence[str]) -> DataFrame:
    """Keep pages whose search term is in `areas`."""
    return pages.filter(col("area").isin(*areas))


def explode_study_hits(
    pages: DataFrame,
    fields: Sequence[str] = tuple(FIELD_PATHS),
    drop_copies: bool = True,
) -> DataFrame:
    """Explode pages to one row per study, with the page columns, a 1-based `pos` and `fields`.

    Fields missing at any nesting level are null. They are selected before the explode so that the
    scan prunes unused nested columns. Deduplicating pages is the only shuffle; pass
    `drop_copies=False` when duplicates can't affect the result.
    """
    page_cols = [name for name in pages.columns if name != "studies"]
    field_arrays = pages.selectExpr(
        *page_cols, *[f"{_study_field_path(name)} AS {name}" for name in fields]
    )
    if drop_copies:
        field_arrays = field_arrays.dropDuplicates(PAGE_KEYS)
    hits = field_arrays.select(
        *page_cols, posexplode(arrays_zip(*fields)).alias("index", "study")
    )
    return hits.selectExpr(*page_cols, "index + 1 AS pos", "study.*")


def as_raw_rows(
    hits: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
) -> DataFrame:
    """Project `explode_study_hits` output, with all fields, onto the 13 raw columns.

    If a study lists several phases, only the first is kept.
    """
    derived_cols = {
        AREA: col("area"),
        "conditions": join_or_default(
            col("condition_list"), "; ", domain.NO_CONDITIONS
        ),
        "phase": first_or_default(col("phase_list"), domain.NO_PHASE_CODE),
    }
    return hits.withColumns(derived_cols).selectExpr(*before, *RAW_TRIALS, *after)


def hit_order(areas: Sequence[str], area_col: str = "area") -> list[Column]:
    """Return the sort keys for a study's hits: area priority, then arrival order."""
    return [
        ordinal_position(col(area_col), areas).alias("area_rank"),
        *map(col, ARRIVAL_ORDER),
    ]


def deduplicate_hits(
    hits: DataFrame, areas: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the full row of each study's first hit. All hits with a null ID count as one study."""
    return first_per_key(hits, ["nct_id"], hit_order(areas), **aggregates)


def flatten_studies(pages: DataFrame) -> DataFrame:
    """Flatten every study on each distinct page into a raw row with its arrival order columns."""
    return as_raw_rows(explode_study_hits(pages), before=ARRIVAL_ORDER)


def deduplicate_studies(pages: DataFrame, areas: Sequence[str] = AREAS) -> DataFrame:
    """Return one raw row per study in `areas`, with its source position and hit count."""
    hits = explode_study_hits(
        filter_by_areas(pages, areas).select(*PAGE_KEYS, "studies")
    )
    return as_raw_rows(
        deduplicate_hits(hits, areas, n_hits=count("*")),
        after=[*ARRIVAL_ORDER, "n_hits"],
    )


def capped_study_ids(
    pages: DataFrame, page_cap: int | None = domain.PAGE_CAP
) -> DataFrame:
    """Return the position and ID of every study within the collector's page cap."""
    return explode_study_hits(
        apply_page_cap(pages, page_cap).select(*PAGE_KEYS, "studies"), ["nct_id"]
    )


def study_listing(pages: DataFrame) -> DataFrame:
    """List each study's ID, title, enrollment and array sizes. Expects deduplicated pages."""
    display_cols = ["nct_id", "brief_title", "enrollment_count"]
    return explode_study_hits(
        pages, [*display_cols, "phase_list", "condition_list"], drop_copies=False
    ).select(
        *PAGE_KEYS,
        "pos",
        *display_cols,
        size_or_zero(col("phase_list")).alias("n_phases"),
        size_or_zero(col("condition_list")).alias("n_conditions"),
    )


def page_audit(pages: DataFrame) -> DataFrame:
    """Report collection progress: studies per distinct page and a running total per search."""
    page_counts = pages.select(
        *PAGE_KEYS,
        size_or_zero(col(_study_field_path("nct_id"))).alias("n_studies"),
        null_if_empty(col("next_page_token")).isNotNull().alias("has_next"),
    ).distinct()
    running_totals = with_running_total(
        page_counts, SEARCH_KEYS, "page_no", "n_studies", "running_total"
    )
    return running_totals.select(*PAGE_KEYS, "n_studies", "running_total", "has_next")


def _study_field_path(field: str) -> str:
    """Return the nested column path that selects `field` from every study on a page."""
    return f"studies.protocolSection.{FIELD_PATHS[field]}"

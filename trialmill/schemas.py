"""Schemas of the inputs and stored tables, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from trialmill.domain import AREA

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


# The registry record fields that the jobs read. The enrollment count stays a string so that invalid
# values reach the cleaning step instead of being silently lost on read.
STUDIES = """ARRAY<STRUCT<protocolSection: STRUCT<
    identificationModule: STRUCT<nctId: STRING, briefTitle: STRING>,
    statusModule: STRUCT<
        overallStatus: STRING,
        whyStopped: STRING,
        startDateStruct: STRUCT<date: STRING>,
        completionDateStruct: STRUCT<date: STRING>>,
    designModule: STRUCT<
        studyType: STRING, phases: ARRAY<STRING>, enrollmentInfo: STRUCT<count: STRING>>,
    conditionsModule: STRUCT<conditions: ARRAY<STRING>>,
    sponsorCollaboratorsModule: STRUCT<leadSponsor: STRUCT<name: STRING, class: STRING>>>>>"""

# Minimal schema for counting and identifying records; the JSON parser skips all other fields.
STUDY_IDS = "ARRAY<STRUCT<protocolSection: STRUCT<identificationModule: STRUCT<nctId: STRING>>>>"

PAGE_BODY: Schema = {"studies": STUDIES, "nextPageToken": "STRING"}

RAW_TRIALS: Schema = {
    "nct_id": "STRING",
    "brief_title": "STRING",
    AREA: "STRING",
    "conditions": "STRING",
    "overall_status": "STRING",
    "phase": "STRING",
    "start_date": "STRING",
    "completion_date": "STRING",
    "why_stopped": "STRING",
    "enrollment_count": "STRING",
    "study_type": "STRING",
    "lead_sponsor": "STRING",
    "lead_sponsor_class": "STRING",
}

TRIALS: Schema = {
    "nct_id": "STRING",
    "brief_title": "STRING",
    AREA: "STRING",
    "conditions": "STRING",
    "overall_status": "STRING",
    "terminated_flag": "INT",
    "phase_clean": "STRING",
    "start_date_parsed": "DATE",
    "completion_date_parsed": "DATE",
    "duration_months": "DOUBLE",
    "why_stopped": "STRING",
    "enrollment_count": "DOUBLE",
    "lead_sponsor": "STRING",
    "lead_sponsor_class": "STRING",
}

STUDY_UPDATES: Schema = {
    "update_id": "BIGINT",
    "changed_at": "TIMESTAMP_NTZ",
    "pulled_at": "TIMESTAMP_NTZ",
    "is_removed": "BOOLEAN",
    **RAW_TRIALS,
}

API_RESPONSES: Schema = {
    "response_id": "BIGINT",
    "pull_id": "BIGINT",
    "area": "STRING",
    "page_no": "INT",
    "page_token": "STRING",
    "requested_at": "TIMESTAMP_NTZ",
    "http_status": "INT",
    "body": "STRING",
}

STUDY_PAGES: Schema = {
    "pull_id": "BIGINT",
    "area": "STRING",
    "page_no": "INT",
    "studies": STUDIES,
    "next_page_token": "STRING",
}

CSV_EXTRACTS: Schema = {"file_id": "BIGINT", "file_name": "STRING", "content": "STRING"}

REASON_LABELS: Schema = {
    "label_id": "BIGINT",
    "nct_id": "STRING",
    "reviewer": "STRING",
    "category": "STRING",
    "labeled_at": "TIMESTAMP_NTZ",
}

WATCHLISTS: Schema = {"watchlist_id": "BIGINT", "nct_id": "STRING"}

REASON_RULES: Schema = {"rule_id": "BIGINT", "category": "STRING", "keyword": "STRING"}

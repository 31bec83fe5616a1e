"""Registry codes and business definitions shared by all reports."""

from datetime import date

# Column holding the search term that returned a study, referred to as the "area" in docstrings.
AREA = "therapeutic_area_search_term"

# Search terms in priority order. A study matching several is assigned to the first.
AREAS = ("oncology", "cardiology", "neurology", "immunology")

# Search terms used to extend an existing table, with lower priority than AREAS.
ADDITIONAL_AREAS = ("dermatology", "endocrinology")

# Safety limit on the number of pages the collector fetches per search.
PAGE_CAP = 5

# Date of the raw snapshot, which is also the follow-up cutoff.
SNAPSHOT_DATE = date(2026, 1, 1)

# Strings treated as null, matching the default NA values of the pandas CSV reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Phase codes and their labels, in drug development order.
PHASE_LABELS = {
    "EARLY_PHASE1": "Early Phase 1",
    "PHASE1": "Phase 1",
    "PHASE2": "Phase 2",
    "PHASE3": "Phase 3",
    "PHASE4": "Phase 4",
    "NA": "Not Applicable",
}
NO_PHASE_CODE = "NA"
NO_PHASE = PHASE_LABELS[NO_PHASE_CODE]

# Study types and statuses. Only interventional studies count as trials.
INTERVENTIONAL = "INTERVENTIONAL"
COMPLETED = "COMPLETED"
WITHDRAWN = "WITHDRAWN"
SUSPENDED = "SUSPENDED"
UNKNOWN_STATUS = "UNKNOWN"
STOPPED_STATUSES = ("TERMINATED", "WITHDRAWN", "SUSPENDED")
FINAL_STOP_STATUSES = ("TERMINATED", "WITHDRAWN")
RUNNING_STATUSES = ("RECRUITING", "ENROLLING_BY_INVITATION", "ACTIVE_NOT_RECRUITING")
ONGOING_STATUSES = ("NOT_YET_RECRUITING", *RUNNING_STATUSES)

# Placeholders for a missing condition list, a missing sponsor class and a rolled-up dimension.
NO_CONDITIONS = "UNSPECIFIED"
UNKNOWN_CLASS = "UNKNOWN"
ALL = "(all)"

# Average month length and maximum valid duration. Longer durations count as data entry errors.
DAYS_PER_MONTH = 30.44
MAX_DURATION_MONTHS = 240

# Enrollment buckets in ascending order, and exclusive upper bounds for all but the last.
ENROLLMENT_BUCKETS = ("<50", "50-199", "200-499", "500+")
ENROLLMENT_BOUNDS = (50, 200, 500)

# Stop-reason categories and their keywords. The first matching category takes precedence.
STOP_REASON_RULES = {
    "Low enrollment/recruitment": ("enroll", "accrual", "recruit"),
    "COVID-19/pandemic-related": ("covid", "pandemic"),
    "Safety concern": ("safety", "adverse", "toxicity"),
    "Lack of efficacy": ("efficacy", "futility"),
    "Funding issue": ("fund", "financ"),
    "Business/sponsor decision": ("business", "sponsor decision", "strategic"),
}
OTHER_REASON = "Other/unspecified"

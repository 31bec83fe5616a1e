"""Match analysts' watchlists to trials."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, trim

from trialmill.domain import AREA
from trialmill.functions.text import ascii_upper
from trialmill.operators.joins import lookup_join

_DISPLAY_COLUMNS = [
    "brief_title",
    AREA,
    "phase_clean",
    "overall_status",
    "terminated_flag",
]


def normalize_watchlist_ids(watchlists: DataFrame) -> DataFrame:
    """Trim, uppercase and deduplicate each watchlist's manually entered IDs, dropping blanks."""
    trimmed_id = trim("nct_id")
    normalized_id = ascii_upper(trimmed_id).alias("nct_id")
    return (
        watchlists.filter(trimmed_id != "")
        .select("watchlist_id", normalized_id)
        .distinct()
    )


def join_watchlist_trials(trials: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Left join watchlist IDs to trials, setting `found` to false for unmatched IDs."""
    entries = normalize_watchlist_ids(watchlists)
    # An outer join can't broadcast its preserved side. Pre-filter with a semi-join, which can
    # broadcast the IDs, to avoid shuffling the full trials table.
    matched = trials.join(entries.select("nct_id").distinct(), "nct_id", "left_semi")
    matched = matched.select("nct_id", lit(True).alias("found"), *_DISPLAY_COLUMNS)
    return lookup_join(entries, matched, ["nct_id"], "left").fillna({"found": False})

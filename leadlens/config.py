"""Report parameters: zone, windows, thresholds, labels and the test-record rule.

Every value the report hard-codes lives here, so a job can be re-aimed at
another business (zone, paid source, list size) without touching operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The business reports in Cancun local time (UTC-5 all year).
REPORT_ZONE = "America/Cancun"
# Zone name as printed in the report's generated-at label.
REPORT_ZONE_LABEL = "Cancún"

# The hour, in UTC, at which the daily report is made.
REPORT_HOUR = 15

# The reporting day the batch jobs use when no other day is given. Schedulers
# pass the day they run for; this default keeps reruns reproducible.
DEFAULT_AS_OF = dt.date(2026, 5, 20)

# Display labels for missing values, as the published report shows them.
NO_SOURCE_LABEL = "(sin fuente)"
NO_STAGE_LABEL = "(sin etapa)"
ACTIVE_STATUS_LABEL = "Activo"
NO_CLOSER_LABEL = "(sin asignar)"
NO_REF_LABEL = "-"

# Dispositions the funnel and KPIs count as abandonment.
ABANDONED_DISPOSITIONS = ("no_answer", "not_interested", "spam", "other")
DUPLICATE_DISPOSITION = "duplicate"
# Every disposition the CRM is known to write; anything else is off-list.
KNOWN_DISPOSITIONS = (
    "no_answer", "not_interested", "spam", "other",
    "duplicate", "won", "lost", "contactar_despues",
)

# Test and QA record rule. Phone prefixes are matched ignoring case.
TEST_PHONE_PREFIXES = ("eval-", "audit", "test-", "post")
TEST_NAME_SUBSTRING = "test"
TEST_NAME_PREFIX = "web visitor"
TEST_EMAIL_SUFFIX = "@test.com"
# A contact key that is an optional plus sign and one to three ASCII digits.
# \z anchors at the very end, so a trailing newline does not match.
SHORT_CONTACT_KEY_PATTERN = r"^\+?[0-9]{1,3}\z"

# Close-probability thresholds of the hot-lead counts (cumulative).
HOT_THRESHOLDS = (50, 70)

# The advertising channel whose spend the report divides by its leads.
PAID_SOURCE = "meta_ad"

# Hidden-number placeholder shared by messaging leads; never an identity.
PLACEHOLDER_PHONE_KEY = "0000000000"

# Trailing windows, in days including the reporting day.
TREND_DAYS = 21
FLOW_DAYS = 7
# Size of the recent hand-off list.
HANDOFF_LIST_SIZE = 80
# Size of each closer's follow-up list.
CLOSER_LIST_SIZE = 10


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one report run; defaults reproduce the published report."""

    as_of: dt.date = DEFAULT_AS_OF
    tz: str = REPORT_ZONE
    zone_label: str = REPORT_ZONE_LABEL
    trend_days: int = TREND_DAYS
    flow_days: int = FLOW_DAYS
    handoff_list_size: int = HANDOFF_LIST_SIZE
    hot_thresholds: tuple[int, int] = HOT_THRESHOLDS
    paid_source: str = PAID_SOURCE


def as_date(value: dt.date | str | None, default: dt.date = DEFAULT_AS_OF) -> dt.date:
    """Accept a date, an ISO string or None (the default reporting day)."""
    if value is None:
        return default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))

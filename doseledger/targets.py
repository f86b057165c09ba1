"""Thresholds and targets of the immunisation programme, used as default function arguments."""

from datetime import date, timedelta

# Minimum distinct antigens for a patient to count as covered, highly covered, or a fully immunised child.
MIN_COVERED_ANTIGENS = 3
MIN_HIGH_COVERAGE_ANTIGENS = 5
MIN_MILESTONE_ANTIGENS = 4

# Age in months at each childhood milestone.
MILESTONE_MONTHS = {"1 Year": 12, "2 Years": 24, "5 Years": 60}

COVERAGE_TARGET_PCT = 95.0
LATE_AFTER_DAYS = 10
TRENDS_SINCE = date(2021, 1, 1)

# Maximum time a derived table may lag behind the raw tables.
TARGET_LAG = timedelta(hours=1)
TARGET_LAG_LABEL = "1 hour"

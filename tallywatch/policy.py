"""Business definitions shared by all jobs."""

from datetime import date

# Default report date for library calls. It is fixed so that results are reproducible;
# the CLI defaults to today's date instead.
DEFAULT_AS_OF = date(2026, 8, 19)

# Payment types covered by monitoring reports.
MONITORED_TYPES = ("DEPOSIT", "PAYMENT", "DIRECT_DEBIT")

# Report date ranges: full weeks shown before the current week, the start date and length of the
# trend periods, and the start date of the fraud trend.
TRAILING_WEEKS = 12
PERIOD_ANCHOR = date(2025, 12, 1)
PERIOD_DAYS = 28
FRAUD_TREND_START = date(2026, 1, 1)

# Number of rules in the top-rule reports.
TOP_RULES = 25

# Commercial segments that determine a client's tier. Enterprise is matched as a substring.
ENTERPRISE_SUBSTRING = "Enterprise"
T1_SEGMENT = "T1 SME"
T24_SEGMENTS = ("T2 SME", "T3 SME", "T4 SME")

# Tiers used in the weekly reports.
REPORTING_TIERS = ("ENT_T1", "T24", "OTH")

# Funnel customer labels in display order, mapped to the tiers they cover. The labels overlap.
FUNNEL_LABELS = {
    "Enterprise": ("ENT",),
    "Enterprise + T1 SME": ("ENT", "T1"),
    "T2-T4 SME": ("T24",),
    "TOTAL": ("ENT", "T1", "T24", "OTH"),
}

# Amount bands in display order, and the lower bound in USD of each band after the first.
BANDS = ("0-10k", "10k-100k", "100k-1m", "1m+")
BAND_EDGES = (10_000, 100_000, 1_000_000)

# Placeholder for a tier, band or other dimension on subtotal rows.
ALL = "ALL"

# The checkpoint and status that identify a rule version as active for payments.
ACTIVE_CHECKPOINT = "transaction"
ACTIVE_STATUS = 1

# Regex for a rule version's action types, and the two types used to classify verification rules.
ACTION_TYPE_PATTERN = r'"type":"([A-Z_]+)"'
ACCEPT_ACTION = "ACCEPT"
STEP_UP_ACTION = "THREE_FACTOR_AUTH_ACTION"

"""Accepted values, thresholds and weights shared by all metrics."""

# Legal practice areas that an answer can belong to, and their alternative spellings.
MODULES = ("civile", "penale", "tributario", "lavoro", "amministrativo", "societario")
MODULE_SYNONYMS = {"civil": "civile"}

# Characters trimmed from exported labels: spaces and no-break spaces. Tabs are preserved.
PADDING = " \N{NO-BREAK SPACE}"

# Accepted rating values (thumbs down or up) and reason tags.
THUMBS = (-1, 1)
REASON_TAGS = ("wrong_answer", "hallucination", "incomplete", "slow", "other")

# Supported countries, and the placeholder for workspaces with no country.
UNKNOWN_COUNTRY = "UNKNOWN"
COUNTRIES = ("IT", "DE", "ES", UNKNOWN_COUNTRY)

# Provisional latency SLO, and the sentinel latency logged for a timeout.
SLO_MS = 5_000
TIMEOUT_MS = 900_000

# The reporting window covers two periods of PERIOD_WEEKS weeks each. Weeks start on Monday.
PERIOD_WEEKS = 4
PREVIOUS_PERIOD = "previous_4w"
RECENT_PERIOD = "recent_4w"

# Component weights for the weekly quality score and the workspace risk score.
QUALITY_WEIGHTS = {
    "positive_feedback_rate": 0.5,
    "critical_issue_avoidance_rate": 0.3,
    "latency_slo_rate": 0.2,
}
RISK_WEIGHTS = {
    "satisfaction_deterioration": 0.5,
    "performance_deterioration": 0.3,
    "relative_engagement_deterioration": 0.2,
}

# Minimum (events, valid ratings) that a workspace needs in each period to reach a confidence tier.
CONFIDENCE_TIERS = {"high": (30, 10), "medium": (10, 3), "low": (0, 0)}

# Number of workspaces shown in the risk chart and the validation receipt.
TOP_RISK_COUNT = 12

# Deliveries dated more than this many hours after ingestion are rejected as future-dated.
MAX_HOURS_AHEAD = 24

# The 97.5th percentile of the standard normal distribution.
Z_95 = 1.959963984540054

# Floating-point tolerance for comparing two computations of the same metric.
TOLERANCE = 1e-9

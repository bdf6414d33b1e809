"""Experiment parameters and the fixed business rules of the funnel.

Everything a job needs to know about *which* experiment it measures and *how*
raw values are classified lives here, so one frozen object can be passed to
every stage and every stage agrees.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Seven days in epoch milliseconds: the conversion window of every d7 measure.
SEVEN_DAYS_MS = 604_800_000

# Per-auction outlier cap: 500 currency units, in micros.
REVENUE_CAP_MICROS = 500_000_000

MICROS_PER_UNIT = 1_000_000

# Country codes that report under 'asia pacific' (the grouping rule as used by
# the business; it deliberately includes Africa and the Middle East).
ASIA_PACIFIC_COUNTRIES = (
    "ZA", "KE", "AE", "SA", "BH", "KW", "OM", "QA", "LB", "JO", "SY", "IQ", "IR",
    "IL", "PS", "CY", "YE", "EG", "TR", "AZ", "AM", "GE", "KZ", "UZ", "TM", "AF",
    "PK", "KG", "TJ", "SG", "ID", "MY", "KR", "TW", "HK", "PH", "TH", "VN",
)

# Country codes that report under their own name.
NAMED_COUNTRIES = ("US", "GB", "IN", "JP", "BR")

# Creative format -> reporting ad-format group; anything else is
# 'html-interstitial'.
AD_FORMAT_GROUPS = (
    ("video", "VAST"),
    ("native", "native"),
    ("320x50", "banner"),
    ("728x90", "banner"),
    ("300x250", "mrec"),
)
DEFAULT_AD_FORMAT = "html-interstitial"


@dataclass(frozen=True)
class Experiment:
    """One A/B test: its id, its two arms and the labels reports use for them.

    ``install_treatment_label`` is the label the install stage gives the
    treatment spend arm; the established reports use a different name there
    than in the other stages, so it is kept configurable. Without a ``test_id``,
    every test in the logs counts.
    """

    test_id: int | None = 1101
    control_id: int = 2457
    treatment_id: int = 2519
    control_label: str = "control"
    treatment_label: str = "experiment"
    install_treatment_label: str = "win-and-imp-02-98-rescaled"
    no_arm_label: str = "none"
    house_exchange: str = "OWNED"
    launch_hour: str = "2023-08-15T22:00"
    launch_day: str = "2023-08-15"
    window_ms: int = SEVEN_DAYS_MS
    revenue_cap_micros: int = REVENUE_CAP_MICROS
    # Attribution paths whose assignment arrays are consulted for in-app
    # events, in priority order (the attribution-event path is not one).
    assignment_paths: tuple[str, ...] = field(default=("install_imp__", "reeng_imp__"))
    # When False, an assignment to the test listed twice in one request
    # counts once (the first listed).
    count_repeated_assignments: bool = True


DEFAULT_EXPERIMENT = Experiment()

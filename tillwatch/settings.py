"""Configurable run settings: the run date, lookback windows and thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

# Categories monitored by brand alerts. Core categories are large enough for smaller share changes to matter.
CORE_CATEGORIES = ("Flower", "Edible", "Pre-Roll", "Concentrates", "Vapor Pens")
SECONDARY_CATEGORIES = (
    "Oil",
    "Tincture & Sublingual",
    "Topical",
    "Beverage",
    "Capsules",
)


@dataclass(frozen=True)
class AlertRule:
    """Alert on a brand ranked `max_prior_rank` or better whose share changes by at least `min_change`."""

    name: str
    categories: tuple[str, ...]
    min_change: float
    max_prior_rank: int


@dataclass(frozen=True)
class StoreThresholds:
    """Alert thresholds for new stores. Exceeding any one of them triggers an alert."""

    market_share: float = 0.05
    demographic_share: float = 0.25
    delivery_share: float = 0.1
    chain_stores: int = 1


@dataclass(frozen=True)
class Settings:
    """Parameters for one run. No job reads the system clock, so runs are reproducible for any date.

    Attributes:
        run_date: Logical date of the run; all windows look back from it.
        run_hour: Hour at which a run starts. Rows loaded later count as unavailable to that run.
        period_days: Length of the current and of the prior period.
        unlink_days: Lookback window for the unlink export. One day more than a week, so exports overlap.
        store_window_days: Number of days of sales used to evaluate a store.
        house_brand: Brand name for stores' private labels, excluded from brand comparisons.
        internal_domain: Substring that identifies the email addresses of internal staff.
        auto_linker_mark: Substring that identifies the names of automatic linkers.
        item_url_prefix: Prefix prepended to an item ID to build its URL in the catalogue tool.
        audit_size: Number of links sampled for the weekly audit.
        audit_stratum_size: Number of links sampled per predicted category for the stratified audit.
        audit_seed: Combined with the run date to seed audit sampling.
        alert_rules: A brand alert is raised when any of these rules fires.
        store_thresholds: Alert thresholds for new stores.
        count_stand_in_receipt: Whether a store's lines without demographics count as one extra receipt
            in its demographic share. On by default, to keep the series comparable with past reports.
    """

    run_date: date = date(2024, 7, 1)
    run_hour: int = 5
    period_days: int = 7
    unlink_days: int = 8
    store_window_days: int = 30
    house_brand: str = "House Brand"
    internal_domain: str = "internal.example"
    auto_linker_mark: str = "autolinker"
    item_url_prefix: str = "https://catalog.example/importedproducts/"
    audit_size: int = 100
    audit_stratum_size: int = 10
    audit_seed: int = 0
    alert_rules: tuple[AlertRule, ...] = (
        AlertRule("core leader", CORE_CATEGORIES, min_change=0.05, max_prior_rank=10),
        AlertRule("core contender", CORE_CATEGORIES, min_change=0.1, max_prior_rank=30),
        AlertRule(
            "secondary leader", SECONDARY_CATEGORIES, min_change=0.1, max_prior_rank=10
        ),
    )
    store_thresholds: StoreThresholds = StoreThresholds()
    count_stand_in_receipt: bool = True

    def __post_init__(self) -> None:
        for name in (
            "period_days",
            "unlink_days",
            "store_window_days",
            "audit_size",
            "audit_stratum_size",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> "Settings":
        """Build settings from parsed JSON, using defaults for omitted fields."""
        fields = dict(values)
        if "run_date" in fields:
            fields["run_date"] = date.fromisoformat(fields["run_date"])
        if "alert_rules" in fields:
            fields["alert_rules"] = tuple(
                AlertRule(**{**rule, "categories": tuple(rule["categories"])})
                for rule in fields["alert_rules"]
            )
        if "store_thresholds" in fields:
            fields["store_thresholds"] = StoreThresholds(**fields["store_thresholds"])
        return cls(**fields)

    def days_ago(self, days: int) -> date:
        """Return the date `days` days before the run date."""
        return self.run_date - timedelta(days=days)

    @property
    def current_start(self) -> date:
        """First day of the current period."""
        return self.days_ago(self.period_days)

    @property
    def prior_start(self) -> date:
        """First day of the prior period."""
        return self.days_ago(2 * self.period_days)

    @property
    def draw_seed(self) -> str:
        """Sampling seed for this run: stable across reruns, different for each run date."""
        return f"{self.run_date}/{self.audit_seed}"


DEFAULTS = Settings()

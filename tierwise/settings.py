"""Business rules and model settings, configurable per deployment."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class TradeRules:
    """Business rules for interpreting a sales ledger."""

    # Non-product stock codes: postage, carriage, fees, discounts and manual entries.
    service_codes: tuple[str, ...] = (
        "POST",
        "DOT",
        "C2",
        "M",
        "BANK CHARGES",
        "D",
        "CRUK",
        "PADS",
    )
    cancellation_prefix: str = "C"
    # Customers whose spend net of refunds is below this threshold are excluded from RFM scoring.
    minimum_spend: Decimal = Decimal("0.01")
    home_country: str = "United Kingdom"
    # Months in the Christmas sales season.
    season_months: tuple[int, ...] = (9, 10, 11, 12)


@dataclass(frozen=True)
class ModelSettings:
    """Clustering hyperparameter grids and model selection constraints.

    Distances are in RFM score units, on a scale of 0 to 5.
    """

    seed: int = 42
    kmeans_counts: tuple[int, ...] = tuple(range(1, 13))
    kmeans_starts: int = 10
    bandwidths: tuple[float, ...] = (
        0.5,
        0.6,
        0.7,
        0.8,
        0.9,
        1.0,
        1.1,
        1.2,
        1.3,
        1.4,
        1.5,
        1.6,
    )
    eps_values: tuple[float, ...] = (0.20, 0.25, 0.30, 0.35)
    min_samples_values: tuple[int, ...] = (5, 15, 25, 35, 45)
    ward_counts: tuple[int, ...] = tuple(range(2, 13))
    # The selected model needs enough clusters for three tiers, but few enough to be interpretable.
    min_clusters: int = 3
    max_clusters: int = 8
    holdout_share: float = 0.2
    # The three options below apply at any data size. Exact silhouette and "all" seeding are
    # superlinear; the silhouette estimate is within 0.01, and "grid" seeding bounds the seed count.
    exact_silhouette: bool = False
    seeding: str = "grid"
    # Whether Ward clustering starts from grid cells instead of individual points.
    approximate_ward: bool = False


DEFAULT_RULES = TradeRules()
DEFAULT_MODELS = ModelSettings()

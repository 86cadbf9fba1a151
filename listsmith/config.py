"""Parameters of the audience builds and reports.

Campaign ids, dates, product ids, labels, patterns and thresholds are inputs of a
build, not logic; each job takes them from one of these frozen objects.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# The eleven exclusion flags that must all be 0 for a member to be mailable.
EXCLUSION_FLAGS: tuple[str, ...] = (
    "top_product_sub", "excluded_country", "staff_email", "former_member", "never_mail",
    "bounced", "admin_blocked", "complained", "privacy_opt_out", "on_special_offers", "snoozed",
)


@dataclass(frozen=True)
class Tier:
    """A tier product and the treatment and offer its owners receive."""
    product_id: int
    level: int
    treatment: str
    offer: str


@dataclass(frozen=True)
class Eligibility:
    as_of: date = date(2025, 1, 6)
    flags: tuple[str, ...] = EXCLUSION_FLAGS
    engaged_within_months: int = 12


@dataclass(frozen=True)
class Catalog:
    brand: str = "premium"
    excluded_products: tuple[int, ...] = (1013, 1019)


@dataclass(frozen=True)
class TieredBuild:
    """Settings of the tiered audience build."""
    campaign_id: int = 2220
    as_of: date = date(2025, 1, 6)
    interaction_id: int = 333420000
    seed: str = "tiered"
    eligibility: Eligibility = field(default_factory=Eligibility)
    catalog: Catalog = field(default_factory=Catalog)
    # negative feedback: clicks on links carrying the marker in issues of these campaigns' series
    feedback_campaigns: tuple[int, ...] = (2218, 2219)
    feedback_marker: str = "mood=sad"
    feedback_treatment: str = "Holdout_NegativeFeedback"
    click_days: int = 90
    visit_days: int = 60
    visit_prefix: str = "https://premium.example-research.com/"
    recent_sub_months: int = 6
    new_member_days: int = 14
    keep_one_in: int = 10
    kept_treatment: str = "(1) Level 1: Unengaged_Kept"
    held_treatment: str = "Unengaged_HeldOut"
    tiers: tuple[Tier, ...] = (
        Tier(1021, 1, "(1) Level_1: Tier 1 Owners", "Offer_T2"),
        Tier(1022, 2, "(2) Level_2: Tier 2 Owners", "Offer_T3"),
        Tier(1023, 3, "(3) Level_3: Tier 3 Owners", "Offer_T4"),
        Tier(1024, 4, "(4) Level_4: Tier 4 Owners", "Offer_Portfolio"),
    )
    entry_offer: str = "Offer_Entry"
    no_subscription_treatment: str = "(0) Level_0: No Subscription"
    split_key: str = "Arm"
    bundle_id: int = 1040
    # credit rules, applied in this order
    supercredit_threshold: str = "2993"
    level2_treatment: str = "(2) Level_2: Tier 2 Owners"
    level2_threshold: str = "1298"
    level2_offer: str = "Offer_Portfolio"
    low_level_patterns: tuple[str, ...] = ("%Level_1%", "%Level_0%")
    low_level_threshold: str = "355"
    low_level_offer: str = "Offer_T4"
    prior_buyer_campaign_key: str = "ScoutNov24"
    prior_buyer_treatment: str = "(4) Level_4: Tier 4 Owners"


@dataclass(frozen=True)
class ScoredBuild:
    """Settings of the scored audience build."""
    campaign_id: int = 2220
    as_of: date = date(2025, 1, 6)
    interaction_id: int = 333420000
    previous_interaction_id: int = 333419000
    seed: str = "scored"
    eligibility: Eligibility = field(default_factory=Eligibility)
    catalog: Catalog = field(default_factory=Catalog)
    series_token: str = "scout"
    first_treatment: str = "1st_Mailing"
    second_treatment: str = "2nd_Mailing"
    tiles: int = 10
    top_tiles: int = 4
    top_treatment: str = "Top_Deciles_Mailed"
    keep_one_in: int = 10
    lower_kept_treatment: str = "Lower_Deciles_Mailed"
    lower_held_treatment: str = "Lower_Deciles_HeldOut"
    # Alternative readings, for reproducing mailings built the older way: eligibility tested on a
    # member's rows in any campaign; the single-product tag written only as 1, so the not-single
    # hold-out finds nobody; the lower tiles ranked again after the top tiles are treated (about
    # 36% of the pool sampled instead of 60%).
    literal_eligibility: bool = False
    literal_single_tag: bool = False
    literal_second_ranking: bool = False


@dataclass(frozen=True)
class CaptureRules:
    """Which sends and clicks count as a first-click capture."""
    families: tuple[str, ...] = ("premium-info", "acquisition")
    issue_prefix: str = "PR-"
    list_build_marker: str = "lb"
    link_key: str = "lid"
    alias_prefix: str = "link"

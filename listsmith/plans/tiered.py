"""The tiered audience build.

Steps, in order: eligibility, attribute reset, single- and multi-product tags,
negative-feedback hold-out, recent clicks, visits and subscriptions, new-member
hold-out, unengaged hold-out, tiers, default offers, test split, upgrade credit,
credit rules, prior-buyer hold-out and the interaction stamp. Every fact table is
reduced to one row per member before it meets the audience. The state is
checkpointed once the features are joined and again after the unengaged hold-out
and the offers, so each random ranking reads a materialised state, lineage stays
short and the expensive joins run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsmith.config import TieredBuild
from listsmith.functions import maps
from listsmith.operators import credits as cr
from listsmith.operators import engagement as en
from listsmith.operators import holdouts as ho
from listsmith.operators import offers as of
from listsmith.operators import ownership as ow
from listsmith.operators.eligibility import campaign_audience, flag_mailable, reset_attributes, tag
from listsmith.plans.steps import StepCounts
from listsmith.session import checkpoint_dir
from listsmith.sources.tables import Tables

OUTPUT = ["campaign_id", "uid", "can_mail", "treatment", "offer", "interaction_id", "attributes", "suppressions"]


def eligible_state(t: Tables, cfg: TieredBuild) -> DataFrame:
    """Eligibility and the attribute reset on one row per member of the campaign."""
    aud = campaign_audience(t.audience, cfg.campaign_id)
    return reset_attributes(flag_mailable(aud, cfg.eligibility))


def ownership_state(t: Tables, aud: DataFrame, cfg: TieredBuild) -> DataFrame:
    """All subscription tags from one aggregation: single, multi, recent start, new member, top tier."""
    catalog = ow.active_catalog(t.product, cfg.as_of, cfg.catalog)
    profile = ow.subscription_profile(t.subscription, catalog, cfg.as_of,
                                      [(tier.product_id, tier.level) for tier in cfg.tiers],
                                      cfg.recent_sub_months, cfg.new_member_days)
    return tag(aud, profile, {"single_product": 0, "multi_product": 0, "recent_sub_6m": 0, "new_member": 0},
               {"single_product": "Single_Product", "multi_product": "Multi_Product",
                "recent_sub_6m": "Started_Sub_Within_Six_months"})


def engagement_state(t: Tables, aud: DataFrame, cfg: TieredBuild) -> DataFrame:
    aud = tag(aud, en.recent_click_counts(t.email_send, t.issue, cfg.as_of, cfg.click_days),
              {"clicks_90": 0}, {"clicks_90": "Clicks_90"})
    return tag(aud, en.recent_visit_counts(t.web_visit, cfg.visit_prefix, cfg.as_of, cfg.visit_days),
               {"visits_60": 0}, {"visits_60": "Visits_60"})


def feedback_clickers(t: Tables, cfg: TieredBuild) -> DataFrame:
    return ho.negative_feedback_clickers(t.link_click, t.issue, t.campaign, cfg.feedback_campaigns,
                                         cfg.feedback_marker)


def features_state(t: Tables, cfg: TieredBuild, steps: StepCounts) -> DataFrame:
    """Everything up to and including the new-member hold-out."""
    aud = ownership_state(t, eligible_state(t, cfg), cfg)
    aud = steps.after(aud, flag_mailable=F.col("can_mail") == 1, reset_attributes=F.col("attributes").isNotNull(),
                      tag_single_product=F.col("single_product") == 1, tag_multi_product=F.col("multi_product") == 1)
    aud = ho.suppress_negative_feedback(aud, feedback_clickers(t, cfg), treatment=cfg.feedback_treatment)
    aud = engagement_state(t, aud, cfg)
    aud = steps.after(aud, suppress_negative_feedback=maps.has("suppressions", "NegativeFeedback"),
                      tag_recent_clicks=F.col("clicks_90") > 0, tag_recent_visits=F.col("visits_60") > 0,
                      tag_recent_subscription=F.col("recent_sub_6m") == 1)
    return steps.after(ho.suppress_new_members_flagged(aud), suppress_new_members=maps.has("suppressions", "New_Member_14d"))


def tiers_state(t: Tables, aud: DataFrame, cfg: TieredBuild, steps: StepCounts) -> DataFrame:
    """Unengaged hold-out, tiers and default offers."""
    aud = ho.holdout_unengaged(aud, cfg.seed, cfg.kept_treatment, cfg.held_treatment, cfg.keep_one_in)
    aud = steps.after(aud, holdout_unengaged=maps.has("suppressions", "Unengaged_HeldOut"))
    aud = of.assign_tiers_by_level(aud, cfg.tiers)
    tiered = F.col("treatment").isin([tier.treatment for tier in cfg.tiers])
    aud = of.assign_default_offers(aud, cfg.kept_treatment, cfg.entry_offer, cfg.no_subscription_treatment)
    return steps.after(aud, assign_tiers=tiered, assign_default_offers=F.col("offer") == cfg.entry_offer)


def member_credits(t: Tables, cfg: TieredBuild) -> DataFrame:
    credits = cr.prorated_credit(t.subscription, t.billing_item, cfg.as_of)
    return cr.member_credits(credits, cr.bundle_components(t.product, cfg.bundle_id))


def credit_state(t: Tables, aud: DataFrame, cfg: TieredBuild, steps: StepCounts) -> DataFrame:
    """Upgrade credit, credit rules, prior-buyer hold-out and stamp."""
    aud = cr.upgrade_credit(aud, member_credits(t, cfg))
    aud = steps.after(aud, ab_split=F.col("arm").isNotNull(), upgrade_credit=F.col("credits").isNotNull())
    aud = cr.apply_credit_rules(aud, cfg.supercredit_threshold, cfg.level2_treatment, cfg.level2_threshold,
                                cfg.level2_offer, cfg.low_level_patterns, cfg.low_level_threshold,
                                cfg.low_level_offer)
    aud = steps.after(aud, apply_credit_rules=F.col("credit_tag").isNotNull() | maps.has("suppressions", "Supercreditors"))
    aud = ho.suppress_prior_buyers(aud, ho.prior_buyers(t.order_line, cfg.prior_buyer_campaign_key),
                                   cfg.prior_buyer_treatment)
    aud = of.stamp_interaction(aud, cfg.interaction_id)
    return steps.after(aud, suppress_prior_buyers=maps.has("suppressions", "Prior_Buyer"),
                       stamp_interaction=F.col("interaction_id") == cfg.interaction_id)


def build_tiered_state(t: Tables, cfg: TieredBuild = TieredBuild(), steps: StepCounts | None = None) -> DataFrame:
    """The built audience with every working column (tags, arm, credits, account and access data).

    ``steps`` has the counts of each step once the result has been written.
    """
    checkpoint_dir(t.spark)
    steps = steps or StepCounts()
    aud = features_state(t, cfg, steps).checkpoint(eager=True)
    aud = tiers_state(t, aud, cfg, steps).checkpoint(eager=True)
    aud = of.ab_split(aud, cfg.seed, cfg.split_key)
    return credit_state(t, aud, cfg, steps)


def build_tiered_audience(t: Tables, cfg: TieredBuild = TieredBuild(), steps: StepCounts | None = None) -> DataFrame:
    """The built audience in its published columns."""
    return build_tiered_state(t, cfg, steps).select(*OUTPUT)
"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the warehouse tables as ``<name>.parquet``; nothing is ever
written there. Campaigns and dates are keyword arguments; other settings come from
``listsmith.config``. Jobs that write take a folder ``out`` and return what they wrote; without
one they write to a new folder under ``spark.checkpoint.dir``. Reports read the published
captures, and exports the last tiered build, when there are any of the same data.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listsmith.config import CaptureRules, Catalog, Eligibility, ScoredBuild, TieredBuild
from listsmith.operators import credits as cr
from listsmith.operators import engagement as en
from listsmith.operators import holdouts as ho
from listsmith.operators import offers as of
from listsmith.operators import ownership as ow
from listsmith.operators import scoring as sc
from listsmith.operators.eligibility import campaign_audience, flag_mailable as _flag, reset_attributes as _reset
from listsmith.operators.eligibility import reset_treatments as _reset_treatments, suppress, tag
from listsmith.plans import audits as au
from listsmith.plans import captures as cap
from listsmith.plans import engagement_reports as er
from listsmith.plans import exports as ex
from listsmith.plans import history as hi
from listsmith.plans import ledger as le
from listsmith.plans import people
from listsmith.plans import reports as rp
from listsmith.plans import runs
from listsmith.plans import scored as scb
from listsmith.plans import snapshot as snap
from listsmith.plans import subscription_value as sv
from listsmith.plans import tiered as tb
from listsmith.plans.last_clicks import last_click_orders as _last_click_orders
from listsmith.sources.published import new_folder, publish, published
from listsmith.sources.stored import StoredTable, lasting_folder
from listsmith.sources.tables import Tables, schema_of

TIERED = TieredBuild()
SCORED = ScoredBuild()
AS_OF = date(2025, 1, 6)
REPORT_CAMPAIGN = 2219
REPORT_CAMPAIGN_KEY = "ScoutNov24"
EXCLUDED_SERIES = "Scout"
# Offer -> list id of the mail sender's lists.
OFFER_LISTS = {"Offer_Portfolio": 10979, "Offer_T4": 10980, "Offer_T3": 10981, "Offer_T2": 10982,
               "Offer_Entry": 10983}
# Offer -> product-access key showing the member already owns the product sold.
OWNER_ACCESS = {"Offer_Portfolio": "p1024", "Offer_T4": "p1023", "Offer_T3": "p1022"}
# Reasons of the drop-off waterfall, after the flags, email validity and inactivity.
WATERFALL_KEYS = ("NegativeFeedback", "New_Member_14d", "Unengaged_HeldOut", "Supercreditors", "Prior_Buyer")


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _flagged(t: Tables, campaign_id: int = TIERED.campaign_id) -> DataFrame:
    return _flag(campaign_audience(t.audience, campaign_id), TIERED.eligibility)


def _catalog(t: Tables) -> DataFrame:
    return ow.active_catalog(t.product, AS_OF, Catalog())


def _single(t: Tables, aud: DataFrame) -> DataFrame:
    return tag(aud, ow.single_product_tags(t.subscription, _catalog(t)), {"single_product": 0})


def _captures(t: Tables, campaign: DataFrame | None = None) -> DataFrame:
    """Captures of some campaigns, or of all: the published ones, if there are any, else computed."""
    camps = t.campaign if campaign is None else campaign
    if path := published(t, "captures", CaptureRules()):
        return cap.read_captures(t.spark, path).join(camps.select("campaign_id"), "campaign_id", "left_semi")
    return cap.first_click_capture(camps, t.issue, t.email_send, t.link_click, CaptureRules())


# --- builds ----------------------------------------------------------------------------------

def build_tiered_audience(spark: SparkSession, data_dir: str, out: str | None = None,
                          cfg: TieredBuild = TIERED) -> DataFrame:
    """Build a campaign's tiered audience and keep it as a new version at ``out``.

    Conflicting copies are rejected first, and every mailable row must end up treated; else the versions before it stay
    current. Counts by hold-out, treatment and mailability, and after each step, are stored beside the rows.
    """
    return _build(runs.run_tiered_build, _t(spark, data_dir), cfg, out or new_folder(spark, "tiered-audience"))


def _build(run, t: Tables, cfg: TieredBuild | ScoredBuild, out: str, *more: str) -> DataFrame:
    run(t, out, *more, cfg)
    publish(t, "build", cfg, out)
    return runs.read_built(t.spark, out, cfg.campaign_id, runs.build_mark(t, cfg))


def build_scored_audience(spark: SparkSession, data_dir: str, out: str | None = None, ledger: str | None = None,
                          cfg: ScoredBuild = SCORED) -> DataFrame:
    """Build a campaign's scored audience and write it as a snapshot, checked and counted like the tiered one.

    Removals for the previous mailing are appended to the folder ``ledger``.
    """
    return _build(runs.run_scored_build, _t(spark, data_dir), cfg, out or new_folder(spark, "scored-audience"),
                  ledger or new_folder(spark, "delivery-ledger"))


def _built(spark: SparkSession, data_dir: str, cfg: TieredBuild | ScoredBuild = TIERED) -> DataFrame:
    """The last build of this data with these settings, or a new one."""
    t = _t(spark, data_dir)
    if path := published(t, "build", cfg):
        return runs.read_built(spark, path, cfg.campaign_id, runs.build_mark(t, cfg))
    return (build_tiered_audience if isinstance(cfg, TieredBuild) else build_scored_audience)(spark, data_dir, cfg=cfg)


def merge_built_audience(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The audience table with the built tiered campaign's rows replaced, one row per key.

    ``out`` is a stored table partitioned by campaign, of which only the built campaign is replaced. Without it, the
    audience is first copied to a new one.
    """
    built = _built(spark, data_dir)
    if not out:
        out = new_folder(spark, "audience")
        snap.store_audience(_t(spark, data_dir).audience, out)
    snap.write_merged_campaign(out, built, TIERED.campaign_id)
    return spark.read.schema(schema_of("audience")).parquet(out).select(*schema_of("audience").names)


def validate_audience_snapshot(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Keys of the audience table needing quarantine, with the problem found.

    They are written to ``problems`` in the folder ``out``; the clean keys, one row each, go to ``audience`` beside it,
    where a build can read them.
    """
    out = out or new_folder(spark, "validated")
    snap.store_audience(snap.quarantine(_t(spark, data_dir).audience, f"{out}/problems"), f"{out}/audience")
    return spark.read.schema("campaign_id bigint, uid bigint, problem string").parquet(f"{out}/problems")


# --- audience steps --------------------------------------------------------------------------

def flag_mailable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mailability after the eligibility test; it never turns a 1 into 0."""
    return _flagged(_t(spark, data_dir)).select("campaign_id", "uid", "can_mail")


def reset_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current campaign's rows with attribute maps cleared before a build."""
    t = _t(spark, data_dir)
    return _reset(campaign_audience(t.audience, TIERED.campaign_id)).select(
        "campaign_id", "uid", "attributes", "suppressions", "treatment", "offer")


def reset_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """A past campaign's rows with treatments cleared before a rebuild."""
    t = _t(spark, data_dir)
    return _reset_treatments(campaign_audience(t.audience, REPORT_CAMPAIGN)).select(
        "campaign_id", "uid", "treatment", "offer", "can_mail")


def active_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand's subscription products on sale at the as-of date, less excluded ids."""
    return _catalog(_t(spark, data_dir)).select("product_id", "name", "product_level", "is_backend")


def tag_single_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each member owns exactly one active product, a front-end non-bundle one."""
    t = _t(spark, data_dir)
    return _single(t, campaign_audience(t.audience, TIERED.campaign_id)).select("campaign_id", "uid", "single_product")


def tag_multi_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each member owns two or more active front-end catalog products."""
    t = _t(spark, data_dir)
    aud = campaign_audience(t.audience, TIERED.campaign_id)
    return tag(aud, ow.multi_product_tags(t.subscription, _catalog(t)), {"multi_product": 0}).select(
        "campaign_id", "uid", "multi_product")


def suppress_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out mailable former members under a named reason."""
    aud = _flagged(_t(spark, data_dir))
    former = F.lower(F.trim("member_status")) == "former"
    return suppress(aud, former, "Former_Status").select("campaign_id", "uid", "can_mail", "suppressions")


def suppress_negative_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out mailable members who clicked negative-feedback links in two recent series."""
    t = _t(spark, data_dir)
    out = ho.suppress_negative_feedback(_flagged(t), tb.feedback_clickers(t, TIERED),
                                        treatment=TIERED.feedback_treatment)
    return out.select("campaign_id", "uid", "can_mail", "treatment", "suppressions")


def tag_recent_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked sends per member in the 90 days before the as-of date."""
    t = _t(spark, data_dir)
    tags = en.recent_click_counts(t.email_send, t.issue, AS_OF, TIERED.click_days)
    return tag(campaign_audience(t.audience, TIERED.campaign_id), tags, {"clicks_90": 0}).select(
        "campaign_id", "uid", F.col("clicks_90").cast("long"))


def tag_recent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium-site page views per member in the 60 days before the as-of date."""
    t = _t(spark, data_dir)
    tags = en.recent_visit_counts(t.web_visit, TIERED.visit_prefix, AS_OF, TIERED.visit_days)
    return tag(campaign_audience(t.audience, TIERED.campaign_id), tags, {"visits_60": 0}).select(
        "campaign_id", "uid", F.col("visits_60").cast("long"))


def tag_recent_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each member started an active subscription in the last six months."""
    t = _t(spark, data_dir)
    tags = en.recent_subscription_flags(t.subscription, AS_OF, TIERED.recent_sub_months)
    return tag(campaign_audience(t.audience, TIERED.campaign_id), tags, {"recent_sub_6m": 0}).select(
        "campaign_id", "uid", "recent_sub_6m")


def _new_members_state(t: Tables) -> DataFrame:
    aud = _single(t, _flagged(t))
    return ho.suppress_new_members(aud, en.new_member_uids(t.subscription, AS_OF, TIERED.new_member_days))


def suppress_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out mailable single-product members who subscribed in the last 14 days."""
    return _new_members_state(_t(spark, data_dir)).select("campaign_id", "uid", "can_mail", "suppressions")


def holdout_unengaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a random tenth of the unengaged pool and hold out the rest."""
    t = _t(spark, data_dir)
    aud = tb.engagement_state(t, tb.ownership_state(t, _flagged(t), TIERED), TIERED)
    aud = ho.suppress_new_members_flagged(aud).checkpoint(eager=True)
    out = ho.holdout_unengaged(aud, TIERED.seed, TIERED.kept_treatment, TIERED.held_treatment, TIERED.keep_one_in)
    return (out.filter(F.col("unengaged").isNotNull())
            .select("campaign_id", "uid", "treatment", "can_mail", "suppressions"))


def _tiers_state(t: Tables) -> DataFrame:
    best = of.highest_tiers(t.subscription, of.tier_table(t.spark, TIERED.tiers))
    return of.assign_tiers(_flagged(t), best)


def assign_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment and offer of the highest tier product each mailable, untreated member owns."""
    return _tiers_state(_t(spark, data_dir)).select("campaign_id", "uid", "treatment", "offer")


def _defaults_state(t: Tables) -> DataFrame:
    return of.assign_default_offers(_reset(_tiers_state(t)), TIERED.kept_treatment, TIERED.entry_offer,
                                    TIERED.no_subscription_treatment)


def assign_default_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry offers for kept unengaged members and a no-subscription treatment for the rest."""
    return _defaults_state(_t(spark, data_dir)).select("campaign_id", "uid", "treatment", "offer",
                                                       "no_subscription")


def ab_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact random test and control arms of the mailable members."""
    aud = _flagged(_t(spark, data_dir))
    return of.split_arms(aud, TIERED.seed, TIERED.split_key).select(
        F.lit(TIERED.campaign_id).cast("long").alias("campaign_id"), "uid", "arm")


def prorated_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net paid per billed period, prorated to the days left after the cutoff."""
    t = _t(spark, data_dir)
    return cr.prorated_credit(t.subscription, t.billing_item, AS_OF)


def upgrade_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mailable member, prorated credit on the target bundle's components."""
    t = _t(spark, data_dir)
    out = cr.upgrade_credit(_flagged(t), tb.member_credits(t, TIERED))
    return out.filter(F.col("credit_rows") > 0).select("campaign_id", "uid", "credits")


def apply_credit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit thresholds applied in order: hold-out and offer upgrades."""
    t = _t(spark, data_dir)
    aud = cr.upgrade_credit(_defaults_state(t), tb.member_credits(t, TIERED))
    out = cr.apply_credit_rules(aud, TIERED.supercredit_threshold, TIERED.level2_treatment, TIERED.level2_threshold,
                                TIERED.level2_offer, TIERED.low_level_patterns, TIERED.low_level_threshold,
                                TIERED.low_level_offer)
    return out.select("campaign_id", "uid", "can_mail", "treatment", "offer", "credit_tag", "suppressions")


def suppress_prior_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out mailable top-tier members who bought in the earlier campaign."""
    t = _t(spark, data_dir)
    out = ho.suppress_prior_buyers(_tiers_state(t), ho.prior_buyers(t.order_line, TIERED.prior_buyer_campaign_key),
                                   TIERED.prior_buyer_treatment)
    return out.select("campaign_id", "uid", "can_mail", "suppressions")


def stamp_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mailing's interaction id on mailable, treated rows."""
    out = of.stamp_interaction(_flagged(_t(spark, data_dir)), TIERED.interaction_id)
    return out.select("campaign_id", "uid", "interaction_id")


def suppress_not_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out members of the scored campaign who are not single-product owners."""
    t = _t(spark, data_dir)
    return ho.suppress_not_single(_single(t, _flagged(t))).select("campaign_id", "uid", "can_mail", "suppressions")


def suppress_opt_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out members who opted out of this mailing's interaction id."""
    t = _t(spark, data_dir)
    out = ho.suppress_opt_outs(_flagged(t), ho.opted_out_members(t.audience, SCORED.interaction_id))
    return out.select("campaign_id", "uid", "can_mail", "suppressions")


def tag_send_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series issues already received by each mailable member, and a first/repeat label."""
    t = _t(spark, data_dir)
    out = scb.send_history_state(t, _flagged(t), SCORED)
    return out.filter(F.col("can_mail") == 1).select("campaign_id", "uid", "send_count", "send_label")


def treat_by_send_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """First- and second-mailing treatments from the series send history."""
    t = _t(spark, data_dir)
    out = of.treat_by_send_count(scb.send_history_state(t, _flagged(t), SCORED), SCORED.first_treatment,
                                 SCORED.second_treatment)
    return out.filter(F.col("can_mail") == 1).select("campaign_id", "uid", "send_count", "treatment")


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows of the newest scoring run."""
    return sc.latest_scores(_t(spark, data_dir).model_score)


def _best_scores(t: Tables) -> DataFrame:
    return sc.best_score_per_member(sc.latest_scores(t.model_score))


def _tiled_pool(t: Tables) -> DataFrame:
    aud = scb.mailing_state(t, SCORED).checkpoint(eager=True)
    tiled, _ = sc.score_tiles(scb.score_pool(aud, _best_scores(t)), SCORED.tiles)
    return tiled


def target_top_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tiles of the mailable, untreated, scored pool, the top four treated."""
    tiled = _tiled_pool(_t(spark, data_dir))
    treatment = F.when(F.col("tile") <= SCORED.top_tiles, F.lit(SCORED.top_treatment))
    return tiled.select("campaign_id", "uid", "value", "tile", treatment.alias("treatment"))


def sample_lower_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random tenth of the lower score tiles mailed; the rest held out."""
    tiled = _tiled_pool(_t(spark, data_dir))
    lower = sc.sample_lower_tiles(tiled, SCORED.seed, SCORED.top_tiles + 1, SCORED.keep_one_in,
                                  SCORED.lower_kept_treatment, SCORED.lower_held_treatment)
    can_mail = F.when(F.col("lower_treatment") == SCORED.lower_held_treatment, F.lit(0)).otherwise(F.lit(1))
    return lower.select(F.lit(SCORED.campaign_id).cast("long").alias("campaign_id"), "uid",
                        F.col("lower_treatment").alias("treatment"), can_mail.alias("can_mail"))


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's newest score and its id."""
    t = _t(spark, data_dir)
    aud = campaign_audience(t.audience, SCORED.campaign_id).select("campaign_id", "uid")
    latest = sc.latest_scores(t.model_score).select("uid", "score_id", F.col("value").alias("score"))
    return aud.join(latest, "uid").select("campaign_id", "uid", "score_id", "score")


def close_untreated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mailable rows without a treatment made unmailable."""
    out = of.close_untreated(_flagged(_t(spark, data_dir)))
    return out.select("campaign_id", "uid", "can_mail", "treatment")


def suppress_product_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out mailable members whose access map shows they own the bundle."""
    out = ho.suppress_product_owners(_flagged(_t(spark, data_dir)), f"p{TIERED.bundle_id}")
    return out.select("campaign_id", "uid", "can_mail", "suppressions")


def suppress_external_opt_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out mailable members whose e-mail address opted out in the external marketing system."""
    t = _t(spark, data_dir)
    out = ho.suppress_external_opt_outs(_flagged(t), ho.external_opt_outs(t.contact, t.member_email))
    return out.select("campaign_id", "uid", "can_mail", "suppressions")


def suppress_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and hold out mailable, unsuppressed rows without an offer."""
    out = ho.suppress_unscored(_flagged(_t(spark, data_dir)))
    return out.select("campaign_id", "uid", "can_mail", "treatment", "suppressions")


def tier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier owners holding several active products, with their highest tier."""
    tiers = [tier.product_id for tier in TIERED.tiers]
    return ow.tier_overlap(_t(spark, data_dir).subscription, tiers)


def counts_by_product_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriptions of the campaign's members by mailability and product level."""
    t = _t(spark, data_dir)
    return ow.counts_by_product_level(_flagged(t), t.subscription, t.product)


def engagement_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ownership and engagement tag of the builds for each member, in one job."""
    t = _t(spark, data_dir)
    aud = campaign_audience(t.audience, TIERED.campaign_id).select("campaign_id", "uid")
    tiers = [(tier.product_id, tier.level) for tier in TIERED.tiers]
    profile = ow.subscription_profile(t.subscription, _catalog(t), AS_OF, tiers, TIERED.recent_sub_months,
                                      TIERED.new_member_days, count_products=True)
    aud = tag(aud, profile.drop("new_member", "top_tier_level"),
              {"single_product": 0, "multi_product": 0, "recent_sub_6m": 0, "active_products": 0})
    aud = tag(aud, en.recent_click_counts(t.email_send, t.issue, AS_OF, TIERED.click_days), {"clicks_90": 0})
    aud = tag(aud, en.recent_visit_counts(t.web_visit, TIERED.visit_prefix, AS_OF, TIERED.visit_days),
              {"visits_60": 0})
    return aud.select("campaign_id", "uid", "single_product", "multi_product", F.col("clicks_90").cast("long"),
                      F.col("visits_60").cast("long"), "recent_sub_6m", F.col("active_products").cast("long"),
                      "top_tier")


# --- exports ---------------------------------------------------------------------------------

def _written(lists: DataFrame, out: str | None, partition: str | None = "list_id") -> DataFrame:
    """Write lists as CSV with headers, and read them back."""
    out = out or new_folder(lists.sparkSession, "lists")
    ex.write_lists(lists, out, partition)
    return ex.read_lists(lists.sparkSession, out, ", ".join(f"{c} {kind}" for c, kind in lists.dtypes))


def export_offer_lists(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """External id and list id pairs of the built audience, one list and CSV folder per offer."""
    return _written(ex.export_offer_lists(_built(spark, data_dir), OFFER_LISTS, _t(spark, data_dir).audience), out)


def export_owner_lists(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The report-only list and the list of members who already own the offered product, a CSV folder each."""
    return _written(ex.export_owner_lists(_built(spark, data_dir), "Offer_Report", 10985, OWNER_ACCESS, 10986,
                                          _t(spark, data_dir).audience), out)


def export_member_flags(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One flag per mailable member naming offer and test arm, as CSV."""
    return _written(ex.export_member_flags(_built(spark, data_dir), "HK-HarvestDec24-", TIERED.split_key,
                                           _t(spark, data_dir).audience), out, partition=None)


def export_alternating_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every other mailable entry-offer member in uid order."""
    return ex.export_alternating_half(_built(spark, data_dir), TIERED.entry_offer, _t(spark, data_dir).audience)


def export_buyer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account ids of members with net orders above zero in a campaign."""
    t = _t(spark, data_dir)
    return ex.export_buyer_accounts(t.order_line, t.audience, REPORT_CAMPAIGN_KEY)


def ledger_removals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append removals for the previous mailing's recent adds to the ledger rows at ``out``; none on a rerun."""
    return runs.append_removals(_t(spark, data_dir), out or new_folder(spark, "delivery-ledger"),
                                SCORED.previous_interaction_id, AS_OF)


def ledger_additions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Enrol the scored audience with the mail sender: append an add for each account that isn't enrolled yet.

    They go to the ledger rows at ``out``. A rerun appends nothing, also after a run that stopped half-way.
    """
    t = _t(spark, data_dir)
    built = _built(spark, data_dir, SCORED).filter(F.col("can_mail") == 1).select("uid", "can_mail", "interaction_id")
    members = campaign_audience(t.audience, SCORED.campaign_id).select("uid", "account_id")
    due = le.due_accounts(members.join(built, "uid"), SCORED.interaction_id)
    return le.append_additions(t, due, out or new_folder(spark, "delivery-ledger"), SCORED.interaction_id,
                               datetime.combine(AS_OF, datetime.min.time()))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that the last campaign should mail against those enrolled with the mail sender."""
    t = _t(spark, data_dir)
    return le.delivery_reconciliation(t.audience.filter(F.col("campaign_id") == REPORT_CAMPAIGN), t.delivery_ledger,
                                      SCORED.previous_interaction_id)


# --- reports ---------------------------------------------------------------------------------

def campaign_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """What every audience member was offered and did in each campaign, from a lasting table.

    The table at ``out`` (by default the same folder for all applications with one checkpoint folder) is first brought up to
    date; campaigns whose source rows haven't changed are only read.
    """
    out = out or lasting_folder(spark, "campaign-history", data_dir)
    hi.refresh_history(_t(spark, data_dir), out)
    return StoredTable(spark, out, hi.HISTORY).read()


def last_click_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign order credited to the campaign email that its member clicked last before it."""
    t = _t(spark, data_dir)
    return _last_click_orders(t.campaign, t.issue, t.link_click, t.order_line)


def first_click_capture(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """First click on a list-building email per campaign and member, published as a table that the reports read."""
    t, out = _t(spark, data_dir), out or new_folder(spark, "captures")
    stored = cap.publish_captures(cap.first_click_capture(t.campaign, t.issue, t.email_send, t.link_click, CaptureRules()), out)
    publish(t, "captures", CaptureRules(), out, overwritten=True)
    return stored


def email_order_attribution(spark: SparkSession, data_dir: str, campaign_id: int = REPORT_CAMPAIGN) -> DataFrame:
    """In-window sends crossed with clicked source codes and the member's orders under them."""
    t = _t(spark, data_dir)
    return rp.email_order_attribution(t.campaign, t.issue, t.email_send, t.link_click, t.order_line,
                                      campaign_id, "campaign_mail")


def _roles(t: Tables, campaign_id: int) -> DataFrame:
    return rp.resolved_roles(t.campaign, campaign_id)


def _role_captures(t: Tables, roles: DataFrame) -> DataFrame:
    ids = [r.campaign_id for r in roles.select("campaign_id").collect()]
    return _captures(t, t.campaign.filter(F.col("campaign_id").isin(ids)))


def comparison_campaigns(spark: SparkSession, data_dir: str, campaign_id: int = REPORT_CAMPAIGN) -> DataFrame:
    """A campaign and its two comparison campaigns as role rows."""
    return _roles(_t(spark, data_dir), campaign_id)


def capture_comparison(spark: SparkSession, data_dir: str, campaign_id: int = REPORT_CAMPAIGN) -> DataFrame:
    """Members of a campaign and its comparisons with profile, offer and capture."""
    t = _t(spark, data_dir)
    roles = _roles(t, campaign_id)
    return rp.capture_comparison(roles, t.audience, _role_captures(t, roles))


def order_comparison(spark: SparkSession, data_dir: str, campaign_id: int = REPORT_CAMPAIGN) -> DataFrame:
    """Members of a campaign and its comparisons with matching orders and a level label."""
    t = _t(spark, data_dir)
    roles = _roles(t, campaign_id)
    return rp.order_comparison(roles, t.audience, _role_captures(t, roles), t.order_line)


def comparison_capture_curve(spark: SparkSession, data_dir: str, campaign_id: int = REPORT_CAMPAIGN) -> DataFrame:
    """Cumulative capture rate by day for a campaign and its comparisons."""
    t = _t(spark, data_dir)
    roles = _roles(t, campaign_id)
    return rp.comparison_capture_curve(roles, t.audience, _role_captures(t, roles))


def capture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures of the past year's campaigns with treatment and offer."""
    t = _t(spark, data_dir)
    camps = rp.recent_campaigns(t.campaign, AS_OF, EXCLUDED_SERIES)
    return rp.capture_summary(_captures(t, camps), camps, t.audience)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window-offer orders of the past year's campaigns with treatment and offer."""
    t = _t(spark, data_dir)
    return rp.order_summary(t.order_line, rp.recent_campaigns(t.campaign, AS_OF, EXCLUDED_SERIES), t.audience)


def capture_rate_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience size and captures per recent campaign, treatment and offer."""
    t = _t(spark, data_dir)
    camps = rp.recent_campaigns(t.campaign, AS_OF, EXCLUDED_SERIES)
    return rp.capture_rate_by_treatment(camps, t.audience, _captures(t, camps))


def live_campaign_sales(spark: SparkSession, data_dir: str, campaign_id: int = TIERED.campaign_id,
                        start: date = date(2024, 12, 7)) -> DataFrame:
    """Pre-tax payment cash per invoice item since a campaign's start."""
    t = _t(spark, data_dir)
    return rp.live_campaign_sales(t.order_line, t.billing_item, t.subscription, t.audience,
                                  campaign_id, start)


def cohort_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and cash by product for a test-arm cohort mailed the entry offer."""
    t = _t(spark, data_dir)
    cohort = rp.attribute_cohort(t.audience, REPORT_CAMPAIGN, "Arm", "Test")
    return rp.cohort_sales(t.audience, t.order_line, REPORT_CAMPAIGN, REPORT_CAMPAIGN_KEY, "offer_entry", cohort)


def last_product_of_lapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out members counted by the product of their latest-modified subscription."""
    t = _t(spark, data_dir)
    return rp.last_product_of_lapsed(t.audience, t.subscription, t.product, REPORT_CAMPAIGN,
                                     SCORED.lower_held_treatment)


def capture_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures per campaign and day since list-build start, with running totals."""
    return rp.capture_curve(_captures(_t(spark, data_dir)))


def sales_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net orders and cash per campaign and sales day, with running totals."""
    return rp.sales_curve(_t(spark, data_dir).order_line)


def ab_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mailed members, captures, buyers and cash per test arm of a past campaign."""
    t = _t(spark, data_dir)
    camps = t.campaign.filter(F.col("campaign_id") == REPORT_CAMPAIGN)
    return rp.ab_test_readout(t.audience, _captures(t, camps), t.order_line, REPORT_CAMPAIGN, REPORT_CAMPAIGN_KEY)


def score_decile_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures and buyers per score tile of a past campaign."""
    t = _t(spark, data_dir)
    camps = t.campaign.filter(F.col("campaign_id") == REPORT_CAMPAIGN)
    return rp.score_decile_response(t.audience, _best_scores(t), _captures(t, camps), t.order_line,
                                    REPORT_CAMPAIGN, REPORT_CAMPAIGN_KEY)


def holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, buyers, cash and buyer rate of kept and held-out unengaged groups."""
    t = _t(spark, data_dir)
    return rp.holdout_lift(t.audience, t.order_line, REPORT_CAMPAIGN, REPORT_CAMPAIGN_KEY,
                           TIERED.kept_treatment, TIERED.held_treatment)


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per campaign with its comparison campaigns."""
    t = _t(spark, data_dir)
    return rp.campaign_scorecard(t.campaign, t.audience, _captures(t), t.order_line)


# --- audits ----------------------------------------------------------------------------------

def _rows(t: Tables, campaign_id: int) -> DataFrame:
    return t.audience.filter(F.col("campaign_id") == campaign_id)


def segment_counts(spark: SparkSession, data_dir: str, campaign_id: int = REPORT_CAMPAIGN) -> DataFrame:
    """A campaign's rows and members by mailability, treatment and offer."""
    return au.segment_counts(_rows(_t(spark, data_dir), campaign_id))


def recent_campaign_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamped members of the five latest campaigns of a series."""
    t = _t(spark, data_dir)
    return au.recent_campaign_sizes(t.campaign, t.audience, "Scout%", REPORT_CAMPAIGN, 5)


def audience_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mailed and unscored-mailed members per campaign of a series."""
    t = _t(spark, data_dir)
    return au.audience_trend(t.campaign, t.audience, EXCLUDED_SERIES, date(2024, 1, 1))


def mailable_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed eligibility (email validity included) by member status."""
    return au.mailable_by_status(_rows(_t(spark, data_dir), TIERED.campaign_id), Eligibility(as_of=AS_OF))


def suppression_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmailable members under the first reason that holds."""
    rows = _rows(_t(spark, data_dir), REPORT_CAMPAIGN).dropDuplicates(["campaign_id", "uid"])
    return au.suppression_waterfall(rows, Eligibility(as_of=AS_OF), WATERFALL_KEYS)


def untreated_audit(spark: SparkSession, data_dir: str, campaign_id: int = REPORT_CAMPAIGN) -> DataFrame:
    """Mailable, untreated members of a past campaign with their newest score."""
    t = _t(spark, data_dir)
    return au.untreated_audit(_rows(t, campaign_id), sc.latest_scores(t.model_score))


def never_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mailable members never sent an issue of the series."""
    t = _t(spark, data_dir)
    return au.never_sent(_flagged(t), en.series_recipients(t.email_send, t.issue, SCORED.series_token))


def inspect_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of a past campaign in the control arm with the second-mailing treatment."""
    return au.inspect_members(_rows(_t(spark, data_dir), REPORT_CAMPAIGN), attribute=("Arm", "Control"),
                              treatment=SCORED.second_treatment)


def email_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct recipients, openers and clickers per issue and send date."""
    t = _t(spark, data_dir)
    return er.email_funnel(t.email_send, t.issue)


def approx_issue_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct recipients, openers and clickers per issue."""
    return er.approx_issue_reach(_t(spark, data_dir).email_send)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile cut points of the newest scoring run."""
    latest = sc.latest_scores(_t(spark, data_dir).model_score)
    return er.approx_quantiles(latest, "value", [i / 10 for i in range(1, 10)])



def click_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the click-propensity model on all audience members' history and score them."""
    from listsmith.operators import propensity as pr

    t = _t(spark, data_dir)
    members = t.audience.select("uid").distinct()
    return pr.click_propensity_scores(members, t.email_send, t.link_click, t.web_visit, t.subscription,
                                      pr.PropensitySettings(as_of=AS_OF))


def tiered_build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the built tiered audience: members, mailable, each hold-out reason and treatment, and after each step.

    They were taken when it was built.
    """
    _built(spark, data_dir)
    t = _t(spark, data_dir)
    return runs.read_report(spark, published(t, "build", TIERED), TIERED.campaign_id, runs.build_mark(t, TIERED))


def order_rate_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, buyers, net orders and cash per recent campaign, treatment and offer."""
    t = _t(spark, data_dir)
    return rp.order_rate_by_treatment(rp.recent_campaigns(t.campaign, AS_OF, EXCLUDED_SERIES), t.audience,
                                      t.order_line)


def capture_to_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: members, mailed, captured, and buyers with and without a capture."""
    t = _t(spark, data_dir)
    return rp.capture_to_order_funnel(t.campaign, t.audience, _captures(t), t.order_line)


def send_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail pressure on the current audience: members by number of emails in the 30 days before the as-of date."""
    t = _t(spark, data_dir)
    members = campaign_audience(t.audience, TIERED.campaign_id)
    return er.send_frequency(members, t.email_send, date(2024, 12, 7), AS_OF)


def audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members kept, lost and gained between successive campaigns of each series, with the reason."""
    t = _t(spark, data_dir)
    return au.audience_flow(t.campaign, t.audience, Eligibility().flags, WATERFALL_KEYS)


def person_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member accounts that belong to one person, because they share e-mail addresses."""
    return people.person_groups(_t(spark, data_dir).member_email)


def provider_deliverability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends, opens and clicks per mail domain and week beside the four weeks before, to spot providers that stopped delivering."""
    t = _t(spark, data_dir)
    return er.provider_deliverability(t.email_send, t.member_email)


def campaign_subscription_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly earnings of the subscriptions that each campaign sold, beside those sold outside campaigns."""
    t = _t(spark, data_dir)
    return sv.campaign_subscription_value(t.order_line, t.billing_item)

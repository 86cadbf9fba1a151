"""The scored audience build.

Steps, in order: eligibility, attribute reset, single-product tag and hold-out,
opt-out hold-out, series send history, first and second mailings, top score tiles,
a random sample of the lower tiles, newest scores attached, untreated rows closed
and the interaction stamp. Tiles come from one exact distributed ranking of the
pool (never a single-partition window), and the lower sample is drawn from those
same tiles (or, with ``literal_second_ranking``, from a second ranking of the members
left after the top tiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsmith.config import ScoredBuild
from listsmith.functions import maps
from listsmith.operators import engagement as en
from listsmith.operators import holdouts as ho
from listsmith.operators import offers as of
from listsmith.operators import ownership as ow
from listsmith.operators import scoring as sc
from listsmith.operators.eligibility import (campaign_audience, flag_mailable, flag_mailable_any_campaign, mailable,
                                             reset_attributes, tag, write_attributes)
from listsmith.plans.steps import StepCounts
from listsmith.session import checkpoint_dir
from listsmith.sources.tables import Tables

OUTPUT = ["campaign_id", "uid", "can_mail", "treatment", "offer", "interaction_id", "attributes", "suppressions"]


def eligible_state(t: Tables, cfg: ScoredBuild) -> DataFrame:
    aud = campaign_audience(t.audience, cfg.campaign_id)
    if cfg.literal_eligibility:
        return reset_attributes(flag_mailable_any_campaign(aud, t.audience, cfg.eligibility))
    return reset_attributes(flag_mailable(aud, cfg.eligibility))


def single_state(t: Tables, cfg: ScoredBuild) -> DataFrame:
    """Eligibility, reset, the single-product tag and its hold-out."""
    catalog = ow.active_catalog(t.product, cfg.as_of, cfg.catalog)
    fill = None if cfg.literal_single_tag else 0
    aud = tag(eligible_state(t, cfg), ow.single_product_tags(t.subscription, catalog), {"single_product": fill},
              {"single_product": "Single_Product"})
    return ho.suppress_not_single(aud)


def opt_out_state(t: Tables, aud: DataFrame, cfg: ScoredBuild) -> DataFrame:
    return ho.suppress_opt_outs(aud, ho.opted_out_members(t.audience, cfg.interaction_id))


def send_history_state(t: Tables, aud: DataFrame, cfg: ScoredBuild) -> DataFrame:
    """``send_count`` and ``send_label`` on mailable members (NULL on the others)."""
    joined = aud.join(en.series_send_counts(t.email_send, t.issue, cfg.series_token), "uid", "left")
    joined = joined.withColumn("send_count", F.when(mailable(), F.coalesce(F.col("send_count"), F.lit(0))))
    joined = joined.withColumn("send_label", F.when(F.col("send_count") >= 1, F.lit("2+"))
                               .when(F.col("send_count") == 0, F.lit("1st")))
    return write_attributes(joined, {"send_count": "Send_Count", "send_label": "Send_Label"})


def mailing_state(t: Tables, cfg: ScoredBuild, steps: StepCounts | None = None) -> DataFrame:
    """Everything before scoring."""
    steps = steps or StepCounts()
    aud = steps.after(single_state(t, cfg), tag_single_product=F.col("single_product") == 1,
                      suppress_not_single=maps.has("suppressions", "Not_Single_Product"))
    aud = steps.after(opt_out_state(t, aud, cfg), suppress_opt_outs=maps.has("suppressions", "Opted_Out"))
    aud = of.treat_by_send_count(send_history_state(t, aud, cfg), cfg.first_treatment, cfg.second_treatment)
    return steps.after(aud, tag_send_history=F.col("send_count") > 0,
                       treat_by_send_count=F.col("treatment").isin(cfg.first_treatment, cfg.second_treatment))


def score_pool(aud: DataFrame, best: DataFrame) -> DataFrame:
    """Mailable, untreated members with a newest-run score row."""
    return (aud.filter(mailable() & F.col("treatment").isNull()).select("campaign_id", "uid")
            .join(best.select("uid", "value"), "uid"))


def tile_state(aud: DataFrame, best: DataFrame, cfg: ScoredBuild) -> DataFrame:
    """Top tiles treated, a random one in ``keep_one_in`` of the lower tiles mailed, the rest held out."""
    pool = score_pool(aud, best)
    tiled, _ = sc.score_tiles(pool, cfg.tiles)
    lower_pool = tiled
    if cfg.literal_second_ranking:
        # Rank the members left after the top tiles again, and sample only its lower tiles.
        rest = pool.join(tiled.filter(F.col("tile") <= cfg.top_tiles).select("uid"), "uid", "left_anti")
        lower_pool, _ = sc.score_tiles(rest, cfg.tiles)
    lower = sc.sample_lower_tiles(lower_pool, cfg.seed, cfg.top_tiles + 1, cfg.keep_one_in,
                                  cfg.lower_kept_treatment, cfg.lower_held_treatment)
    joined = (aud.join(tiled.select("uid", "tile"), "uid", "left").join(lower, "uid", "left"))
    top = F.coalesce(F.col("tile") <= cfg.top_tiles, F.lit(False))
    return joined.withColumns({
        "treatment": F.when(top, F.lit(cfg.top_treatment))
                      .when(F.col("lower_treatment").isNotNull(), F.col("lower_treatment"))
                      .otherwise(F.col("treatment")),
        "can_mail": F.when(F.col("lower_treatment") == cfg.lower_held_treatment, F.lit(0))
                     .otherwise(F.col("can_mail")),
    }).drop("lower_treatment")


def attach_scores(aud: DataFrame, best: DataFrame) -> DataFrame:
    """Store the newest score and its id on every scored member, mailable or not."""
    joined = aud.join(best.select("uid", F.col("value").alias("score"), "score_id"), "uid", "left")
    scored = F.col("score_id").isNotNull()
    attrs = maps.put(maps.put("attributes", "Score_Id", F.col("score_id").cast("string")),
                     "Score", F.col("score").cast("string"))
    return joined.withColumn("attributes", F.when(scored, attrs).otherwise(F.col("attributes")))


def build_scored_state(t: Tables, cfg: ScoredBuild = ScoredBuild(), steps: StepCounts | None = None) -> DataFrame:
    """The built audience with every working column. ``steps`` has the counts of each step once it has been written."""
    checkpoint_dir(t.spark)
    steps = steps or StepCounts()
    best = sc.best_score_per_member(sc.latest_scores(t.model_score))
    aud = mailing_state(t, cfg, steps).checkpoint(eager=True)
    aud = attach_scores(tile_state(aud, best, cfg), best)
    aud = steps.after(aud, target_top_deciles=F.col("treatment") == cfg.top_treatment,
                      sample_lower_deciles=F.col("treatment") == cfg.lower_kept_treatment, attach_scores=F.col("score_id").isNotNull())
    aud = of.stamp_interaction(of.close_untreated(aud), cfg.interaction_id)
    return steps.after(aud, close_untreated=F.col("treatment").isNull() & (F.col("can_mail") == 0),
                       stamp_interaction=F.col("interaction_id") == cfg.interaction_id)


def build_scored_audience(t: Tables, cfg: ScoredBuild = ScoredBuild(), steps: StepCounts | None = None) -> DataFrame:
    return build_scored_state(t, cfg, steps).select(*OUTPUT)

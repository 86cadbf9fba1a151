"""Reference SQL (DuckDB dialect) for the jobs whose result is fully determined.

Each constant states, independently of the Spark plan, what the job of the same name
in ``listsmith.jobs`` returns for its default parameters, over views named after the
tables. The tests run both and compare. Jobs whose result is random (splits,
samples, whole builds) or approximate are checked by their properties instead.
"""

from __future__ import annotations

# Shared fragments: one campaign's audience, one row per member.
_AUD = "(SELECT DISTINCT ON (campaign_id, uid) * FROM audience WHERE campaign_id = {c})"
_FLAGS = ("top_product_sub excluded_country staff_email former_member never_mail bounced admin_blocked "
          "complained privacy_opt_out on_special_offers snoozed").split()
_ELIGIBLE = ("COALESCE(" + " AND ".join(f"{f} = 0" for f in _FLAGS)
             + " AND last_engaged >= TIMESTAMP '2024-01-06 00:00:00' AND cardinality(suppressions) = 0, false)")
_FLAGGED = f"(SELECT * REPLACE (CASE WHEN {_ELIGIBLE} THEN 1 ELSE can_mail END AS can_mail) FROM {_AUD})"
_FLAGGED_2220 = _FLAGGED.format(c=2220)
_CATALOG = ("(SELECT * FROM product WHERE product_type = 1 AND product_level IS NOT NULL AND upper(brand) = 'PREMIUM' "
            "AND (discontinued_on IS NULL OR discontinued_on >= DATE '2025-01-06') AND product_id NOT IN (1013, 1019))")
_SINGLE = f"""(SELECT o.uid, 1 AS single_product FROM
    (SELECT uid, count(DISTINCT product_id) AS n, max(product_id) AS p FROM subscription WHERE status = 1 GROUP BY uid) o
    JOIN {_CATALOG} c ON c.product_id = o.p AND c.is_backend = 0 AND c.component_ids IS NULL WHERE o.n = 1)"""


def _add(key: str) -> str:
    return f"CASE WHEN suppressions IS NULL THEN NULL ELSE map_concat(suppressions, MAP {{'{key}': '1'}}) END"


FLAG_MAILABLE_SQL = f"SELECT campaign_id, uid, can_mail FROM {_FLAGGED_2220}"

RESET_ATTRIBUTES_SQL = f"""SELECT campaign_id, uid, MAP {{}}::MAP(VARCHAR, VARCHAR) AS attributes, suppressions,
    treatment, offer FROM {_AUD.format(c=2220)}"""

RESET_TREATMENTS_SQL = f"""SELECT campaign_id, uid, NULL::VARCHAR AS treatment, offer, can_mail
    FROM {_AUD.format(c=2219)}"""

ACTIVE_CATALOG_SQL = f"SELECT product_id, name, product_level, is_backend FROM {_CATALOG}"

TAG_SINGLE_PRODUCT_SQL = f"""SELECT a.campaign_id, a.uid, COALESCE(s.single_product, 0) AS single_product
    FROM {_AUD.format(c=2220)} a LEFT JOIN {_SINGLE} s USING (uid)"""

TAG_MULTI_PRODUCT_SQL = f"""SELECT a.campaign_id, a.uid, CASE WHEN m.n >= 2 THEN 1 ELSE 0 END AS multi_product
    FROM {_AUD.format(c=2220)} a LEFT JOIN (
      SELECT s.uid, count(DISTINCT s.product_id) AS n FROM subscription s
      JOIN {_CATALOG} c ON c.product_id = s.product_id AND c.is_backend = 0
      WHERE s.status = 1 GROUP BY s.uid) m USING (uid)"""

SUPPRESS_BY_REASON_SQL = f"""SELECT campaign_id, uid,
    CASE WHEN hit THEN 0 ELSE can_mail END AS can_mail,
    CASE WHEN hit THEN {_add('Former_Status')} ELSE suppressions END AS suppressions
    FROM (SELECT *, (lower(trim(member_status)) = 'former' AND can_mail = 1) IS TRUE AS hit FROM {_FLAGGED_2220})"""

_FEEDBACK = """(SELECT DISTINCT l.uid FROM link_click l JOIN issue i USING (issue_id)
    WHERE l.url LIKE '%mood=sad%' AND i.issue_name LIKE 'PR-%' AND i.subject IS NOT NULL
      AND split_part(i.issue_name, '-', 4) IN
          (SELECT split_part(email_name, '_', 1) FROM campaign WHERE campaign_id IN (2218, 2219)))"""

SUPPRESS_NEGATIVE_FEEDBACK_SQL = f"""SELECT campaign_id, uid,
    CASE WHEN hit THEN 0 ELSE can_mail END AS can_mail,
    CASE WHEN hit THEN 'Holdout_NegativeFeedback' ELSE treatment END AS treatment,
    CASE WHEN hit THEN {_add('NegativeFeedback')} ELSE suppressions END AS suppressions
    FROM (SELECT a.*, (f.uid IS NOT NULL AND a.can_mail = 1) IS TRUE AS hit
          FROM {_FLAGGED_2220} a LEFT JOIN {_FEEDBACK} f USING (uid))"""

TAG_RECENT_CLICKS_SQL = f"""SELECT a.campaign_id, a.uid, COALESCE(c.n, 0) AS clicks_90
    FROM {_AUD.format(c=2220)} a LEFT JOIN (
      SELECT uid, count(*) AS n FROM (SELECT DISTINCT * FROM email_send
        WHERE clicked >= 1 AND sent_at >= TIMESTAMP '2024-10-08 00:00:00'
          AND issue_id IN (SELECT issue_id FROM issue)) GROUP BY uid) c USING (uid)"""

TAG_RECENT_VISITS_SQL = f"""SELECT a.campaign_id, a.uid, COALESCE(v.n, 0) AS visits_60
    FROM {_AUD.format(c=2220)} a LEFT JOIN (
      SELECT uid, count(DISTINCT visit_id) AS n FROM web_visit
      WHERE uid IS NOT NULL AND starts_with(lower(url), 'https://premium.example-research.com/')
        AND occurred_at >= TIMESTAMP '2024-11-07 00:00:00' GROUP BY uid) v USING (uid)"""

_RECENT_SUB = "(SELECT DISTINCT uid FROM subscription WHERE status = 1 AND start_date >= DATE '2024-07-06')"

TAG_RECENT_SUBSCRIPTION_SQL = f"""SELECT a.campaign_id, a.uid, CASE WHEN r.uid IS NULL THEN 0 ELSE 1 END AS recent_sub_6m
    FROM {_AUD.format(c=2220)} a LEFT JOIN {_RECENT_SUB} r USING (uid)"""

_NEW_MEMBERS = f"""(SELECT a.* REPLACE (CASE WHEN hit THEN 0 ELSE a.can_mail END AS can_mail,
        CASE WHEN hit THEN {_add('New_Member_14d')} ELSE a.suppressions END AS suppressions),
        COALESCE(s.single_product, 0) AS single_product
    FROM (SELECT f.*, (f.can_mail = 1 AND s.single_product = 1 AND n.uid IS NOT NULL) IS TRUE AS hit
          FROM {_FLAGGED_2220} f LEFT JOIN {_SINGLE} s USING (uid)
          LEFT JOIN (SELECT DISTINCT uid FROM subscription WHERE status = 1 AND start_date >= DATE '2024-12-23') n
          USING (uid)) a
    LEFT JOIN {_SINGLE} s USING (uid))"""

SUPPRESS_NEW_MEMBERS_SQL = f"SELECT campaign_id, uid, can_mail, suppressions FROM {_NEW_MEMBERS}"

_TIER = """(SELECT uid, max(product_id) AS top FROM subscription
    WHERE status = 1 AND product_id IN (1021, 1022, 1023, 1024) GROUP BY uid)"""
_TIERED = f"""(SELECT f.* REPLACE (
      CASE WHEN f.can_mail = 1 AND f.treatment IS NULL AND t.top IS NOT NULL THEN
        CASE t.top WHEN 1021 THEN '(1) Level_1: Tier 1 Owners' WHEN 1022 THEN '(2) Level_2: Tier 2 Owners'
                   WHEN 1023 THEN '(3) Level_3: Tier 3 Owners' ELSE '(4) Level_4: Tier 4 Owners' END
        ELSE f.treatment END AS treatment,
      CASE WHEN f.can_mail = 1 AND f.treatment IS NULL AND t.top IS NOT NULL THEN
        CASE t.top WHEN 1021 THEN 'Offer_T2' WHEN 1022 THEN 'Offer_T3' WHEN 1023 THEN 'Offer_T4'
                   ELSE 'Offer_Portfolio' END
        ELSE f.offer END AS offer)
    FROM {_FLAGGED_2220} f LEFT JOIN {_TIER} t USING (uid))"""

ASSIGN_TIERS_SQL = f"SELECT campaign_id, uid, treatment, offer FROM {_TIERED}"

_DEFAULTS = f"""(SELECT * REPLACE (
      CASE WHEN treatment = '(1) Level 1: Unengaged_Kept' OR (can_mail = 1 AND treatment IS NULL) THEN 'Offer_Entry'
           ELSE offer END AS offer,
      CASE WHEN can_mail = 1 AND treatment IS NULL THEN '(0) Level_0: No Subscription' ELSE treatment END AS treatment),
      CASE WHEN can_mail = 1 AND treatment IS NULL THEN 1 ELSE 0 END AS no_subscription
    FROM {_TIERED})"""

ASSIGN_DEFAULT_OFFERS_SQL = f"SELECT campaign_id, uid, treatment, offer, no_subscription FROM {_DEFAULTS}"

_CREDIT = """(SELECT s.uid, s.subscription_id, s.product_id, p.period_id, p.net_paid,
        date_diff('day', p.period_start, p.period_end) AS total_days,
        date_diff('day', greatest(p.period_start, DATE '2025-01-06'), p.period_end) AS days_left,
        round(p.net_paid * date_diff('day', greatest(p.period_start, DATE '2025-01-06'), p.period_end)
              / date_diff('day', p.period_start, p.period_end), 2)::DECIMAL(28, 2) AS credit
    FROM (SELECT period_id, subscription_id, period_start, period_end,
            sum(CASE WHEN type IN (2, 3) THEN amount WHEN type IN (4, 8) THEN -amount END)::DECIMAL(28, 2) AS net_paid
          FROM (SELECT DISTINCT * FROM billing_item)
          WHERE item_active = 1 AND period_end > DATE '2025-01-06' AND period_start <> period_end
          GROUP BY ALL) p
    JOIN subscription s ON s.subscription_id = p.subscription_id
    WHERE s.status = 1 AND s.end_date > DATE '2025-01-06')"""

PRORATED_CREDIT_SQL = f"SELECT * FROM {_CREDIT}"

_MEMBER_CREDIT = f"""(SELECT uid, sum(credit)::DECIMAL(28, 2) AS credits FROM {_CREDIT}
    WHERE product_id IN (SELECT unnest(component_ids) FROM product WHERE product_id = 1040 AND is_active = 1)
      AND product_id <> 1040 GROUP BY uid)"""

UPGRADE_CREDIT_SQL = f"""SELECT f.campaign_id, f.uid, m.credits FROM {_FLAGGED_2220} f JOIN {_MEMBER_CREDIT} m USING (uid)
    WHERE f.can_mail = 1"""

APPLY_CREDIT_RULES_SQL = f"""WITH base AS (
      SELECT d.*, CASE WHEN d.can_mail = 1 THEN m.credits END AS credits
      FROM {_DEFAULTS} d LEFT JOIN {_MEMBER_CREDIT} m USING (uid)),
    r1 AS (SELECT * REPLACE (CASE WHEN hit THEN 0 ELSE can_mail END AS can_mail,
                             CASE WHEN hit THEN {_add('Supercreditors')} ELSE suppressions END AS suppressions)
           FROM (SELECT *, (can_mail = 1 AND credits >= 2993) IS TRUE AS hit FROM base)),
    r2 AS (SELECT *, (can_mail = 1 AND treatment = '(2) Level_2: Tier 2 Owners' AND credits >= 1298) IS TRUE AS l2,
                     (can_mail = 1 AND (treatment LIKE '%Level_1%' OR treatment LIKE '%Level_0%')
                      AND credits >= 355) IS TRUE AS l1 FROM r1)
    SELECT campaign_id, uid, can_mail, treatment,
      CASE WHEN l2 THEN 'Offer_Portfolio' WHEN l1 THEN 'Offer_T4' ELSE offer END AS offer,
      CASE WHEN l2 THEN 'L2_Supercreditors' WHEN l1 THEN 'L1_Supercreditors' END AS credit_tag,
      suppressions FROM r2"""

SUPPRESS_PRIOR_BUYERS_SQL = f"""SELECT campaign_id, uid, CASE WHEN hit THEN 0 ELSE can_mail END AS can_mail,
    CASE WHEN hit THEN {_add('Prior_Buyer')} ELSE suppressions END AS suppressions
    FROM (SELECT t.*, (t.can_mail = 1 AND t.treatment = '(4) Level_4: Tier 4 Owners' AND b.uid IS NOT NULL) IS TRUE AS hit
          FROM {_TIERED} t LEFT JOIN (SELECT DISTINCT deliver_to_uid AS uid FROM order_line
                                     WHERE campaign_key = 'ScoutNov24' AND orders > 0) b USING (uid))"""

STAMP_INTERACTION_SQL = f"""SELECT campaign_id, uid,
    CASE WHEN can_mail = 1 AND treatment IS NOT NULL THEN 333420000 ELSE interaction_id END AS interaction_id
    FROM {_FLAGGED_2220}"""

_NOT_SINGLE = f"""(SELECT f.* REPLACE (CASE WHEN COALESCE(s.single_product, 0) = 0 THEN 0 ELSE f.can_mail END AS can_mail,
        CASE WHEN COALESCE(s.single_product, 0) = 0 THEN {_add('Not_Single_Product').replace('suppressions', 'f.suppressions')}
             ELSE f.suppressions END AS suppressions)
    FROM {_FLAGGED_2220} f LEFT JOIN {_SINGLE} s USING (uid))"""

SUPPRESS_NOT_SINGLE_SQL = f"SELECT campaign_id, uid, can_mail, suppressions FROM {_NOT_SINGLE}"

_OPTED = "(SELECT DISTINCT uid FROM audience WHERE list_contains(opt_out_iids, 333420000))"


def _opt_out(src: str) -> str:
    return f"""(SELECT a.* REPLACE (CASE WHEN o.uid IS NOT NULL THEN 0 ELSE a.can_mail END AS can_mail,
        CASE WHEN o.uid IS NOT NULL THEN {_add('Opted_Out').replace('suppressions', 'a.suppressions')}
             ELSE a.suppressions END AS suppressions)
    FROM {src} a LEFT JOIN {_OPTED} o USING (uid))"""


SUPPRESS_OPT_OUTS_SQL = f"SELECT campaign_id, uid, can_mail, suppressions FROM {_opt_out(_FLAGGED_2220)}"

_SENDS = """(SELECT e.uid, count(DISTINCT i.issue_name) AS n FROM email_send e JOIN issue i USING (issue_id)
    WHERE lower(split_part(i.issue_name, '-', 4)) = 'scout' GROUP BY e.uid)"""


def _history(src: str) -> str:
    return f"""(SELECT a.*, COALESCE(s.n, 0) AS send_count FROM {src} a LEFT JOIN {_SENDS} s USING (uid)
    WHERE a.can_mail = 1)"""


TAG_SEND_HISTORY_SQL = f"""SELECT campaign_id, uid, send_count, CASE WHEN send_count >= 1 THEN '2+' ELSE '1st' END AS send_label
    FROM {_history(_FLAGGED_2220)}"""

TREAT_BY_SEND_COUNT_SQL = f"""SELECT campaign_id, uid, send_count,
    CASE WHEN treatment IS NULL AND send_count = 0 THEN '1st_Mailing'
         WHEN treatment IS NULL AND send_count = 1 THEN '2nd_Mailing' ELSE treatment END AS treatment
    FROM {_history(_FLAGGED_2220)}"""

_LATEST = "(SELECT DISTINCT * FROM model_score WHERE scored_at = (SELECT max(scored_at) FROM model_score))"

LATEST_SCORES_SQL = f"SELECT score_id, uid, scored_at, value FROM {_LATEST}"

TARGET_TOP_DECILES_SQL = f"""WITH pool AS (
      SELECT h.campaign_id, h.uid, s.value FROM {_history(_opt_out(_NOT_SINGLE))} h
      JOIN (SELECT uid, max(value) AS value FROM {_LATEST} GROUP BY uid) s USING (uid)
      WHERE h.treatment IS NULL AND h.send_count >= 2),
    tiled AS (SELECT *, ntile(10) OVER (ORDER BY value DESC NULLS LAST, uid) AS tile FROM pool)
    SELECT campaign_id, uid, value, tile::INTEGER AS tile,
      CASE WHEN tile <= 4 THEN 'Top_Deciles_Mailed' END AS treatment FROM tiled"""

ATTACH_SCORES_SQL = f"""SELECT a.campaign_id, a.uid, s.score_id, s.value AS score
    FROM {_AUD.format(c=2220)} a JOIN {_LATEST} s USING (uid)"""

CLOSE_UNTREATED_SQL = f"""SELECT campaign_id, uid, CASE WHEN can_mail = 1 AND treatment IS NULL THEN 0 ELSE can_mail END AS can_mail,
    treatment FROM {_FLAGGED_2220}"""

SUPPRESS_PRODUCT_OWNERS_SQL = f"""SELECT campaign_id, uid, CASE WHEN hit THEN 0 ELSE can_mail END AS can_mail,
    CASE WHEN hit THEN {_add('Owns_Product')} ELSE suppressions END AS suppressions
    FROM (SELECT *, (can_mail = 1 AND product_access['p1040'] = 'true') IS TRUE AS hit FROM {_FLAGGED_2220})"""

SUPPRESS_UNSCORED_SQL = f"""SELECT campaign_id, uid, CASE WHEN hit THEN 0 ELSE can_mail END AS can_mail,
    CASE WHEN hit THEN 'Unscored' ELSE treatment END AS treatment,
    CASE WHEN hit THEN {_add('Unscored')} ELSE suppressions END AS suppressions
    FROM (SELECT *, (can_mail = 1 AND cardinality(suppressions) = 0 AND offer IS NULL) IS TRUE AS hit
          FROM {_FLAGGED_2220})"""

TIER_OVERLAP_SQL = """SELECT uid, count(DISTINCT product_id) AS active_products,
    max(CASE WHEN product_id IN (1021, 1022, 1023, 1024) THEN product_id END) AS top_tier
    FROM subscription WHERE status = 1 GROUP BY uid
    HAVING top_tier IS NOT NULL AND count(DISTINCT product_id) >= 2"""

COUNTS_BY_PRODUCT_LEVEL_SQL = f"""SELECT f.can_mail, p.product_level, count(*) AS subscriptions
    FROM {_FLAGGED_2220} f JOIN subscription s ON s.uid = f.uid AND s.status = 1
    JOIN product p ON p.product_id = s.product_id AND p.product_level IS NOT NULL GROUP BY ALL"""

ENGAGEMENT_FEATURE_TABLE_SQL = f"""SELECT a.campaign_id, a.uid, COALESCE(s.single_product, 0) AS single_product,
    CASE WHEN m.n >= 2 THEN 1 ELSE 0 END AS multi_product, COALESCE(c.n, 0) AS clicks_90,
    COALESCE(v.n, 0) AS visits_60, CASE WHEN r.uid IS NULL THEN 0 ELSE 1 END AS recent_sub_6m,
    COALESCE(ap.n, 0) AS active_products, t.top AS top_tier
    FROM {_AUD.format(c=2220)} a
    LEFT JOIN {_SINGLE} s USING (uid)
    LEFT JOIN (SELECT s.uid, count(DISTINCT s.product_id) AS n FROM subscription s
               JOIN {_CATALOG} c ON c.product_id = s.product_id AND c.is_backend = 0
               WHERE s.status = 1 GROUP BY s.uid) m USING (uid)
    LEFT JOIN (SELECT uid, count(*) AS n FROM (SELECT DISTINCT * FROM email_send
               WHERE clicked >= 1 AND sent_at >= TIMESTAMP '2024-10-08 00:00:00'
                 AND issue_id IN (SELECT issue_id FROM issue)) GROUP BY uid) c USING (uid)
    LEFT JOIN (SELECT uid, count(DISTINCT visit_id) AS n FROM web_visit
               WHERE uid IS NOT NULL AND starts_with(lower(url), 'https://premium.example-research.com/')
                 AND occurred_at >= TIMESTAMP '2024-11-07 00:00:00' GROUP BY uid) v USING (uid)
    LEFT JOIN {_RECENT_SUB} r USING (uid)
    LEFT JOIN (SELECT uid, count(DISTINCT product_id) AS n FROM subscription WHERE status = 1 GROUP BY uid) ap USING (uid)
    LEFT JOIN {_TIER} t USING (uid)"""

EXPORT_BUYER_ACCOUNTS_SQL = """SELECT o.uid, a.account_id, o.net_orders FROM
    (SELECT deliver_to_uid AS uid, sum(orders) AS net_orders FROM order_line WHERE campaign_key = 'ScoutNov24'
     GROUP BY 1 HAVING sum(orders) > 0) o
    LEFT JOIN (SELECT uid, max(account_id) AS account_id FROM audience GROUP BY uid) a USING (uid)"""

LEDGER_REMOVALS_SQL = """WITH l AS (SELECT DISTINCT * FROM delivery_ledger),
    d AS (SELECT CAST(CAST(max(created_at) AS DATE) AS TIMESTAMP) AS d FROM l
          WHERE interaction_id = 333419000 AND add_or_remove = 1),
    b AS (SELECT max(id) + 1 AS b FROM l)
    SELECT DISTINCT (SELECT b FROM b) AS id, a.account_id, a.interaction_id, 0 AS add_or_remove,
      TIMESTAMP '2025-01-06 00:00:00' AS created_at, NULL::TIMESTAMP AS processed_at
    FROM l a WHERE a.interaction_id = 333419000 AND a.add_or_remove = 1 AND a.created_at >= (SELECT d FROM d)
      AND a.account_id NOT IN (SELECT account_id FROM l WHERE interaction_id = 333419000 AND add_or_remove = 0
                               AND created_at >= (SELECT d FROM d))"""

# --- captures and reports ----------------------------------------------------------------------

_CAPTURES = """(SELECT campaign_id, campaign_key, issue_id, issue_name, uid, capture_date,
        (date_diff('day', list_build_start, capture_date) + 1)::INTEGER AS days_since_lb_start FROM (
      SELECT c.campaign_id, c.campaign_key, c.list_build_start, e.issue_id, i.issue_name, e.uid,
             e.click_date AS capture_date,
             row_number() OVER (PARTITION BY c.campaign_id, e.uid ORDER BY e.click_date, e.issue_id) AS rn
      FROM email_send e JOIN issue i USING (issue_id)
      JOIN campaign c ON lower(split_part(i.issue_name, '-', 4)) = lower(c.email_name)
      WHERE e.send_date BETWEEN c.list_build_start AND c.end_date
        AND i.mailing_family IN ('premium-info', 'acquisition') AND i.subject IS NOT NULL
        AND i.issue_name LIKE 'PR-%' AND i.issue_name ILIKE '%lb%' AND e.clicked = 1
        AND EXISTS (SELECT 1 FROM link_click l WHERE l.issue_id = e.issue_id AND l.uid = e.uid
                    AND l.click_date = e.click_date AND map_contains(l.query_strings, 'lid')
                    AND lower(l.link_alias) LIKE 'link%'))
    WHERE rn = 1)"""

FIRST_CLICK_CAPTURE_SQL = f"SELECT * FROM {_CAPTURES}"

EMAIL_ORDER_ATTRIBUTION_SQL = """WITH c AS (SELECT * FROM campaign WHERE campaign_id = 2219),
    sends AS (SELECT DISTINCT e.send_date, e.issue_id, i.issue_name, i.subject, e.uid, e.opened, e.clicked
      FROM email_send e JOIN issue i USING (issue_id) JOIN c ON lower(split_part(i.issue_name, '-', 4)) = lower(c.email_name)
      WHERE e.send_date BETWEEN c.list_build_start AND c.end_date AND i.mailing_family IN ('premium-info', 'acquisition')
        AND i.subject IS NOT NULL AND i.issue_name LIKE '%PR-%'),
    src AS (SELECT DISTINCT issue_id, source_code FROM link_click
            WHERE source_code IS NOT NULL AND utm_campaign = 'campaign_mail'),
    o AS (SELECT deliver_to_uid, source_code, sum(orders) AS orders, sum(cash)::DECIMAL(28, 2) AS cash
          FROM order_line WHERE campaign_key = 'ScoutNov24' GROUP BY ALL)
    SELECT s.send_date, s.issue_id, s.issue_name, s.subject, s.uid, s.opened, s.clicked, src.source_code,
           o.orders, o.cash
    FROM sends s LEFT JOIN src USING (issue_id)
    LEFT JOIN o ON o.deliver_to_uid = s.uid AND o.source_code = src.source_code"""

_ROLES = """(SELECT r.role, c.campaign_id, c.campaign_key, c.email_name, c.list_build_start, c.start_date, c.end_date
    FROM (SELECT 'Main' AS role, campaign_id AS id FROM campaign WHERE campaign_id = 2219
          UNION ALL SELECT 'Comp1', comparison_id_1 FROM campaign WHERE campaign_id = 2219
          UNION ALL SELECT 'Comp2', comparison_id_2 FROM campaign WHERE campaign_id = 2219) r
    JOIN campaign c ON c.campaign_id = r.id)"""

COMPARISON_CAMPAIGNS_SQL = f"SELECT * FROM {_ROLES}"

_ROLE_MEMBERS = f"""(SELECT r.role, r.campaign_key, a.* FROM {_ROLES} r
    JOIN (SELECT DISTINCT ON (campaign_id, uid) * FROM audience) a USING (campaign_id))"""

CAPTURE_COMPARISON_SQL = f"""SELECT m.role, m.campaign_id, m.campaign_key, m.uid, m.treatment, m.offer, m.relationship_type,
    m.backend_count, m.frontend_count, m.percentile_group, m.recency_group, c.issue_id, c.capture_date,
    c.days_since_lb_start FROM {_ROLE_MEMBERS} m LEFT JOIN {_CAPTURES} c USING (campaign_id, uid)"""

ORDER_COMPARISON_SQL = f"""SELECT m.role, m.campaign_id, m.uid, m.treatment, m.offer, c.capture_date, o.order_item_id,
    o.ordered_at, o.sales_day, o.orders, o.cash, o.product_name, o.promotion_name, o.source_code,
    CASE WHEN m.role = 'Main' AND m.treatment LIKE '%Level_4%' AND lower(trim(m.member_status)) = 'former'
         THEN 'Former' ELSE m.attributes['Level'] END AS level
    FROM {_ROLE_MEMBERS} m
    LEFT JOIN (SELECT * FROM order_line WHERE description LIKE '%Window&%') o
      ON o.deliver_to_uid = m.uid AND o.campaign_key = m.campaign_key
    LEFT JOIN {_CAPTURES} c USING (campaign_id, uid)"""

_RECENT = "(SELECT * FROM campaign WHERE list_build_start >= DATE '2024-01-06' AND email_name <> 'Scout')"
_AUD_ALL = "(SELECT DISTINCT ON (campaign_id, uid) * FROM audience)"

CAPTURE_SUMMARY_SQL = f"""SELECT c.campaign_id, c.campaign_key, c.issue_id, c.uid, c.capture_date, c.days_since_lb_start,
    a.treatment, a.offer FROM {_CAPTURES} c JOIN {_AUD_ALL} a USING (campaign_id, uid)
    WHERE c.campaign_id IN (SELECT campaign_id FROM {_RECENT})"""

ORDER_SUMMARY_SQL = f"""SELECT r.campaign_id, o.order_item_id, o.deliver_to_uid AS uid, o.ordered_at, o.sales_day, o.orders,
    o.cash, o.description, o.source_code, a.treatment, a.offer
    FROM order_line o JOIN {_RECENT} r ON r.campaign_key = o.campaign_key
    JOIN {_AUD_ALL} a ON a.campaign_id = r.campaign_id AND a.uid = o.deliver_to_uid
    WHERE o.description ILIKE '%window%'"""

LIVE_CAMPAIGN_SALES_SQL = f"""SELECT o.deliver_to_uid AS uid, o.placed_by_uid, a.treatment, o.product_id, o.product_name,
    o.ordered_at, b.invoice_item_id, o.promotion_offer_id, o.promotion_name, o.unit_price, b.type_name,
    s.subscription_id, o.source_description, sum(b.amount_before_tax)::DECIMAL(28, 2) AS cash
    FROM order_line o JOIN (SELECT DISTINCT * FROM billing_item) b ON b.order_item_id = o.order_item_id
    LEFT JOIN subscription s ON s.product_id = o.product_id AND s.uid = o.deliver_to_uid
      AND s.start_date >= DATE '2024-12-07'
    LEFT JOIN {_AUD.format(c=2220)} a ON a.uid = o.deliver_to_uid
    WHERE CAST(o.ordered_at AS DATE) >= DATE '2024-12-07' AND o.promotion_name ILIKE '%window%'
      AND o.promotion_name NOT LIKE '%AOX%' AND b.type_name = 'Payment'
    GROUP BY ALL"""

COHORT_SALES_SQL = f"""WITH m AS (SELECT DISTINCT uid FROM {_AUD.format(c=2219)}
      WHERE attributes['Arm'] = 'Test' AND can_mail = 1 AND lower(trim(offer)) = 'offer_entry')
    SELECT product_name, description, sum(orders) AS orders, sum(cash)::DECIMAL(28, 2) AS cash,
           count(DISTINCT deliver_to_uid) AS buyers
    FROM order_line WHERE campaign_key = 'ScoutNov24' AND deliver_to_uid IN (SELECT uid FROM m) GROUP BY ALL"""

LAST_PRODUCT_OF_LAPSED_SQL = f"""WITH m AS (SELECT DISTINCT uid FROM {_AUD.format(c=2219)}
      WHERE treatment = 'Lower_Deciles_HeldOut'),
    s AS (SELECT * FROM subscription WHERE modified_at IS NOT NULL AND uid IN (SELECT uid FROM m)),
    last AS (SELECT s.* FROM s JOIN (SELECT uid, max(modified_at) AS mx FROM s GROUP BY uid) x
             ON x.uid = s.uid AND x.mx = s.modified_at)
    SELECT l.product_id, p.name, count(DISTINCT l.uid) AS members FROM last l
    LEFT JOIN product p USING (product_id) GROUP BY ALL"""

EMAIL_FUNNEL_SQL = """SELECT e.issue_id, e.send_date, i.issue_name, count(DISTINCT e.uid) AS recipients,
    count(DISTINCT CASE WHEN e.opened = 1 THEN e.uid END) AS openers,
    count(DISTINCT CASE WHEN e.clicked = 1 THEN e.uid END) AS clickers
    FROM email_send e LEFT JOIN issue i USING (issue_id) GROUP BY ALL"""

SEGMENT_COUNTS_SQL = """SELECT can_mail, treatment, offer, count(*) AS rows, count(DISTINCT uid) AS members
    FROM audience WHERE campaign_id = 2219 GROUP BY ALL"""

RECENT_CAMPAIGN_SIZES_SQL = """WITH c AS (SELECT * FROM campaign WHERE campaign_key LIKE 'Scout%'
      ORDER BY start_date DESC LIMIT 5)
    SELECT c.campaign_id, c.campaign_key, c.start_date, count(DISTINCT a.uid) AS members,
           c.campaign_id = 2219 AS is_current
    FROM c JOIN audience a ON a.campaign_id = c.campaign_id AND a.interaction_id IS NOT NULL GROUP BY ALL"""

AUDIENCE_TREND_SQL = """SELECT c.campaign_id, c.campaign_key, c.start_date,
    count(DISTINCT CASE WHEN a.can_mail = 1 THEN a.uid END) AS mailed,
    count(DISTINCT CASE WHEN a.can_mail = 1 AND NOT COALESCE(map_contains(a.attributes, 'Score'), false)
                        THEN a.uid END) AS unscored
    FROM campaign c LEFT JOIN audience a USING (campaign_id)
    WHERE c.email_name = 'Scout' AND c.start_date >= DATE '2024-01-01' GROUP BY ALL"""

MAILABLE_BY_STATUS_SQL = f"""SELECT member_status,
    CASE WHEN {_ELIGIBLE.replace('AND last_engaged', 'AND email_valid = 1 AND last_engaged')} THEN 'Y' ELSE 'N' END
      AS eligible,
    count(DISTINCT uid) AS members FROM audience WHERE campaign_id = 2220 GROUP BY ALL"""

SUPPRESSION_WATERFALL_SQL = f"""SELECT reason, count(DISTINCT uid) AS members FROM (
    SELECT uid, CASE {' '.join(f"WHEN {f} = 1 THEN '{f}'" for f in _FLAGS)}
      WHEN email_valid = 0 THEN 'email_valid'
      WHEN last_engaged IS NULL OR last_engaged < TIMESTAMP '2024-01-06 00:00:00' THEN 'inactive'
      {' '.join(f"WHEN map_contains(suppressions, '{k}') THEN '{k}'" for k in
                ('NegativeFeedback', 'New_Member_14d', 'Unengaged_HeldOut', 'Supercreditors', 'Prior_Buyer'))}
      ELSE to_json(map_from_entries(list_sort(map_entries(suppressions))))::VARCHAR END AS reason
    FROM {_AUD.format(c=2219)} WHERE can_mail = 0) GROUP BY reason"""

UNTREATED_AUDIT_SQL = f"""SELECT DISTINCT a.uid, s.score_id, s.value FROM audience a LEFT JOIN {_LATEST} s USING (uid)
    WHERE a.campaign_id = 2219 AND a.can_mail = 1 AND a.treatment IS NULL"""

NEVER_SENT_SQL = f"""SELECT campaign_id, uid FROM {_FLAGGED_2220} WHERE can_mail = 1 AND uid NOT IN (
    SELECT e.uid FROM email_send e JOIN issue i USING (issue_id) WHERE lower(split_part(i.issue_name, '-', 4)) = 'scout')"""

INSPECT_MEMBERS_SQL = """SELECT DISTINCT uid, can_mail, treatment, offer, interaction_id FROM audience
    WHERE campaign_id = 2219 AND attributes['Arm'] = 'Control' AND treatment = '2nd_Mailing'"""

CAPTURE_RATE_BY_TREATMENT_SQL = f"""SELECT a.campaign_id, a.treatment, a.offer, count(DISTINCT a.uid) AS members,
    count(DISTINCT c.uid) AS captures FROM {_AUD_ALL} a LEFT JOIN {_CAPTURES} c USING (campaign_id, uid)
    WHERE a.campaign_id IN (SELECT campaign_id FROM {_RECENT}) GROUP BY ALL"""

_BUYERS = "(SELECT DISTINCT deliver_to_uid AS uid FROM order_line WHERE campaign_key = 'ScoutNov24' AND orders > 0)"

AB_TEST_READOUT_SQL = f"""WITH m AS (SELECT uid, attributes['Arm'] AS arm FROM {_AUD.format(c=2219)}
      WHERE can_mail = 1 AND map_contains(attributes, 'Arm'))
    SELECT m.arm, count(*) AS members,
      count(*) FILTER (WHERE m.uid IN (SELECT uid FROM {_CAPTURES} WHERE campaign_id = 2219)) AS captures,
      count(*) FILTER (WHERE m.uid IN (SELECT uid FROM {_BUYERS})) AS buyers,
      (SELECT sum(o.cash) FROM order_line o JOIN m m2 ON o.deliver_to_uid = m2.uid
       WHERE o.campaign_key = 'ScoutNov24' AND m2.arm IS NOT DISTINCT FROM m.arm)::DECIMAL(28, 2) AS cash
    FROM m GROUP BY m.arm"""

SCORE_DECILE_RESPONSE_SQL = f"""WITH pool AS (
      SELECT a.uid, s.value FROM {_AUD.format(c=2219)} a
      JOIN (SELECT uid, max(value) AS value FROM {_LATEST} WHERE value IS NOT NULL GROUP BY uid) s USING (uid)),
    t AS (SELECT *, ntile(10) OVER (ORDER BY value DESC, uid) AS tile FROM pool)
    SELECT tile::INTEGER AS tile, count(*) AS members,
      count(*) FILTER (WHERE uid IN (SELECT uid FROM {_CAPTURES} WHERE campaign_id = 2219)) AS captures,
      count(*) FILTER (WHERE uid IN (SELECT uid FROM {_BUYERS})) AS buyers,
      min(value) AS min_value, max(value) AS max_value FROM t GROUP BY tile"""

HOLDOUT_LIFT_SQL = f"""WITH m AS (SELECT uid, CASE WHEN treatment = '(1) Level 1: Unengaged_Kept' THEN 'kept' ELSE 'held_out' END
        AS group_name FROM {_AUD.format(c=2219)}
      WHERE treatment IN ('(1) Level 1: Unengaged_Kept', 'Unengaged_HeldOut')),
    c AS (SELECT deliver_to_uid AS uid, sum(cash) AS cash FROM order_line WHERE campaign_key = 'ScoutNov24' GROUP BY 1)
    SELECT m.group_name, count(*) AS members, count(*) FILTER (WHERE m.uid IN (SELECT uid FROM {_BUYERS})) AS buyers,
      COALESCE(sum(c.cash), 0)::DECIMAL(28, 2) AS cash,
      (count(*) FILTER (WHERE m.uid IN (SELECT uid FROM {_BUYERS})))::DOUBLE / count(*) AS buyer_rate
    FROM m LEFT JOIN c USING (uid) GROUP BY m.group_name"""

CAMPAIGN_SCORECARD_SQL = f"""SELECT c.campaign_id, c.campaign_key, c.comparison_id_1, c.comparison_id_2,
    COALESCE(a.audience, 0) AS audience, COALESCE(a.mailed, 0) AS mailed, COALESCE(k.captures, 0) AS captures,
    COALESCE(o.orders, 0) AS orders, COALESCE(o.cash, 0)::DECIMAL(28, 2) AS cash, COALESCE(o.buyers, 0) AS buyers
    FROM campaign c
    LEFT JOIN (SELECT campaign_id, count(DISTINCT uid) AS audience,
                      count(DISTINCT CASE WHEN can_mail = 1 THEN uid END) AS mailed FROM audience GROUP BY 1) a
      USING (campaign_id)
    LEFT JOIN (SELECT campaign_id, count(*) AS captures FROM {_CAPTURES} GROUP BY 1) k USING (campaign_id)
    LEFT JOIN (SELECT campaign_key, sum(orders) AS orders, sum(cash) AS cash,
                      count(DISTINCT CASE WHEN orders > 0 THEN deliver_to_uid END) AS buyers
               FROM order_line WHERE campaign_key IS NOT NULL GROUP BY 1) o USING (campaign_key)"""

CAPTURE_CURVE_SQL = f"""SELECT campaign_id, days_since_lb_start, count(*) AS captures,
    sum(count(*)) OVER (PARTITION BY campaign_id ORDER BY days_since_lb_start)::BIGINT AS cumulative
    FROM {_CAPTURES} GROUP BY campaign_id, days_since_lb_start"""

SALES_CURVE_SQL = """SELECT campaign_key, sales_day, sum(orders) AS orders, sum(cash)::DECIMAL(28, 2) AS cash,
    sum(sum(orders)) OVER (PARTITION BY campaign_key ORDER BY sales_day)::BIGINT AS cum_orders,
    sum(sum(cash)) OVER (PARTITION BY campaign_key ORDER BY sales_day)::DECIMAL(28, 2) AS cum_cash
    FROM order_line WHERE campaign_key IS NOT NULL AND sales_day IS NOT NULL GROUP BY campaign_key, sales_day"""

COMPARISON_CAPTURE_CURVE_SQL = f"""WITH cc AS ({CAPTURE_COMPARISON_SQL}),
    days AS (SELECT unnest(range(1, 61))::INTEGER AS day)
    SELECT *, CASE WHEN members > 0 THEN cumulative::DOUBLE / members END AS rate FROM (
      SELECT r.role, d.day, r.campaign_id, (SELECT count(*) FROM cc WHERE cc.role = r.role) AS members,
        (SELECT count(*) FROM cc WHERE cc.role = r.role AND cc.days_since_lb_start <= d.day) AS cumulative
      FROM {_ROLES} r, days d)"""

VALIDATE_AUDIENCE_SNAPSHOT_SQL = f"""WITH k AS (
      SELECT campaign_id, uid, count(*) AS n,
        count(DISTINCT md5(CAST(struct_pack(can_mail, treatment, offer, interaction_id, member_status, last_engaged,
          account_guid, account_id, {', '.join(_FLAGS)}, email_valid,
          a := to_json(map_from_entries(list_sort(map_entries(attributes)))),
          s := to_json(map_from_entries(list_sort(map_entries(suppressions)))),
          p := to_json(map_from_entries(list_sort(map_entries(product_access)))),
          relationship_type, backend_count, frontend_count, percentile_group, recency_group, opt_out_iids) AS VARCHAR)))
          AS versions,
        bool_or({' OR '.join(f + ' IS NULL' for f in _FLAGS)} OR email_valid IS NULL) AS null_flag,
        bool_or({' OR '.join(f + ' NOT IN (0, 1)' for f in _FLAGS)} OR email_valid NOT IN (0, 1)) AS bad_flag,
        bool_or(suppressions IS NULL) AS null_suppressions, bool_or(last_engaged IS NULL) AS null_last_engaged,
        bool_or(can_mail IS NULL OR can_mail NOT IN (0, 1)) AS bad_can_mail
      FROM audience GROUP BY campaign_id, uid)
    SELECT campaign_id, uid, 'repeated_row' AS problem FROM k WHERE n > 1 AND versions = 1
    UNION ALL SELECT campaign_id, uid, 'conflicting_rows' FROM k WHERE versions > 1
    UNION ALL SELECT campaign_id, uid, 'null_flag' FROM k WHERE null_flag
    UNION ALL SELECT campaign_id, uid, 'bad_flag' FROM k WHERE bad_flag
    UNION ALL SELECT campaign_id, uid, 'null_suppressions' FROM k WHERE null_suppressions
    UNION ALL SELECT campaign_id, uid, 'null_last_engaged' FROM k WHERE null_last_engaged
    UNION ALL SELECT campaign_id, uid, 'bad_can_mail' FROM k WHERE bad_can_mail"""

ORDER_RATE_BY_TREATMENT_SQL = f"""WITH a AS (SELECT a.campaign_id, c.campaign_key, a.uid, a.treatment, a.offer
      FROM {_AUD_ALL} a JOIN {_RECENT} c USING (campaign_id)),
    o AS (SELECT campaign_key, deliver_to_uid AS uid, sum(orders) AS orders, sum(cash) AS cash,
                 max(CASE WHEN orders > 0 THEN 1 ELSE 0 END) AS bought
          FROM order_line GROUP BY ALL)
    SELECT a.campaign_id, a.treatment, a.offer, count(*) AS members, count(*) FILTER (WHERE o.bought = 1) AS buyers,
      COALESCE(sum(o.orders), 0) AS orders, COALESCE(sum(o.cash), 0)::DECIMAL(28, 2) AS cash
    FROM a LEFT JOIN o ON o.campaign_key = a.campaign_key AND o.uid = a.uid GROUP BY ALL"""

CAPTURE_TO_ORDER_FUNNEL_SQL = f"""WITH b AS (SELECT DISTINCT c.campaign_id, o.deliver_to_uid AS uid FROM order_line o
      JOIN campaign c ON c.campaign_key = o.campaign_key WHERE o.orders > 0),
    k AS (SELECT campaign_id, uid FROM {_CAPTURES})
    SELECT c.campaign_id, c.campaign_key, count(a.uid) AS members,
      count(a.uid) FILTER (WHERE a.can_mail = 1) AS mailed,
      count(a.uid) FILTER (WHERE k.uid IS NOT NULL) AS captured,
      count(a.uid) FILTER (WHERE k.uid IS NOT NULL AND b.uid IS NOT NULL) AS captured_buyers,
      count(a.uid) FILTER (WHERE k.uid IS NULL AND b.uid IS NOT NULL) AS uncaptured_buyers
    FROM campaign c LEFT JOIN {_AUD_ALL} a USING (campaign_id)
    LEFT JOIN k ON k.campaign_id = a.campaign_id AND k.uid = a.uid
    LEFT JOIN b ON b.campaign_id = a.campaign_id AND b.uid = a.uid GROUP BY ALL"""

SEND_FREQUENCY_SQL = f"""SELECT COALESCE(s.n, 0) AS sends, count(*) AS members
    FROM (SELECT DISTINCT uid FROM {_AUD.format(c=2220)}) a
    LEFT JOIN (SELECT uid, count(*) AS n FROM (SELECT DISTINCT * FROM email_send
               WHERE sent_at >= TIMESTAMP '2024-12-07 00:00:00' AND sent_at < TIMESTAMP '2025-01-06 00:00:00')
               GROUP BY uid) s USING (uid)
    GROUP BY 1"""

SUPPRESS_EXTERNAL_OPT_OUTS_SQL = f"""WITH x AS (
      SELECT DISTINCT m.uid FROM contact c JOIN member_email m ON lower(trim(c.email)) = lower(trim(m.email))
      WHERE lower(trim(c.never_mail)) NOT IN ('', 'false', 'no', '0')
         OR lower(trim(c.email_opt_out)) NOT IN ('', 'false', 'no', '0'))
    SELECT campaign_id, uid, CASE WHEN hit THEN 0 ELSE can_mail END AS can_mail,
      CASE WHEN hit THEN {_add('External_Opt_Out')} ELSE suppressions END AS suppressions
    FROM (SELECT a.*, (x.uid IS NOT NULL AND a.can_mail = 1) IS TRUE AS hit FROM {_FLAGGED_2220} a LEFT JOIN x USING (uid))"""

_MAILED = """(SELECT i.issue_id, c.campaign_id, c.campaign_key, c.list_build_start, c.end_date FROM issue i
    JOIN campaign c ON lower(split_part(i.issue_name, '-', 4)) = lower(c.email_name)
    WHERE i.mailing_family IN ('premium-info', 'acquisition') AND i.subject IS NOT NULL AND i.issue_name LIKE '%PR-%')"""

LAST_CLICK_ORDERS_SQL = f"""WITH k AS (
      SELECT DISTINCT m.campaign_key, l.uid, l.click_id, l.issue_id, l.clicked_at
      FROM link_click l JOIN {_MAILED} m USING (issue_id) WHERE l.click_date >= m.list_build_start)
    SELECT o.order_item_id, o.campaign_key, o.deliver_to_uid AS uid, o.ordered_at, k.click_id, k.issue_id, k.clicked_at,
      o.orders, o.cash
    FROM order_line o LEFT JOIN k ON k.campaign_key = o.campaign_key AND k.uid = o.deliver_to_uid AND k.clicked_at <= o.ordered_at
    WHERE o.campaign_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o.order_item_id ORDER BY k.clicked_at DESC NULLS LAST, k.click_id) = 1"""

CAMPAIGN_HISTORY_SQL = f"""WITH s AS (
      SELECT m.campaign_id, e.uid, count(*) AS emails, count(*) FILTER (WHERE e.opened = 1) AS opened,
        count(*) FILTER (WHERE e.clicked >= 1) AS clicked
      FROM (SELECT DISTINCT * FROM email_send) e JOIN {_MAILED} m
        ON m.issue_id = e.issue_id AND e.send_date BETWEEN m.list_build_start AND m.end_date GROUP BY ALL),
    o AS (SELECT c.campaign_id, l.deliver_to_uid AS uid, sum(l.orders) AS orders, sum(l.cash) AS cash
      FROM order_line l JOIN campaign c USING (campaign_key) GROUP BY ALL)
    SELECT a.campaign_id, a.uid, a.can_mail, a.treatment, a.offer, a.attributes['Arm'] AS arm,
      COALESCE(s.emails, 0) AS emails, COALESCE(s.opened, 0) AS opened, COALESCE(s.clicked, 0) AS clicked,
      f.capture_date, COALESCE(o.orders, 0) AS orders, COALESCE(o.cash, 0) AS cash
    FROM (SELECT DISTINCT ON (campaign_id, uid) * FROM audience) a LEFT JOIN s USING (campaign_id, uid)
    LEFT JOIN ({FIRST_CLICK_CAPTURE_SQL}) f USING (campaign_id, uid) LEFT JOIN o USING (campaign_id, uid)"""

DELIVERY_RECONCILIATION_SQL = """WITH l AS (SELECT * FROM delivery_ledger WHERE interaction_id = 333419000),
    due AS (SELECT DISTINCT account_id FROM audience WHERE campaign_id = 2219 AND can_mail = 1 AND interaction_id = 333419000),
    added AS (SELECT account_id, max(created_at) AS at FROM l WHERE add_or_remove = 1 GROUP BY 1),
    enrolled AS (SELECT account_id FROM added WHERE NOT EXISTS (
      SELECT 1 FROM l WHERE l.account_id = added.account_id AND add_or_remove = 0 AND created_at > added.at))
    SELECT account_id, CASE WHEN e.account_id IS NULL THEN 'missing' WHEN d.account_id IS NULL THEN 'unexpected' ELSE 'ok' END AS status,
      CASE WHEN EXISTS (SELECT 1 FROM l WHERE l.account_id = COALESCE(d.account_id, e.account_id) AND processed_at IS NULL
        AND created_at = (SELECT max(created_at) FROM l m WHERE m.account_id = l.account_id)) THEN 1 ELSE 0 END AS pending
    FROM due d FULL JOIN enrolled e USING (account_id)"""

_REASON = f"""CASE {' '.join(f"WHEN {f} = 1 THEN '{f}'" for f in _FLAGS)} WHEN email_valid = 0 THEN 'email_valid'
      WHEN last_engaged IS NULL OR last_engaged < list_build_start - INTERVAL 1 YEAR THEN 'inactive'
      {' '.join(f"WHEN map_contains(suppressions, '{k}') THEN '{k}'" for k in
                ('NegativeFeedback', 'New_Member_14d', 'Unengaged_HeldOut', 'Supercreditors', 'Prior_Buyer'))}
      ELSE to_json(map_from_entries(list_sort(map_entries(suppressions))))::VARCHAR END"""

AUDIENCE_FLOW_SQL = f"""WITH p AS (
      SELECT c.campaign_id, b.campaign_id AS previous_id FROM campaign c
      JOIN campaign b ON lower(b.email_name) = lower(c.email_name) AND b.start_date < c.start_date
      QUALIFY row_number() OVER (PARTITION BY c.campaign_id ORDER BY b.start_date DESC, b.campaign_id DESC) = 1),
    a AS (SELECT campaign_id, uid, can_mail, {_REASON} AS reason FROM {_AUD_ALL} JOIN campaign USING (campaign_id)),
    x AS (SELECT p.*, n.uid, n.can_mail AS now, n.reason AS now_reason FROM p JOIN a n USING (campaign_id)),
    y AS (SELECT p.*, o.uid, o.can_mail AS old, o.reason AS old_reason FROM p JOIN a o ON o.campaign_id = p.previous_id),
    f AS (SELECT *, COALESCE(now, 0) = 1 AS n, COALESCE(old, 0) = 1 AS o FROM x FULL JOIN y USING (campaign_id, previous_id, uid))
    SELECT campaign_id, previous_id, CASE WHEN n AND o THEN 'kept' WHEN o THEN 'lost' ELSE 'gained' END AS change,
      CASE WHEN n AND o THEN NULL WHEN o AND now IS NULL OR n AND old IS NULL THEN 'absent' WHEN o THEN now_reason
        ELSE old_reason END AS reason, count(*) AS members
    FROM f WHERE n OR o GROUP BY ALL"""

PERSON_GROUPS_SQL = """WITH RECURSIVE e AS (SELECT DISTINCT uid, lower(trim(email)) AS address FROM member_email WHERE trim(email) <> ''),
    l AS (SELECT DISTINCT x.uid AS a, y.uid AS b FROM e x JOIN e y USING (address)),
    reached AS (SELECT uid, uid AS other FROM member_email UNION SELECT r.uid, l.b FROM reached r JOIN l ON l.a = r.other)
    SELECT uid, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY uid"""

PROVIDER_DELIVERABILITY_SQL = """WITH s AS (SELECT *, row_number() OVER () AS n FROM (SELECT DISTINCT * FROM email_send)),
    m AS (SELECT DISTINCT * FROM member_email WHERE email LIKE '%@%'),
    a AS (SELECT s.*, lower(trim(regexp_extract(m.email, '[^@]*$'))) AS domain FROM s LEFT JOIN m USING (uid)
      QUALIFY row_number() OVER (PARTITION BY n ORDER BY (m.added_at <= s.sent_at) DESC,
        CASE WHEN m.added_at <= s.sent_at THEN m.added_at END DESC, m.added_at, m.member_email_id) = 1),
    w AS (SELECT domain, date_trunc('week', sent_at)::DATE AS week, count(*) AS sends, count(*) FILTER (WHERE opened = 1) AS opened,
      count(*) FILTER (WHERE clicked >= 1) AS clicked FROM a GROUP BY ALL)
    SELECT w.*, COALESCE(sum(b.sends), 0)::BIGINT AS earlier_sends, COALESCE(sum(b.opened), 0)::BIGINT AS earlier_opened
    FROM w LEFT JOIN w b ON b.domain IS NOT DISTINCT FROM w.domain AND b.week BETWEEN w.week - 28 AND w.week - 1 GROUP BY ALL"""

CAMPAIGN_SUBSCRIPTION_VALUE_SQL = """WITH b AS (SELECT DISTINCT * FROM billing_item),
    f AS (SELECT b.subscription_id, o.ordered_at, o.campaign_key FROM b JOIN order_line o USING (order_item_id) WHERE o.orders > 0
      QUALIFY row_number() OVER (PARTITION BY b.subscription_id ORDER BY o.ordered_at, o.order_item_id) = 1),
    x AS (SELECT f.campaign_key, b.*, datediff('month', f.ordered_at, b.created_at) AS month FROM f JOIN b USING (subscription_id)
      WHERE b.created_at >= f.ordered_at AND b.type IN (2, 3, 4, 8)),
    y AS (SELECT campaign_key, month, count(DISTINCT CASE WHEN type IN (2, 3) THEN subscription_id END) AS payers,
      COALESCE(sum(amount_before_tax) FILTER (WHERE type IN (2, 3)), 0) AS paid,
      COALESCE(sum(amount_before_tax) FILTER (WHERE type IN (4, 8)), 0) AS returned FROM x GROUP BY ALL)
    SELECT y.*, paid - returned AS net, (SELECT count(*) FROM f WHERE f.campaign_key IS NOT DISTINCT FROM y.campaign_key) AS sold FROM y"""

# Job name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    name[: -len("_SQL")].lower(): value for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}

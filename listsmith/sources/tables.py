"""Declared schemas and readers for the email-marketing warehouse.

Every table is read with an explicit schema, so a file whose columns drift fails
loudly instead of silently changing types. Ids are ``bigint``, flags 0/1 ``int``,
money ``decimal(18,2)`` and timestamps ``timestamp_ntz`` (UTC by convention).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FLAGS = ("top_product_sub", "excluded_country", "staff_email", "former_member", "never_mail",
          "bounced", "admin_blocked", "complained", "privacy_opt_out", "on_special_offers",
          "snoozed", "email_valid")

SCHEMAS: dict[str, str] = {
    "campaign": ("campaign_id bigint, campaign_key string, name string, email_name string, "
                 "list_build_start date, start_date date, end_date date, "
                 "comparison_id_1 bigint, comparison_id_2 bigint"),
    "issue": "issue_id bigint, issue_name string, subject string, mailing_family string",
    "product": ("product_id bigint, name string, product_type int, brand string, discontinued_on date, "
                "is_backend int, is_active int, product_level int, component_ids array<bigint>"),
    "audience": ("campaign_id bigint, uid bigint, can_mail int, treatment string, offer string, "
                 "interaction_id bigint, member_status string, last_engaged timestamp_ntz, "
                 "account_guid string, account_id bigint, "
                 + ", ".join(f"{f} int" for f in _FLAGS) + ", "
                 "attributes map<string,string>, suppressions map<string,string>, "
                 "product_access map<string,string>, relationship_type string, backend_count int, "
                 "frontend_count int, percentile_group string, recency_group string, "
                 "opt_out_iids array<bigint>"),
    "email_send": ("uid bigint, issue_id bigint, send_date date, sent_at timestamp_ntz, opened int, "
                   "clicked int, click_date date, loaded_at timestamp_ntz"),
    "link_click": ("click_id bigint, issue_id bigint, link_id bigint, uid bigint, click_date date, "
                   "clicked_at timestamp_ntz, url string, source_code string, utm_campaign string, "
                   "query_strings map<string,string>, link_alias string"),
    "web_visit": "visit_id bigint, uid bigint, url string, occurred_at timestamp_ntz",
    "subscription": ("subscription_id bigint, uid bigint, product_id bigint, status int, start_date date, "
                     "end_date date, modified_at timestamp_ntz"),
    "billing_item": ("transaction_item_id bigint, transaction_id bigint, subscription_id bigint, "
                     "period_id bigint, period_start date, period_end date, item_active int, "
                     "invoice_item_id bigint, order_item_id bigint, type int, type_name string, "
                     "amount decimal(18,2), amount_before_tax decimal(18,2), created_at timestamp_ntz"),
    "order_line": ("order_item_id bigint, order_id bigint, deliver_to_uid bigint, placed_by_uid bigint, "
                   "ordered_at timestamp_ntz, source_code string, source_description string, "
                   "promotion_offer_id bigint, promotion_id bigint, promotion_name string, "
                   "product_id bigint, product_name string, unit_price decimal(18,2), "
                   "campaign_key string, sales_day int, orders int, cash decimal(18,2), "
                   "description string, channel string"),
    "model_score": "score_id bigint, uid bigint, scored_at timestamp_ntz, value double",
    "member_email": "member_email_id bigint, uid bigint, email string, added_at timestamp_ntz",
    "contact": ("contact_id bigint, email string, never_mail string, email_opt_out string, "
                "updated_at timestamp_ntz"),
    "delivery_ledger": ("id bigint, account_id bigint, interaction_id bigint, add_or_remove int, "
                        "created_at timestamp_ntz, processed_at timestamp_ntz"),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schema_of(name)).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the warehouse tables of one folder: ``Tables(spark, path).audience``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def replace(self, name: str, df: DataFrame) -> "Tables":
        """The same tables with ``name`` served by ``df`` (for example a validated audience)."""
        other = Tables(self.spark, self.data_dir)
        other._cache = {**self._cache, name: df}
        return other


def register_views(spark: SparkSession, data_dir: str, names: tuple[str, ...] | None = None) -> list[str]:
    """Register the tables as temporary views, for ad hoc ``spark.sql`` with bound parameters.

    Example: ``spark.sql("SELECT count(*) FROM audience WHERE campaign_id = :c", args={"c": 2220})``.
    """
    registered = []
    for name in names or tuple(SCHEMAS):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered

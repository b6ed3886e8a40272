"""Report runners: each reads the shop's raw tables from a folder of Parquet
files named ``<table>.parquet`` and returns one report as a DataFrame.

Every runner has the signature ``(spark, tables_dir)``; the reporting date
comes from :func:`shopsignals.plans.settings.report_date`. Runners only
compose operators, so the returned DataFrame is one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.operators import (
    attribution,
    baskets,
    churn,
    cleaning,
    engagement,
    fraud,
    fraud_rings,
    models,
    orders,
    profile,
    recommendations,
    sales,
    sketches,
    spending,
    usage,
)
from shopsignals.plans.settings import report_date
from shopsignals.sources.quality import QUALITY_KEYS, quality_report
from shopsignals.sources.tables import load_folder_tables, read_parquet_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet_table(spark, folder, name)


# Spending ---------------------------------------------------------------

def customer_spending_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per customer over the trailing 365 days."""
    return spending.customer_spending(_t(spark, tables_dir, "shop_orders"), report_date(spark))


def top_spenders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten spenders of the last year in each country."""
    return spending.top_spenders(
        _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "customers"), report_date(spark)
    )


def top_spenders_matching_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten spenders per country for countries named 'United ...'."""
    return spending.top_spenders_matching(
        _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "customers"), as_of=report_date(spark)
    )


# Churn ------------------------------------------------------------------

def order_gaps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the customer's previous order date."""
    return churn.order_gaps(_t(spark, tables_dir, "shop_orders"))


def purchase_cadence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count, recency and mean gap per customer."""
    return churn.purchase_cadence(_t(spark, tables_dir, "shop_orders"), report_date(spark))


def churn_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers silent for more than twice their mean gap."""
    return churn.churn_risk(_t(spark, tables_dir, "shop_orders"), report_date(spark))


# Fraud ------------------------------------------------------------------

def suspicious_logins_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with too many addresses or logins in 30 days."""
    return fraud.suspicious_logins(_t(spark, tables_dir, "loginhistory"), report_date(spark))


def high_risk_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with too much spend or too many orders in 30 days."""
    return fraud.high_risk_orders(_t(spark, tables_dir, "shop_orders"), report_date(spark))


def fraud_suspects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers flagged by both fraud rules."""
    return fraud.fraud_suspects(
        _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "loginhistory"), report_date(spark)
    )


def fraud_suspect_details_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud suspects with the figures behind both flags."""
    return fraud.fraud_suspect_details(
        _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "loginhistory"), report_date(spark)
    )


def shared_ip_customer_groups_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers linked by shared login addresses in the last 30 days."""
    return fraud_rings.shared_ip_customer_groups(_t(spark, tables_dir, "loginhistory"), report_date(spark))


# Engagement -------------------------------------------------------------

def _interactions(spark, tables_dir):
    return engagement.flatten_interactions(_t(spark, tables_dir, "enterprisecampaigns"))


def flatten_interactions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per campaign interaction."""
    return _interactions(spark, tables_dir)


def flatten_tickets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket rows with their status as a column."""
    return engagement.flatten_tickets(_t(spark, tables_dir, "customersupport"))


def email_engagement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail opens and clicks per customer, last 90 days."""
    return engagement.email_engagement(_interactions(spark, tables_dir), report_date(spark))


def ad_engagement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web and app ad clicks and views per customer, last 90 days."""
    return engagement.ad_engagement(_interactions(spark, tables_dir), report_date(spark))


def purchase_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and spend per customer, last 90 days."""
    return engagement.purchase_activity(_t(spark, tables_dir, "shop_orders"), report_date(spark))


def support_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket rows per customer, last 90 days."""
    return engagement.support_activity(_t(spark, tables_dir, "customersupport"), report_date(spark))


def _scorecard_inputs(spark, tables_dir):
    return (
        _t(spark, tables_dir, "shop_orders"),
        _interactions(spark, tables_dir),
        _t(spark, tables_dir, "customersupport"),
    )


def engagement_scorecard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with all nine 90-day metrics."""
    return engagement.engagement_scorecard(*_scorecard_inputs(spark, tables_dir), as_of=report_date(spark))


def engagement_scorecard_chained_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard rows in the chained outer-join layout."""
    return engagement.engagement_scorecard_chained(*_scorecard_inputs(spark, tables_dir), as_of=report_date(spark))


def engagement_scorecard_sparse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chained scorecard rows with source ids and NULL for absent metrics."""
    return engagement.engagement_scorecard_sparse(*_scorecard_inputs(spark, tables_dir), as_of=report_date(spark))


def campaign_interaction_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction counts per campaign, channel and action."""
    return engagement.campaign_interaction_summary(_interactions(spark, tables_dir))


def latest_ticket_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of every support ticket."""
    return engagement.latest_ticket_status(_t(spark, tables_dir, "customersupport"))


# Sales ------------------------------------------------------------------

def _lines(spark, tables_dir):
    return sales.sales_lines(
        _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "products")
    )


def _fact(spark, tables_dir):
    history = sales.conform_history(_t(spark, tables_dir, "historical_customer_sales"))
    return sales.sales_history(_lines(spark, tables_dir), history)


def sales_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-level sales fact of current orders."""
    return _lines(spark, tables_dir)


def conform_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived sales lines in the fact schema."""
    return sales.conform_history(_t(spark, tables_dir, "historical_customer_sales"))


def sales_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current plus archived sales lines."""
    return _fact(spark, tables_dir)


def peak_sales_months_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month, highest first."""
    return sales.peak_sales_months(_fact(spark, tables_dir))


def top_customer_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly product sales of the five biggest customers."""
    return sales.top_customer_products(_fact(spark, tables_dir), _t(spark, tables_dir, "products"))


def customer_purchase_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend and growth per customer."""
    return sales.customer_purchase_trend(_fact(spark, tables_dir))


def customer_purchase_trend_calendar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per customer; growth only against the month just before."""
    return sales.customer_purchase_trend(_fact(spark, tables_dir), calendar=True)


def yearly_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each year's customers who also bought the year before."""
    return sales.yearly_retention(_fact(spark, tables_dir))


def yearly_retention_previous_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of last year's customers who bought again."""
    return sales.yearly_retention(_fact(spark, tables_dir), base="previous")


def product_price_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit prices per product and month over current and archived sales."""
    return sales.product_price_trend(_fact(spark, tables_dir))


def product_mom_growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly product sales with growth against the previous month with sales."""
    return sales.product_mom_growth(_fact(spark, tables_dir), _t(spark, tables_dir, "products"))


def product_mom_growth_calendar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly product sales with growth against the month just before."""
    return sales.product_mom_growth(_fact(spark, tables_dir), _t(spark, tables_dir, "products"), calendar=True)


def top_customer_yoy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-month yearly comparison for the five biggest customers."""
    return sales.top_customer_yoy(_fact(spark, tables_dir), _t(spark, tables_dir, "products"))


def top_customer_yoy_calendar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-month comparison against the year just before only."""
    return sales.top_customer_yoy(_fact(spark, tables_dir), _t(spark, tables_dir, "products"), calendar=True)


def customer_lifetime_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime spend and orders per customer over current and archived sales."""
    return sales.customer_lifetime_value(_fact(spark, tables_dir))


def customer_segments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer segments from current sales lines."""
    return sales.customer_segments(_lines(spark, tables_dir))


def country_monthly_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and buyers per country and month."""
    return sales.country_monthly_revenue(_lines(spark, tables_dir), _t(spark, tables_dir, "customers"))


def feature_usage_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly usage of each product feature."""
    return usage.feature_usage_monthly(_t(spark, tables_dir, "usage_history"))


# Cleaning ---------------------------------------------------------------

def clean_customers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customer records."""
    return cleaning.clean_customers(_t(spark, tables_dir, "customers"))


def clean_customers_strict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customer records requiring a literal dot in the e-mail host."""
    return cleaning.clean_customers(_t(spark, tables_dir, "customers"), strict_email=True)


def clean_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders of valid customers."""
    clean = cleaning.clean_customers(_t(spark, tables_dir, "customers"))
    return cleaning.clean_orders(_t(spark, tables_dir, "shop_orders"), clean, report_date(spark))


def cleaning_rejects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows by table and first failing rule."""
    return cleaning.cleaning_rejects(
        _t(spark, tables_dir, "customers"), _t(spark, tables_dir, "shop_orders"), report_date(spark)
    )


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality gate result of every raw table."""
    return quality_report(load_folder_tables(spark, tables_dir, QUALITY_KEYS))


# Orders and sketches ----------------------------------------------------

def sample_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 1% sample of order rows."""
    return orders.sample_orders(_t(spark, tables_dir, "shop_orders"))


def approx_monthly_buyers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and estimated distinct buyers per month."""
    return sketches.approx_monthly_buyers(_t(spark, tables_dir, "shop_orders"))


def approx_amount_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate order-amount percentiles per month."""
    return sketches.approx_amount_quantiles(_t(spark, tables_dir, "shop_orders"))


def approx_login_reach_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins and estimated distinct addresses and customers per month."""
    return sketches.approx_login_reach(_t(spark, tables_dir, "loginhistory"))


def approx_top_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least 1% of order lines."""
    return sketches.approx_top_products(_t(spark, tables_dir, "order_items"))


# Combined ---------------------------------------------------------------

def churn_by_segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn-risk customers per spending segment."""
    return profile.churn_by_segment(
        _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "order_items"),
        _t(spark, tables_dir, "products"), report_date(spark),
    )


def customer_profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, churn risk, fraud suspicion and segment per known customer."""
    return profile.customer_profile_report(
        _t(spark, tables_dir, "customers"), _t(spark, tables_dir, "shop_orders"),
        _t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "products"),
        _t(spark, tables_dir, "loginhistory"), report_date(spark),
    )


# Purchases in context -----------------------------------------------------

def products_bought_together_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share an order, with their lift."""
    return baskets.products_bought_together(
        sales.sales_lines(*(_t(spark, tables_dir, name) for name in ("shop_orders", "order_items", "products")))
    )


def _interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.flatten_interactions(_t(spark, tables_dir, "enterprisecampaigns"))


def campaign_attributed_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, buyers and revenue by the campaign that was clicked last."""
    latest = orders.latest_orders(_t(spark, tables_dir, "shop_orders"))
    return attribution.campaign_attributed_revenue(latest, _interactions(spark, tables_dir))


def campaign_funnel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whom each campaign reached, and who opened, clicked and bought."""
    latest = orders.latest_orders(_t(spark, tables_dir, "shop_orders"))
    return attribution.campaign_funnel(_t(spark, tables_dir, "enterprisecampaigns"), latest)


def interaction_sessions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each customer, by 30 minutes of silence."""
    return attribution.interaction_sessions(_interactions(spark, tables_dir))


def churn_rule_backtest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The churn rule at each past month end against who ordered again."""
    return churn.churn_rule_backtest(_t(spark, tables_dir, "shop_orders"), report_date(spark))


def open_tickets_over_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known, open and resolved tickets at the end of every hour."""
    return engagement.open_tickets_over_time(_t(spark, tables_dir, "customersupport"))


def order_status_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status of each order, and when it held."""
    return orders.order_status_history(_t(spark, tables_dir, "shop_orders"))


def revenue_cube_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and buyers by country, category and year, with subtotals."""
    return sales.revenue_cube(_fact(spark, tables_dir), _t(spark, tables_dir, "customers"), _t(spark, tables_dir, "products"))


# Models -----------------------------------------------------------------

def churn_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability for every buying customer."""
    return models.churn_model(_t(spark, tables_dir, "shop_orders"), report_date(spark))


def rfm_clusters_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers clustered by recency, frequency and monetary value."""
    return models.rfm_clusters(_t(spark, tables_dir, "shop_orders"), report_date(spark))


def fraud_anomaly_scores_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsupervised anomaly scores of recent logins and orders."""
    return models.fraud_anomaly_scores(
        _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "loginhistory"), report_date(spark)
    )


def product_demand_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's quantity forecast per product."""
    return models.product_demand_forecast(_fact(spark, tables_dir), report_date(spark))


def product_recommendations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer that they have not bought yet."""
    return recommendations.product_recommendations(
        _fact(spark, tables_dir), _t(spark, tables_dir, "products"), report_date(spark)
    )

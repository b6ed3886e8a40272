"""Output column names and types of the core reports."""

from __future__ import annotations

import pytest

from shopsignals.plans import reports

EXPECTED = {
    "customer_spending_report": "customer_id:bigint total_spent:double total_orders:bigint last_purchase_date:timestamp",
    "purchase_cadence_report": "customer_id:bigint total_orders:bigint last_order_date:timestamp "
                               "days_since_last_purchase:int avg_order_gap:double",
    "suspicious_logins_report": "customer_id:bigint unique_ips:bigint total_attempts:bigint",
    "high_risk_orders_report": "customer_id:bigint order_count:bigint total_spent:double",
    "engagement_scorecard_report": "customer_id:bigint emails_opened:bigint emails_clicked:bigint ad_clicks:bigint "
                                   "ad_views:bigint purchases:bigint total_spent:double total_ticket:bigint "
                                   "open_ticket:bigint resolved_ticket:bigint",
    "sales_history_report": "order_id:bigint customer_id:bigint order_date:timestamp product_id:bigint quantity:int "
                            "unit_price:decimal(10,2) sales_amount:decimal(21,2) order_year:int order_month:int",
    "conform_history_report": "order_id:int customer_id:int order_date:timestamp product_id:int quantity:int "
                              "unit_price:decimal(10,2) sales_amount:decimal(21,2) order_year:int order_month:int",
    "customer_purchase_trend_report": "customer_id:bigint order_year:int order_month:int orders_per_month:bigint "
                                      "monthly_spent:decimal(31,2) previous_month_spent:decimal(31,2) "
                                      "spending_growth_pct:decimal(35,2) avg_order_value:decimal(25,6)",
    "yearly_retention_report": "current_year:int total_customers_current_year:bigint retained_customers:bigint "
                               "retention_rate_pct:decimal(27,2)",
    "top_customer_yoy_report": "customer_id:bigint product_id:bigint product_name:string category:string sales_year:int "
                               "sales_month:int monthly_sales:decimal(31,2) prev_year_sales:decimal(31,2) "
                               "yoy_growth_percent:decimal(35,2)",
    "clean_orders_report": "order_id:bigint customer_id:bigint order_date:timestamp status:string "
                           "total_amount:decimal(10,2)",
    "latest_ticket_status_report": "TicketID:string CustomerID:bigint status:string last_update:timestamp log_rows:bigint",
    "country_monthly_revenue_report": "country:string year_month:string revenue:decimal(31,2) orders:bigint buyers:bigint",
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_schema(spark, sf0001, name):
    df = getattr(reports, name)(spark, sf0001)
    assert " ".join(f"{c}:{t}" for c, t in df.dtypes) == EXPECTED[name]

"""Reference SQL (DuckDB) by query name, for comparing the Spark jobs with an independent statement."""

from __future__ import annotations

from basketworks.plans import export_sql, gold_sql, insight_sql, quality_sql


def reference_queries() -> dict[str, str]:
    return {
        "silver_transactions": gold_sql.SILVER_TRANSACTIONS,
        "silver_gifts": gold_sql.SILVER_GIFTS,
        "silver_shipping": gold_sql.SILVER_SHIPPING,
        "dim_region": gold_sql.DIM_REGION,
        "dim_province": gold_sql.DIM_PROVINCE,
        "dim_district": gold_sql.DIM_DISTRICT,
        "dim_customer": gold_sql.DIM_CUSTOMER,
        "dim_manufacturer": gold_sql.DIM_MANUFACTURER,
        "dim_category": gold_sql.DIM_CATEGORY,
        "dim_date": gold_sql.DIM_DATE,
        "dim_product": gold_sql.DIM_PRODUCT,
        "dim_order": gold_sql.DIM_ORDER,
        "dim_gift": gold_sql.DIM_GIFT,
        "fact_order_line": gold_sql.FACT_ORDER_LINE,
        "basket_item_labels": gold_sql.BASKET_ITEM_LABELS,
        "basket_items": gold_sql.BASKET_ITEMS,
        "item_counts": gold_sql.ITEM_COUNTS,
        "pair_counts": gold_sql.PAIR_COUNTS,
        "product_pair_rules": gold_sql.PRODUCT_PAIR_RULES,
        "basket_recommendations": gold_sql.BASKET_RECOMMENDATIONS,
        "regional_sales_report": gold_sql.REGIONAL_SALES_REPORT,
        "flat_sales": gold_sql.FLAT_SALES,
        "order_products": gold_sql.ORDER_PRODUCTS,
        "revenue_by_month_source": gold_sql.REVENUE_BY_MONTH_SOURCE,
        "shipping_fee_coverage": gold_sql.SHIPPING_FEE_COVERAGE,
        "average_price": quality_sql.AVERAGE_PRICE,
        "bronze_row_counts": quality_sql.BRONZE_ROW_COUNTS,
        "bronze_missing_counts": quality_sql.BRONZE_MISSING_COUNTS,
        "bronze_padding_counts": quality_sql.BRONZE_PADDING_COUNTS,
        "bronze_duplicate_metrics": quality_sql.BRONZE_DUPLICATE_METRICS,
        "duplicate_conflicts": quality_sql.DUPLICATE_CONFLICTS,
        "bronze_rule_violations": quality_sql.BRONZE_RULE_VIOLATIONS,
        "bronze_date_profile": quality_sql.BRONZE_DATE_PROFILE,
        "bronze_cardinalities": quality_sql.BRONZE_CARDINALITIES,
        "bronze_value_distribution": quality_sql.BRONZE_VALUE_DISTRIBUTION,
        "maker_placeholder_profile": quality_sql.MAKER_PLACEHOLDER_PROFILE,
        "orphan_counts": quality_sql.ORPHAN_COUNTS,
        "invoice_formula_check": quality_sql.INVOICE_FORMULA_CHECK,
        "silver_reconcile_counts": quality_sql.SILVER_RECONCILE_COUNTS,
        "silver_missing_counts": quality_sql.SILVER_MISSING_COUNTS,
        "silver_duplicate_metrics": quality_sql.SILVER_DUPLICATE_METRICS,
        "silver_rule_violations": quality_sql.SILVER_RULE_VIOLATIONS,
        "derived_date_mismatches": quality_sql.DERIVED_DATE_MISMATCHES,
        "silver_orphan_counts": quality_sql.SILVER_ORPHAN_COUNTS,
        "silver_value_distribution": quality_sql.SILVER_VALUE_DISTRIBUTION,
        "silver_date_profile": quality_sql.SILVER_DATE_PROFILE,
        "nonpositive_quantity_status": quality_sql.NONPOSITIVE_QUANTITY_STATUS,
        "gift_name_matches": quality_sql.GIFT_NAME_MATCHES,
        "gift_match_summary": quality_sql.GIFT_MATCH_SUMMARY,
        "similar_gift_names": insight_sql.SIMILAR_GIFT_NAMES,
        "price_changes": insight_sql.PRICE_CHANGES,
        "discount_period_uptake": insight_sql.DISCOUNT_PERIOD_UPTAKE,
        "customer_value_scores": insight_sql.CUSTOMER_VALUE_SCORES,
        "customer_lapses": insight_sql.CUSTOMER_LAPSES,
        "export_transaction_feed": export_sql.EXPORT_TRANSACTION_FEED,
        "export_gift_feed": export_sql.EXPORT_GIFT_FEED,
        "export_shipping_feed": export_sql.EXPORT_SHIPPING_FEED,
        "referral_origins": export_sql.REFERRAL_ORIGINS,
        "referral_channels": export_sql.REFERRAL_CHANNELS,
        "traffic_source_attribution": export_sql.TRAFFIC_SOURCE_ATTRIBUTION,
        "test_account_emails": export_sql.TEST_ACCOUNT_EMAILS,
        "product_taxonomy": export_sql.PRODUCT_TAXONOMY,
        "distinct_product_sample": export_sql.DISTINCT_PRODUCT_SAMPLE,
        "csv_round_trip": "SELECT * FROM txn_feed",
    }

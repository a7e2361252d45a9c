"""Expected results of the product jobs, as DuckDB SQL."""

from clickmill.jobs.expected import CURRENT_PRODUCTS, json_integer_sql, messages, text


def _integer_columns_sql(*names: str) -> str:
    return ", ".join(f"{json_integer_sql(name)} AS {name}" for name in names)


PARSED_PRODUCTS = f"""
SELECT msg_id, {_integer_columns_sql("groupon_id", "main_site_id", "merchandise_id", "category_id")},
    {text("category_title")} AS category_title,
    {_integer_columns_sql("merchandise_activity_type", "max_quantity", "limit_quantity", "groupon_sale_price_avg")},
    {_integer_columns_sql("merchtype_supplyprice_avg", "deleted", "soldout", "is_operation", "is_supcon", "is_special")},
    {_integer_columns_sql("is_direct_partner", "binlog_ts")}
FROM {messages("product_docs")} WHERE doc IS NOT NULL
"""

DOCUMENT_VALIDATION_RESULTS = f"SELECT msg_id, doc IS NOT NULL AS accepted, payload FROM {messages('product_docs')}"

PRODUCT_STORE = f"""
SELECT merchandise_id, {_integer_columns_sql("groupon_id", "main_site_id", "category_id")},
    {text("category_title")} AS category_title,
    {_integer_columns_sql("groupon_sale_price_avg", "merchtype_supplyprice_avg", "soldout")}, binlog_ts
FROM {CURRENT_PRODUCTS}
"""

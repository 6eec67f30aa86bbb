WITH kept AS (
    SELECT *, to_json((sku, product_name, category, brand, list_price, unit_cost, is_active)) AS content
    FROM typed_products
    WHERE product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, delivery_date
        ORDER BY updated_at DESC NULLS FIRST, _loaded_at DESC, _source_file_row_number DESC, _source_file_name DESC)
), openings AS (
    SELECT *, max(delivery_date) OVER (PARTITION BY product_id) AS last_seen, max(delivery_date) OVER () AS latest
    FROM kept
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product_id ORDER BY delivery_date NULLS LAST)
)
SELECT
    product_id || '~' || row_number() OVER in_order AS product_version_id, product_id,
    (row_number() OVER in_order)::INTEGER AS version_number,
    sku, product_name, category, brand, list_price, unit_cost, is_active,
    updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current,
    if(is_current, last_seen < latest, false) AS is_deleted_in_source,
    delivery_date AS first_seen_delivery_date, last_seen AS last_seen_delivery_date
FROM openings
WINDOW in_order AS (PARTITION BY product_id ORDER BY delivery_date NULLS LAST)

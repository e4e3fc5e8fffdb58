-- How many rows of each table fit the declared text widths, in bytes.
WITH counts(table_name, rows_read, rows_rejected) AS (
    SELECT 'dim_user', count(*), count(*) FILTER (
        strlen(user_id) > 45 OR strlen(role) > 50 OR strlen(sign_up_source) > 50 OR strlen(state) > 2
    ) FROM dim_user
    UNION ALL
    SELECT 'dim_cpg', count(*), count(*) FILTER (strlen(cpg_id) > 24 OR strlen(name) > 255) FROM dim_cpg
    UNION ALL
    SELECT 'dim_brand', count(*), count(*) FILTER (
        strlen(brand_id) > 45 OR strlen(cpg_id) > 45 OR strlen(barcode) > 50 OR strlen(brand_code) > 50
        OR strlen(category) > 100 OR strlen(category_code) > 50 OR strlen(name) > 255
    ) FROM dim_brand
    UNION ALL
    SELECT 'dim_date', count(*), 0 FROM dim_date
    UNION ALL
    SELECT 'fact_receipt', count(*), count(*) FILTER (
        strlen(receipt_id) > 45 OR strlen(user_id) > 45
        OR strlen(bonus_points_earned_reason) > 255 OR strlen(receipt_status) > 50
    ) FROM fact_receipt
    UNION ALL
    SELECT 'fact_receipt_item', count(*), count(*) FILTER (
        strlen(receipt_id) > 45 OR strlen(brand_id) > 45 OR strlen(barcode) > 50 OR strlen(description) > 255
        OR strlen(partner_item_id) > 50 OR strlen(user_flagged_barcode) > 50
    ) FROM fact_receipt_item
)
SELECT table_name, rows_read, rows_read - rows_rejected AS rows_written, rows_rejected FROM counts

-- How often each brand's items need review, and what users correct.
SELECT brand_id, count(*) AS item_count, count(*) FILTER (needs_review) AS review_count,
       review_count / item_count AS review_rate,
       count(*) FILTER (user_flagged_new_item) AS new_item_count,
       count(user_flagged_barcode) FILTER (user_flagged_barcode IS DISTINCT FROM barcode) AS barcode_corrections,
       count(user_flagged_price) FILTER (user_flagged_price IS DISTINCT FROM final_price) AS price_corrections,
       count(user_flagged_quantity) FILTER (
           user_flagged_quantity IS DISTINCT FROM quantity_purchased
       ) AS quantity_corrections
FROM fact_receipt_item
GROUP BY brand_id

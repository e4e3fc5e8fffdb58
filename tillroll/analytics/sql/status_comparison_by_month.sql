-- Accepted and rejected receipts side by side for each scan month.
SELECT CASE WHEN scan_date_id BETWEEN 10000000 AND 99999999
            THEN strftime(try_strptime(scan_date_id::VARCHAR, '%Y%m%d'), '%Y%m')::INTEGER END AS scan_month,
       count(*) FILTER (receipt_status = 'ACCEPTED') AS accepted_receipts,
       count(*) FILTER (receipt_status = 'REJECTED') AS rejected_receipts,
       avg(total_spent) FILTER (receipt_status = 'ACCEPTED') AS accepted_avg_spend,
       avg(total_spent) FILTER (receipt_status = 'REJECTED') AS rejected_avg_spend,
       (sum(purchased_item_count) FILTER (receipt_status = 'ACCEPTED'))::BIGINT AS accepted_items,
       (sum(purchased_item_count) FILTER (receipt_status = 'REJECTED'))::BIGINT AS rejected_items
FROM fact_receipt
WHERE receipt_status IN ('ACCEPTED', 'REJECTED')
GROUP BY ALL

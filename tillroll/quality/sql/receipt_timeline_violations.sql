-- Receipt rows whose real dates are in an impossible order on 21 November 2024.
WITH dated(receipt_id, user_id, bought, scanned, finished, awarded) AS (
    SELECT receipt_id, user_id,
           if(COLUMNS('date_id$') >= 10000000, try_strptime(COLUMNS('date_id$')::VARCHAR, '%Y%m%d'), NULL)
    FROM fact_receipt
)
SELECT receipt_id, user_id,
       if(scanned < bought, ['scan_before_purchase'], [])
       || if(scanned < signed_up, ['scan_before_sign_up'], [])
       || if(finished < scanned, ['finish_before_scan'], [])
       || if(awarded < finished, ['award_before_finish'], [])
       || if(greatest(bought, scanned, finished, awarded) > DATE '2024-11-21', ['future_date'], []) AS violations
FROM dated
LEFT JOIN (SELECT user_id, min(created_date)::DATE AS signed_up FROM dim_user GROUP BY ALL) USING (user_id)
WHERE len(violations) > 0

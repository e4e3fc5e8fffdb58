-- The barcode at the end of each chain of most frequent corrections.
WITH RECURSIVE successors AS (
    SELECT barcode, user_flagged_barcode AS successor
    FROM fact_receipt_item
    WHERE barcode IS NOT NULL AND user_flagged_barcode IS NOT NULL
    GROUP BY barcode, successor
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY count(*) DESC, successor) = 1
),
walks(barcode, visited) AS (
    SELECT barcode, [barcode] FROM successors
    UNION ALL
    SELECT walks.barcode, list_append(visited, successor)
    FROM walks
    JOIN successors ON successors.barcode = visited[-1]
    WHERE NOT list_contains(visited, successor)
),
ends AS (
    SELECT barcode, visited, visited[-1] IN (SELECT barcode FROM successors WHERE barcode <> successor) AS in_cycle
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY len(visited) DESC) = 1
)
SELECT barcode, if(in_cycle, NULL, visited[-1]) AS final_barcode,
       if(in_cycle, NULL, len(visited) - 1)::INTEGER AS hops, in_cycle
FROM ends

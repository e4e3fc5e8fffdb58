-- The number of brand rows without a stored manufacturer.
SELECT count(*) AS brands_without_cpg FROM dim_brand ANTI JOIN dim_cpg USING (cpg_id)

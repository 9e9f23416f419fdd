WITH reports AS (
    SELECT record_id, store_id, sku_id, is_featured_sku, is_display_sku,
           try_strptime(regexp_replace(trim(week_start), '/([0-9]{2})$', '/20\1'), '%d/%m/%Y')::DATE AS week_date,
           if(isfinite(total_price), total_price, NULL) AS total_price,
           if(isfinite(base_price), base_price, NULL) AS base_price,
           try_cast(trim(units_sold) AS DOUBLE) AS sold, if(isfinite(sold), sold, NULL) AS units
    FROM store_weeks
)
SELECT min(record_id) AS record_id, store_id, sku_id, week_date,
       coalesce(last(total_price ORDER BY record_id), first(total_price ORDER BY record_id)) AS total_price,
       coalesce(last(base_price ORDER BY record_id), first(base_price ORDER BY record_id)) AS base_price,
       coalesce(last(is_featured_sku ORDER BY record_id), first(is_featured_sku ORDER BY record_id)) AS is_featured_sku,
       coalesce(last(is_display_sku ORDER BY record_id), first(is_display_sku ORDER BY record_id)) AS is_display_sku,
       coalesce(last(units ORDER BY record_id), first(units ORDER BY record_id)) AS units
FROM reports
WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND week_date IS NOT NULL
GROUP BY store_id, sku_id, week_date

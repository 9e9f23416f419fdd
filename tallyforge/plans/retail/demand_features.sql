WITH records AS (
    SELECT DISTINCT record_id, store_id, sku_id, is_featured_sku, is_display_sku,
           if(isfinite(base_price), base_price, NULL) AS list_price,
           if(isfinite(total_price), total_price, NULL) AS charged,
           try_strptime(regexp_replace(trim(week_start), '/([0-9]{2})$', '/20\1'), '%d/%m/%Y')::DATE AS week_date,
           try_cast(trim(units_sold) AS DOUBLE) AS units
    FROM store_weeks
)
SELECT record_id, week_date, units,
       if(list_price < charged, 0, list_price - charged) AS discount_amount,
       if(list_price > 0, discount_amount / list_price, 0) AS discount_ratio,
       round(sin(2 * pi() * month(week_date) / 12), 6) AS seasonal_index,
       if(store_id IS NULL OR sku_id IS NULL, NULL, avg(units) OVER (PARTITION BY store_id, sku_id)) AS historical_sales,
       if(sku_id IS NULL, NULL, avg(units) OVER (PARTITION BY sku_id)) AS sku_trend,
       (100 * is_featured_sku + 50 * is_display_sku)::BIGINT AS marketing_spend,
       ((store_id % 10 + 10) % 10)::INT AS region_code,
       if(sku_id IS NULL, NULL, greatest(0, ceil(
           5 * (row_number() OVER (ORDER BY sku_id NULLS LAST, record_id) - 1) / nullif(count(sku_id) OVER () - 1, 0)
       ) - 1))::INT AS sku_quintile
FROM records
WHERE week_date IS NOT NULL AND isfinite(units)

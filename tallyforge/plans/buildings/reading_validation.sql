WITH filled AS (
    SELECT DISTINCT reading_id, if(isfinite(temperature), temperature, 25) AS temperature,
           if(isfinite(humidity), humidity, 45) AS humidity,
           if(isfinite(square_footage), square_footage, 1500) AS square_footage, coalesce(occupancy, 5) AS occupancy,
           if(isfinite(renewable_energy), renewable_energy, 5) AS renewable_energy,
           CASE WHEN holiday IN ('Yes', 'True') THEN 1 WHEN coalesce(holiday, 'No') IN ('No', 'False') THEN 0 END AS holiday,
           CASE coalesce(hvac_usage, 'On') WHEN 'On' THEN 1 WHEN 'Off' THEN 0 END AS hvac_usage,
           CASE coalesce(lighting_usage, 'Off') WHEN 'On' THEN 1 WHEN 'Off' THEN 0 END AS lighting_usage
    FROM site_readings
)
SELECT *,
       concat_ws(',', if(holiday IS NULL, 'holiday', NULL), if(humidity NOT BETWEEN 0 AND 100, 'humidity', NULL),
                 if(hvac_usage IS NULL, 'hvac_usage', NULL), if(lighting_usage IS NULL, 'lighting_usage', NULL),
                 if(occupancy < 0, 'occupancy', NULL), if(renewable_energy < 0, 'renewable_energy', NULL),
                 if(square_footage < 0, 'square_footage', NULL)) AS errors,
       errors = '' AS is_valid
FROM filled

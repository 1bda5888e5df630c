SELECT (3 - bit_count(grouping(form_factor, brand_name, model_name)))::INT AS detail_level,
    form_factor, brand_name, model_name,
    count(*) AS event_count, count(DISTINCT client) AS client_count
FROM (SELECT caps.form_factor, caps.brand_name, caps.model_name, client FROM videos)
GROUP BY ROLLUP (form_factor, brand_name, model_name)

SELECT form_factor, language_code, count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY form_factor) AS language_share,
    count(*) FILTER (lower(save_data) = 'on') AS save_data_count
FROM (
    SELECT caps.form_factor, save_data,
        nullif(lower(regexp_extract(ltrim(accept_language, ' '), '^[A-Za-z]+')), '') AS language_code
    FROM videos
)
GROUP BY form_factor, language_code

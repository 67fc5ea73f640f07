-- with: feature_names
SELECT feature_name, i::INT AS bucket_no, if(i < 20, -3 + 6 * i / 19, NULL) AS upper_bound,
    count(*) FILTER (i = 20 OR x <= -3 + 6 * i / 19) AS cum_count, count(*) AS value_count, sum(x) AS value_sum
FROM (
    SELECT if(len(r.feature_names) > 0, r.feature_names[position], feature) AS feature_name, features[position] AS x
    FROM (SELECT DISTINCT ON (request_id) * FROM predict_requests) r, feature_names canonical
    WHERE len(features) = 33 AND list_count(features) = 33
), range(21) AS buckets(i)
WHERE feature_name IS NOT NULL AND isfinite(x)
GROUP BY ALL

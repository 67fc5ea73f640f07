-- with: calls
SELECT metric, labels, count(*) AS total
FROM (
    SELECT http_method || '|' || endpoint || '|' || status AS api_requests_total,
        if(predicted, model_name || '|' || coalesce(model_version, 'unknown'), NULL) AS model_predictions_total,
        model_name || '|' || error_type AS model_prediction_errors_total
    FROM calls
) UNPIVOT (labels FOR metric IN (COLUMNS(*)))
GROUP BY ALL

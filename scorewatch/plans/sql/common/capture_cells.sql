-- One row per capture and key: x is the value where that is finite.
capture_cells AS (
    SELECT capture_id, received_at, entry.key AS feature, CASE WHEN isfinite(entry.value) THEN entry.value END AS x
    FROM (SELECT capture_id, received_at, unnest(map_entries(features)) AS entry FROM captures)
)

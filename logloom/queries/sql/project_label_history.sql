WITH listed AS (
    SELECT project_id, coalesce(labels, MAP {}) AS labels
    FROM project_listings
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY listing_id DESC) = 1
), states AS (
    SELECT project_id, NULL::TIMESTAMP AS valid_from, list_sort(map_entries(labels)) AS pairs FROM listed
    UNION ALL
    SELECT project_id, make_timestamp(epoch_us(changed_at)),
        CASE WHEN NOT deleted THEN list_sort(map_entries(coalesce(labels, MAP {}))) END
    FROM project_updates
    QUALIFY row_number() OVER (PARTITION BY project_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY pairs IS DISTINCT FROM lag(pairs) OVER (PARTITION BY project_id ORDER BY valid_from NULLS FIRST)
), stretches AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY project_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM changes
)
SELECT project_id,
    (row_number() OVER (PARTITION BY project_id ORDER BY valid_from NULLS FIRST))::INT AS version,
    valid_from,
    valid_to,
    coalesce(array_to_string([e.key || '=' || e.value FOR e IN pairs], ','), '') AS labels
FROM stretches
WHERE pairs IS NOT NULL

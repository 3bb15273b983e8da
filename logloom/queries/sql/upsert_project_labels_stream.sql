WITH listed AS (
    SELECT project_id, coalesce(labels, MAP {}) AS labels
    FROM project_listings
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY listing_id DESC) = 1
), last_update AS (
    SELECT project_id, update_id, changed_at, deleted, coalesce(labels, MAP {}) AS labels
    FROM project_updates
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY changed_at DESC, update_id DESC) = 1
), live AS (
    SELECT project_id, list_sort(map_entries(coalesce(u.labels, l.labels))) AS pairs, update_id, changed_at
    FROM listed l FULL JOIN last_update u USING (project_id)
    WHERE deleted IS NOT TRUE
)
SELECT project_id,
    coalesce(array_to_string([e.key || '=' || e.value FOR e IN pairs], ','), '') AS labels,
    update_id,
    make_timestamp(epoch_us(changed_at)) AS changed_at
FROM live

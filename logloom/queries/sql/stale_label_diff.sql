WITH listed AS (
    SELECT project_id, coalesce(labels, MAP {}) AS labels
    FROM project_listings
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY listing_id DESC) = 1
), last_update AS (
    SELECT project_id, update_id, changed_at, deleted, coalesce(labels, MAP {}) AS labels
    FROM project_updates
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY changed_at DESC, update_id DESC) = 1
), states AS (
    SELECT project_id,
        coalesce(l.labels, MAP {}) AS before,
        CASE WHEN deleted THEN MAP {} ELSE u.labels END AS after,
        CASE WHEN l.labels IS NULL THEN 'created' WHEN deleted THEN 'deleted' ELSE 'kept' END AS project_change
    FROM last_update u LEFT JOIN listed l USING (project_id)
), label_keys AS (
    SELECT *, unnest(list_distinct(map_keys(before) || map_keys(after))) AS label_key FROM states
)
SELECT project_id, label_key,
    before[label_key] AS old_value,
    after[label_key] AS new_value,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change,
    project_change
FROM label_keys
WHERE old_value IS DISTINCT FROM new_value

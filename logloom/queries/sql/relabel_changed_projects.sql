WITH listed AS (
    SELECT project_id, coalesce(labels, MAP {}) AS labels
    FROM project_listings
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY listing_id DESC) = 1
), last_update AS (
    SELECT project_id, update_id, changed_at, deleted, coalesce(labels, MAP {}) AS labels
    FROM project_updates
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY changed_at DESC, update_id DESC) = 1
), own AS (
    SELECT row_id, entry, entry.resource.labels.project_id AS project_id,
        map_from_entries([e FOR e IN map_entries(MAP {
            'method': entry.resource.labels.method,
            'project_id': entry.resource.labels.project_id,
            'service': entry.resource.labels.service
        }) IF e.value IS NOT NULL]) AS labels,
        MAP {'seal_id': 'seal999', 'env': 'enrich'} AS constants
    FROM stored_logs
), compared AS (
    SELECT row_id, project_id,
        list_sort(map_entries(map_concat(o.labels, l.labels, constants))) AS before,
        list_sort(map_entries(map_concat(o.labels, u.labels, constants))) AS after
    FROM own o JOIN listed l USING (project_id) JOIN last_update u USING (project_id)
    WHERE NOT deleted
)
SELECT row_id, project_id,
    coalesce(array_to_string([e.key || '=' || e.value FOR e IN before], ','), '') AS old_labels,
    coalesce(array_to_string([e.key || '=' || e.value FOR e IN after], ','), '') AS new_labels
FROM compared
WHERE before <> after

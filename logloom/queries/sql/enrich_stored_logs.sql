WITH listed AS (
    SELECT project_id, coalesce(labels, MAP {}) AS labels
    FROM project_listings
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY listing_id DESC) = 1
), own AS (
    SELECT row_id, entry, entry.resource.labels.project_id AS project_id,
        map_from_entries([e FOR e IN map_entries(MAP {
            'method': entry.resource.labels.method,
            'project_id': entry.resource.labels.project_id,
            'service': entry.resource.labels.service
        }) IF e.value IS NOT NULL]) AS labels,
        MAP {'seal_id': 'seal999', 'env': 'enrich'} AS constants
    FROM stored_logs
), enriched AS (
    SELECT row_id, entry, l.labels IS NOT NULL AS matched,
        CASE WHEN l.labels IS NULL THEN o.labels ELSE map_concat(o.labels, l.labels, constants) END AS merged
    FROM own o LEFT JOIN listed l USING (project_id)
)
SELECT row_id, matched,
    coalesce(array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(merged))], ','), '') AS labels,
    entry.insertId AS insert_id,
    entry.resource.type AS resource_type,
    entry.protoPayload.methodName AS method_name
FROM enriched

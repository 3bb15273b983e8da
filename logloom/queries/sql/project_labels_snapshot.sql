SELECT project_id, listing_id,
    count(*) OVER (PARTITION BY project_id) AS n_listings,
    coalesce(cardinality(labels), 0)::BIGINT AS n_labels,
    coalesce(array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(labels))], ','), '') AS labels
FROM project_listings
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY listing_id DESC) = 1

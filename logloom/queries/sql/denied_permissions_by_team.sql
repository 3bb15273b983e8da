WITH listed AS (
    SELECT project_id, coalesce(labels, MAP {}) AS labels
    FROM project_listings
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY listing_id DESC) = 1
), elements AS (
    SELECT entry.resource.labels.project_id AS project_id,
        entry.protoPayload.authenticationInfo.principalEmail AS principal,
        unnest(entry.protoPayload.authorizationInfo) AS element
    FROM stored_logs
), checks AS (
    SELECT project_id, principal, element.permission AS permission, element.granted IS NOT TRUE AS denied
    FROM elements
    WHERE element IS NOT NULL
)
SELECT labels['team'] AS team, permission,
    count(*) AS n_checks,
    count(*) FILTER (denied) AS n_denied,
    n_denied / n_checks AS denied_share,
    count(DISTINCT principal) FILTER (denied) AS n_principals,
    count(DISTINCT project_id) FILTER (denied) AS n_projects
FROM checks LEFT JOIN listed USING (project_id)
GROUP BY team, permission
HAVING n_denied > 0

WITH listed AS (
    SELECT project_id, coalesce(labels, MAP {}) AS labels
    FROM project_listings
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY listing_id DESC) = 1
), callers AS (
    SELECT labels['team'] AS team,
        entry.protoPayload.authenticationInfo.principalEmail AS principal,
        count(*) AS n_rows,
        count(DISTINCT project_id) AS n_projects
    FROM stored_logs JOIN listed ON entry.resource.labels.project_id = project_id
    WHERE team <> '' AND principal IS NOT NULL
    GROUP BY team, principal
)
SELECT team,
    (row_number() OVER (PARTITION BY team ORDER BY n_rows DESC, principal))::INT AS rank,
    principal,
    n_rows,
    n_projects,
    n_rows / sum(n_rows) OVER (PARTITION BY team) AS team_share
FROM callers
QUALIFY rank <= 10

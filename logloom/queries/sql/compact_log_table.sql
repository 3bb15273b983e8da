SELECT row_id,
    CASE WHEN regexp_full_match(
        entry.timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)'
    ) THEN make_timestamp(epoch_us(try_cast(entry.timestamp AS TIMESTAMPTZ)))::DATE END AS day,
    entry.insertId AS insert_id,
    entry.severity AS severity,
    count(*) OVER copies AS n_copies
FROM stored_logs
WINDOW copies AS (
    PARTITION BY entry.insertId, entry.timestamp,
        CASE WHEN entry.insertId IS NULL OR entry.timestamp IS NULL THEN row_id END
)
QUALIFY row_id = max(row_id) OVER copies

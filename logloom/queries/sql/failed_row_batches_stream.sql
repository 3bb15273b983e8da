SELECT destination,
    time_bucket(INTERVAL 6 SECONDS, make_timestamp(epoch_us(failed_at)), TIMESTAMP '1970-01-01') AS window_start,
    window_start + INTERVAL 6 SECONDS AS window_end,
    count(*) AS n_rows,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS n_bytes,
    string_agg(failure_id::VARCHAR, ',' ORDER BY failure_id) AS failure_ids
FROM failed_rows
GROUP BY destination, window_start

SELECT make_timestamp(epoch_us(revised_at))::DATE AS day, uf, count(*) AS revisions,
    count(*) FILTER (withdrawn) AS withdrawals,
    count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 86400000000) AS late,
    max(received_at) AS last_received
FROM distinct_revisions
GROUP BY day, uf

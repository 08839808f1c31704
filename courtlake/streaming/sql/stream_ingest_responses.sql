SELECT fetched_at::DATE AS fetch_date, endpoint, count(*) AS responses,
       count(*) FILTER (complete) AS landed, count(*) FILTER (NOT complete) AS refused,
       coalesce(sum(strlen(payload)) FILTER (complete), 0)::BIGINT AS byte_count,
       coalesce(sum(record_count) FILTER (complete), 0)::BIGINT AS record_count
FROM $opened_responses GROUP BY 1, 2

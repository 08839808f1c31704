SELECT window_start, endpoint, split_part(reason, ':', 1) AS reason_kind, count(*) AS rejected,
       count(DISTINCT league_id) AS leagues
FROM (SELECT *, rejected_at::DATE - unnest(range(7))::INT AS window_start FROM rejected_record)
GROUP BY ALL

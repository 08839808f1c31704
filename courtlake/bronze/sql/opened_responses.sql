-- Distinct responses with their JSON opened.
SELECT *,
       coalesce(json_type(doc) = 'OBJECT', false) AS complete,
       coalesce(json_type(doc, '$.resultSets[0].headers') = 'ARRAY'
            AND json_type(doc, '$.resultSets[0].rowSet') = 'ARRAY', false) AS readable,
       json_extract_string(doc, '$.resultSets[0].headers[*]') AS headers,
       json_extract(doc, '$.resultSets[0].rowSet[*]') AS entries,
       coalesce(list_sum(json_array_length(doc, '$.resultSets[*].rowSet')), 0)::BIGINT
           AS record_count
FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS doc FROM source_response)

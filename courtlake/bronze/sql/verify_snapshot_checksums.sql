WITH noted AS (
    SELECT * FROM bronze_manifest QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path)
)
SELECT file_path, line_no, strlen(payload) AS byte_count, sha256(payload) AS sha256, s.record_count,
       CASE WHEN line_no IS NULL THEN 'unlisted'
            WHEN strlen(payload) <> noted.byte_count THEN 'size_mismatch'
            WHEN sha256(payload) <> noted.sha256 THEN 'checksum_mismatch'
            WHEN s.record_count <> noted.record_count THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM $opened_snapshots s LEFT JOIN noted USING (file_path)

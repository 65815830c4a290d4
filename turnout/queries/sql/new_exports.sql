-- uses: export_catalog
SELECT file_id, club_id, file_name, export_month,
       (row_number() OVER (PARTITION BY club_id ORDER BY source_rank) - 1)::INT AS run_rank
FROM export_catalog ANTI JOIN processed_files USING (club_id, file_name)
WHERE status = 'ok'

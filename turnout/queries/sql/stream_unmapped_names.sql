-- uses: session_columns
SELECT s.club_id, c.session_name,
       first(s.sheet_id ORDER BY arrived_at, s.sheet_id) AS first_sheet_id,
       min(arrived_at) AS first_seen_at, count(DISTINCT s.sheet_id) AS sheet_count
FROM session_columns c
JOIN sheets s ON s.sheet_id = c.sheet_id
ANTI JOIN name_mappings m ON m.club_id = s.club_id AND m.raw_session_name = c.session_name
ANTI JOIN session_types t ON t.club_id = s.club_id AND t.session_name = c.session_name
WHERE session_date < DATE '2025-12-15'
GROUP BY ALL

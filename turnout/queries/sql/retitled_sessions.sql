-- uses: tidy_export session_columns combine_exports active_mappings
WITH listed AS (
    SELECT t.club_id, member_name, starts_at, export_month, sheet_id,
           list(DISTINCT t.session_name) AS titles
    FROM tidy_export t JOIN session_columns USING (sheet_id, col_idx) JOIN sheets USING (sheet_id)
    WHERE t.session_date < DATE '2025-12-15'
    GROUP BY ALL
), successive AS (
    SELECT *, lead(titles) OVER (PARTITION BY club_id, member_name, starts_at
                                 ORDER BY export_month, sheet_id) AS later
    FROM listed
), differences AS (
    SELECT *, [t FOR t IN titles IF NOT list_contains(later, t)] AS gone,
           [t FOR t IN later IF NOT list_contains(titles, t)] AS come
    FROM successive
), changes AS (
    SELECT DISTINCT club_id, member_name, starts_at, gone[1] AS old_title, come[1] AS new_title
    FROM differences WHERE len(gone) = 1 AND len(come) = 1
)
SELECT c.club_id, starts_at, old_title, new_title, count(*) AS listed_members,
       count(*) FILTER (a.attended > 0 AND b.attended > 0) AS doubled_members,
       coalesce(x.parsed_session_name, old_title) = coalesce(y.parsed_session_name, new_title)
           AS same_after_mapping
FROM changes c
JOIN combine_exports a ON a.club_id = c.club_id AND a.member_name = c.member_name
    AND a.session_name = old_title AND a.session_date = starts_at::DATE
JOIN combine_exports b ON b.club_id = c.club_id AND b.member_name = c.member_name
    AND b.session_name = new_title AND b.session_date = starts_at::DATE
LEFT JOIN active_mappings x ON x.club_id = c.club_id AND x.raw_session_name = old_title
LEFT JOIN active_mappings y ON y.club_id = c.club_id AND y.raw_session_name = new_title
GROUP BY ALL

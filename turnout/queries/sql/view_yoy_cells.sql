-- uses: yoy_windows
SELECT view_id, club_id, category, series_label, month_no::INT AS month_no,
       strftime(month_start, '%b %Y') AS month_header, cell_text, direction
FROM saved_views JOIN yoy_windows USING (club_id)
WHERE window_length = if(months_shown BETWEEN 3 AND 12, months_shown, 6)

-- uses: yoy_windows
WITH cells AS (
    SELECT *, list_position(['Swim', 'Bike', 'Run', 'S&C'], category) AS sport,
           strpos('MonTueWedThuFriSatSun', left(session_day_of_week, 3)) AS weekday
    FROM yoy_windows
    WHERE window_length = 6
), lines AS (
    SELECT club_id, sport, session_name, weekday, series_label AS row_label,
           list(cell_text ORDER BY month_no) AS texts
    FROM cells GROUP BY ALL
    UNION
    SELECT club_id, sport, '', 0, '── ' || category || ' ──', ['', '', '', '', '', ''] FROM cells
    UNION
    SELECT club_id, 0, '', 0, 'Session', list(strftime(month_start, '%b %Y') ORDER BY month_no)
    FROM cells GROUP BY club_id, series_label
)
SELECT club_id,
       (row_number() OVER (PARTITION BY club_id ORDER BY sport, session_name, weekday) - 1)::INT
           AS row_no,
       row_label, texts[1] AS month_1, texts[2] AS month_2, texts[3] AS month_3,
       texts[4] AS month_4, texts[5] AS month_5, texts[6] AS month_6
FROM lines

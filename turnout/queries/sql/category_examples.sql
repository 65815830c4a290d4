-- uses: types_in_force
SELECT club_id, row_number() OVER (PARTITION BY club_id ORDER BY session_name)::INT AS example_no,
       session_name, category,
       list_sort(list_distinct(list(category) OVER (PARTITION BY club_id))) AS available_categories
FROM types_in_force
QUALIFY example_no <= 15

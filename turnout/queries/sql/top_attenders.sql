SELECT club_id,
       row_number() OVER (PARTITION BY club_id ORDER BY sum(attended) DESC, member_name)::INT
           AS place,
       member_name, sum(attended)::BIGINT AS total_attended
FROM attendance
WHERE member_name IS NOT NULL
GROUP BY club_id, member_name
QUALIFY place <= 10

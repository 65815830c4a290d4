SELECT * REPLACE (nullif(member_name, '') AS member_name, nullif(session_name, '') AS session_name)
FROM attendance

SELECT boro_nm, upper(trim(boro_nm)) AS canonical, count(*) AS rows, upper(trim(boro_nm)) <> boro_nm AS changed FROM complaints GROUP BY boro_nm

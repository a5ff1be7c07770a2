WITH RECURSIVE reach AS MATERIALIZED @paths,
tainted AS (SELECT src FROM reach WHERE dst IN (SELECT src FROM reach WHERE src = dst)),
names AS (SELECT target_table AS name FROM @runs UNION SELECT dst FROM reach),
levels (name, wave) AS (
    SELECT name, 0 FROM names WHERE name NOT IN (FROM tainted)
    UNION
    SELECT src, wave + 1 FROM levels JOIN reach ON dst = name AND hops = 1
    WHERE src NOT IN (FROM tainted)
)
SELECT name AS full_name, max(wave) AS wave, count(wave) > 0 AS orderable
FROM names LEFT JOIN levels USING (name)
GROUP BY name

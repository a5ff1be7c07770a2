WITH reach AS MATERIALIZED @paths
SELECT there.src AS full_name, min(there.dst) AS group_name, count(*) AS group_size
FROM reach AS there JOIN reach AS back ON back.src = there.dst AND back.dst = there.src
GROUP BY there.src

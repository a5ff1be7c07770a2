-- The shortest way from each table to every table that it reaches, itself included.
WITH RECURSIVE reads AS MATERIALIZED @reads,
paths (src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM reads
    UNION ALL
    SELECT DISTINCT p.src, r.dst, p.hops + 1
    FROM paths AS p
    JOIN reads AS r ON r.src = p.dst
    ANTI JOIN recurring.paths AS known ON known.src = p.src AND known.dst = r.dst
)
SELECT * FROM paths

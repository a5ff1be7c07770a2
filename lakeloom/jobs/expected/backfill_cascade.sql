WITH RECURSIVE needs AS MATERIALIZED @day_dependencies,
due (full_name, partition_day, hops) USING KEY (full_name, partition_day) AS (
    SELECT DISTINCT target_table, target_day, 1
    FROM needs WHERE source_calls > 1 AND source_registered_at >= TIMESTAMP '2024-02-25'
    UNION ALL
    SELECT DISTINCT target_table, target_day, d.hops + 1
    FROM due AS d
    JOIN needs ON source_table = d.full_name AND source_day = d.partition_day
    ANTI JOIN recurring.due AS known
        ON known.full_name = target_table AND known.partition_day = target_day
)
SELECT * FROM due

WITH newest AS (FROM @runs WHERE is_newest),
failing AS (SELECT target_table FROM newest WHERE run_id IN (SELECT run_id FROM @lines WHERE NOT ok))
SELECT target_table, job_owner, count(*) AS failing_upstreams,
    first(dst ORDER BY hops, dst) AS nearest_failure, min(hops) AS hops
FROM newest JOIN @paths ON src = target_table
WHERE src <> dst AND dst IN (FROM failing)
GROUP BY ALL

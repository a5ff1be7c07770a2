SELECT full_name, partition_spec, last(folder ORDER BY registered_at, registration_id) AS folder,
    min(registered_at) AS created_at, max(registered_at) AS registered_at, count(*) AS calls,
    if(count(*) = 1, 'Created', 'Updated') AS status
FROM catalog_partitions
GROUP BY full_name, partition_spec

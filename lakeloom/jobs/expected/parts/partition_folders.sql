-- Each partition with the folder of its last call.
SELECT full_name, partition_spec,
    rtrim(last(folder ORDER BY registered_at, registration_id), '/') AS folder
FROM catalog_partitions
GROUP BY full_name, partition_spec

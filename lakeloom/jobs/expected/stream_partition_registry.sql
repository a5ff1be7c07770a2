SELECT full_name, count(DISTINCT partition_spec) AS created_count,
    count(*) - created_count AS updated_count,
    last(partition_spec ORDER BY registered_at, registration_id) AS last_spec,
    last(folder ORDER BY registered_at, registration_id) AS last_folder,
    max(registered_at) AS last_registered_at
FROM catalog_partitions
GROUP BY full_name

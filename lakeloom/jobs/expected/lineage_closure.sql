SELECT src AS target_table, dst AS upstream_table, hops,
    dst NOT IN (SELECT src FROM @reads) AS is_root
FROM @paths
WHERE src <> dst

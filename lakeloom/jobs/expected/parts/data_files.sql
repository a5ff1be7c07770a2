-- The data files in the store, each with its folder.
SELECT *, rtrim(regexp_replace(object_key, '[^/]*$', ''), '/') AS folder
FROM store_objects
WHERE regexp_matches(object_key, '/[^/_.][^/]*$')

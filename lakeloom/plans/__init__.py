"""Load job definitions, evaluation of SQL templates into partitions, and run logging."""

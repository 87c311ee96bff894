-- Rows, nulls and distinct values of each column of the table with the given name.
SELECT $1 AS table_name, column_name, unnest(counts)
FROM (
    SELECT struct_pack(
        row_count := count(*),
        null_count := count(*) - count(COLUMNS(*)),
        distinct_values := count(DISTINCT COLUMNS(*))
    )
    FROM query_table($1)
)
UNPIVOT (counts FOR column_name IN (COLUMNS(*)))

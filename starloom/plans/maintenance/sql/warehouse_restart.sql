-- uses: warehouse_full_load
SELECT
    table_name,
    row_count,
    successful_batches,
    (table_name = 'dim_child' AND successful_batches > 0)::BIGINT AS unfinished_batches
FROM warehouse_full_load

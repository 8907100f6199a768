"""Table storage: one plain Parquet directory per batch, committed by writing the batch's audit record."""

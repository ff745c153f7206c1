-- uses: bars_without_nan
SELECT unnest(['parquet', 'csv']) AS file_format,
       'raw_' || coin_id || strftime(extraction_time AT TIME ZONE 'UTC', '_%Y%m%d_%H%M%S')
         AS snapshot_name,
       *
FROM bars_without_nan

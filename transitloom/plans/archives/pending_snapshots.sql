-- uses: stale_resources
SELECT resource_id, slug, updated_at, timezone('UTC', updated_at)::DATE AS snapshot_date,
    row_number() OVER (PARTITION BY slug ORDER BY updated_at, resource_id)::INT AS merge_order
FROM stale_resources
WHERE updated_at > watermark

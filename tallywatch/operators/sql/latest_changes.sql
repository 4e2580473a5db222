-- The newest change of each corrected payment.
SELECT * REPLACE (
    make_timestamp(epoch_us(txn_ts)) AS txn_ts,
    make_timestamp(epoch_us(loaded_at)) AS loaded_at
)
FROM txn_corrections
WHERE txn_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY change_id DESC) = 1

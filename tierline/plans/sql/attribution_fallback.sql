WITH offers AS (
    SELECT
        loan_id, scd_id, risk_tier, valid_from,
        CASE
            WHEN scd_id IS NULL THEN 'none'
            WHEN origination_date < first_day THEN 'earliest'
            WHEN origination_date < end_day THEN 'exact'
            ELSE 'previous'
        END AS basis
    FROM raw_loans l
    LEFT JOIN $version_days v ON v.customer_id = if(origination_date IS NULL, NULL, l.customer_id)
)
SELECT loan_id, scd_id AS customer_snapshot_key, risk_tier, basis
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY loan_id
    ORDER BY
        list_position(['exact', 'previous', 'earliest'], basis),
        if(basis = 'earliest', 1, -1) * epoch_us(valid_from),
        scd_id DESC
) = 1

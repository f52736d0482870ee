-- Distinct (date, arrival text) pairs with the arrival date they resolve to.
SELECT transaction_date, estimated_arrival,
       CASE WHEN regexp_matches(estimated_arrival, '^[0-9]+days$')
            THEN transaction_date + TRY_CAST(regexp_extract(estimated_arrival, '^([0-9]+)days$', 1) AS INTEGER)
            WHEN regexp_matches(estimated_arrival, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(estimated_arrival AS DATE) END AS arrival_date,
       count(*) AS header_rows
FROM order_headers GROUP BY transaction_date, estimated_arrival

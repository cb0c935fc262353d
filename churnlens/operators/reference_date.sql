-- The default snapshot date: latest parsed transaction, expiry or log date.
SELECT {reference_date} AS reference_date

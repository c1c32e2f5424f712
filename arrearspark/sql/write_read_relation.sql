-- A replace-written relation reads back as exactly the payment rows.
SELECT * FROM installments_payments

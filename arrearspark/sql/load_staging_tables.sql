-- Rows loaded per staging table, in load order.
SELECT 'application_train' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM application_train
UNION ALL SELECT 'application_test', count(*) FROM application_test
UNION ALL SELECT 'previous_application', count(*) FROM previous_application
UNION ALL SELECT 'installments_payments', count(*) FROM installments_payments
UNION ALL SELECT 'bureau', count(*) FROM bureau
UNION ALL SELECT 'bureau_balance', count(*) FROM bureau_balance
UNION ALL SELECT 'pos_cash_balance', count(*) FROM pos_cash_balance
UNION ALL SELECT 'credit_card_balance', count(*) FROM credit_card_balance
UNION ALL SELECT 'column_descriptions', count(*) FROM column_descriptions

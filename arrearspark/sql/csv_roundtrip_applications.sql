-- Applications read back from header CSV are exactly the input rows.
SELECT * FROM application_train

-- The totals once both feeds have arrived.
SELECT * FROM $totals_by_name

-- Distinct postal-code and state pairs of the lookup.
SELECT DISTINCT postalCode, state FROM geodata

-- Distinct guest emails no visitor uses.
SELECT email FROM guests EXCEPT SELECT email FROM visitors

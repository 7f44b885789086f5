/* zero for a number that is only floating-point noise */
(CASE WHEN abs($1) <= 1e-9 THEN 0.0 ELSE $1 END)
